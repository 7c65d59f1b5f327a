-- Negative, missing and above-fence inquiry counts become zero.
WITH p AS (SELECT row_id, CASE WHEN regexp_full_match(Num_Credit_Inquiries, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Credit_Inquiries AS DOUBLE) END AS v FROM credit_records),
f AS (SELECT quantile_cont(v, 0.75) + 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) AS fence FROM p)
SELECT row_id, CASE WHEN v >= 0 AND v <= fence THEN v ELSE 0.0 END AS Num_Credit_Inquiries FROM p, f
