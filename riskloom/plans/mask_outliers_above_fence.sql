-- Interest rates above the interest-rate fence blanked.
WITH p AS (SELECT row_id, CASE WHEN regexp_full_match(Interest_Rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Interest_Rate AS DOUBLE) END AS Interest_Rate FROM credit_records),
f AS (SELECT quantile_cont(Interest_Rate, 0.75) + 1.5 * (quantile_cont(Interest_Rate, 0.75) - quantile_cont(Interest_Rate, 0.25)) AS fence FROM p)
SELECT row_id, CASE WHEN Interest_Rate <= fence THEN Interest_Rate END AS Interest_Rate FROM p, f
