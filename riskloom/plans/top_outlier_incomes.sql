-- The ten largest incomes above the income fence.
WITH p AS (SELECT row_id, CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Age AS DOUBLE) END AS Age, Occupation, CASE WHEN regexp_full_match(Annual_Income, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Annual_Income AS DOUBLE) END AS Annual_Income FROM credit_records),
f AS (SELECT quantile_cont(Annual_Income, 0.75) + 1.5 * (quantile_cont(Annual_Income, 0.75) - quantile_cont(Annual_Income, 0.25)) AS fence FROM p)
SELECT CAST(row_number() OVER (ORDER BY Annual_Income DESC, row_id) AS INTEGER) AS rank, row_id, Age, Occupation, Annual_Income
FROM p, f WHERE Annual_Income > fence ORDER BY Annual_Income DESC, row_id LIMIT 10
