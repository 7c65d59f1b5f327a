-- Missing or masked incomes filled with their occupation's median.
WITH p AS (
  SELECT row_id, CASE WHEN Occupation IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Occupation END AS occ,
    CASE WHEN CASE WHEN regexp_full_match(Annual_Income, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Annual_Income AS DOUBLE) END <= 300000 THEN CASE WHEN regexp_full_match(Annual_Income, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Annual_Income AS DOUBLE) END END AS Annual_Income
  FROM credit_records
),
g AS (SELECT occ, quantile_cont(Annual_Income, 0.5) AS m FROM p WHERE occ IS NOT NULL GROUP BY occ)
SELECT row_id, coalesce(p.Annual_Income, g.m) AS Annual_Income FROM p LEFT JOIN g ON p.occ = g.occ
