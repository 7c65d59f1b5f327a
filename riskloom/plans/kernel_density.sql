-- Gaussian kernel density of plausible incomes on 200 grid points.
WITH v AS (SELECT CASE WHEN regexp_full_match(Annual_Income, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Annual_Income AS DOUBLE) END AS x FROM credit_records),
k AS (SELECT x FROM v WHERE x <= 300000),
s AS (SELECT count(x) AS n, stddev_samp(x) * pow(count(x), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM k),
g AS (SELECT CAST(i + 1 AS INTEGER) AS point_index, lo + (hi - lo) * i / 199.0 AS gx FROM s, range(200) r(i))
SELECT point_index, gx AS x, sum(exp(-0.5 * pow((gx - x) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g, k, s GROUP BY point_index, gx, n, h
