-- Equal-width histogram of income and interest rate with automatic width.
WITH u AS (
  SELECT 'Annual_Income' AS column_name, CASE WHEN regexp_full_match(Annual_Income, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Annual_Income AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Interest_Rate' AS column_name, CASE WHEN regexp_full_match(Interest_Rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Interest_Rate AS DOUBLE) END AS v FROM credit_records
),
s AS (
  SELECT column_name, count(v) AS n, min(v) AS lo, max(v) AS hi,
    quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
  FROM u GROUP BY column_name
),
w AS (
  SELECT *, CASE WHEN iqr > 0 THEN least((hi - lo) / (log2(n) + 1), 2 * iqr * pow(n, -1.0 / 3))
                 ELSE (hi - lo) / (log2(n) + 1) END AS width
  FROM s
),
k AS (SELECT *, CASE WHEN width > 0 THEN greatest(1, CAST(ceil((hi - lo) / width) AS BIGINT)) ELSE 1 END AS k FROM w),
bins AS (SELECT column_name, lo, hi, k, b FROM k, LATERAL (SELECT unnest(range(1, k + 1)) AS b)),
counted AS (
  SELECT u.column_name, CASE WHEN k.hi > k.lo THEN least(CAST(floor((v - k.lo) * k.k / (k.hi - k.lo)) AS BIGINT) + 1, k.k) ELSE 1 END AS b,
    count(*) AS c
  FROM u JOIN k ON u.column_name = k.column_name WHERE v IS NOT NULL GROUP BY ALL
)
SELECT bins.column_name, CAST(bins.b AS INTEGER) AS bin_index, lo + (bins.b - 1) * (hi - lo) / k AS lower,
  CASE WHEN bins.b = k THEN hi ELSE lo + bins.b * (hi - lo) / k END AS upper, coalesce(counted.c, 0) AS row_count
FROM bins LEFT JOIN counted ON bins.column_name = counted.column_name AND bins.b = counted.b
