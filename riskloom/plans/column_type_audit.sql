-- Numbers and other values of every column, with the most frequent value that is no number.
WITH u AS (
  UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM credit_records) ON COLUMNS(*) INTO NAME column_name VALUE value
),
v AS (
  SELECT column_name, value, count(*) AS n,
    regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_number
  FROM u
  WHERE value NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN')
  GROUP BY column_name, value
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name, is_number ORDER BY n DESC, value) AS place FROM v
)
SELECT column_name, CASE WHEN count(*) FILTER (NOT is_number) = 0 THEN 'numeric' ELSE 'text' END AS inferred_type,
  CAST(coalesce(sum(n) FILTER (is_number), 0) AS BIGINT) AS number_count,
  CAST(coalesce(sum(n) FILTER (NOT is_number), 0) AS BIGINT) AS other_count,
  max(value) FILTER (NOT is_number AND place = 1) AS top_other,
  coalesce(max(n) FILTER (NOT is_number AND place = 1), 0) AS top_other_count
FROM ranked GROUP BY column_name
