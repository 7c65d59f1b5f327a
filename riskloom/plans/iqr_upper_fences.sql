-- Upper IQR fence of each fenced field and the rows above it.
WITH u AS (
  SELECT 'Annual_Income' AS column_name, CASE WHEN regexp_full_match(Annual_Income, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Annual_Income AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_name, CASE WHEN regexp_full_match(Monthly_Inhand_Salary, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Monthly_Inhand_Salary AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Num_Credit_Card' AS column_name, CASE WHEN regexp_full_match(Num_Credit_Card, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Credit_Card AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Interest_Rate' AS column_name, CASE WHEN regexp_full_match(Interest_Rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Interest_Rate AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Num_of_Loan' AS column_name, CASE WHEN regexp_full_match(Num_of_Loan, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_of_Loan AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_name, CASE WHEN Num_of_Delayed_Payment IS NULL OR Num_of_Delayed_Payment IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') OR regexp_replace(Num_of_Delayed_Payment, '[^0-9]', '', 'g') = '' THEN NULL ELSE TRY_CAST(regexp_replace(Num_of_Delayed_Payment, '[^0-9]', '', 'g') AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_name, CASE WHEN regexp_full_match(Num_Credit_Inquiries, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Credit_Inquiries AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_name, CASE WHEN regexp_full_match(Changed_Credit_Limit, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Changed_Credit_Limit AS DOUBLE) END AS v FROM credit_records
),
q AS (
  SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM u GROUP BY column_name
)
SELECT q.column_name, q1, q3, q3 + 1.5 * (q3 - q1) AS upper_fence,
  count(v) FILTER (WHERE v > q3 + 1.5 * (q3 - q1)) AS rows_above
FROM q JOIN u ON q.column_name = u.column_name
GROUP BY q.column_name, q1, q3
