-- Quartiles, whiskers at 1.5 IQR on both sides and counts beyond them.
WITH u AS (
  SELECT 'Age' AS column_name, CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Age AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Annual_Income' AS column_name, CASE WHEN regexp_full_match(Annual_Income, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Annual_Income AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_name, CASE WHEN regexp_full_match(Monthly_Inhand_Salary, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Monthly_Inhand_Salary AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_name, CASE WHEN regexp_full_match(Num_Bank_Accounts, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Bank_Accounts AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Num_Credit_Card' AS column_name, CASE WHEN regexp_full_match(Num_Credit_Card, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Credit_Card AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Interest_Rate' AS column_name, CASE WHEN regexp_full_match(Interest_Rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Interest_Rate AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Num_of_Loan' AS column_name, CASE WHEN regexp_full_match(Num_of_Loan, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_of_Loan AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Delay_from_due_date' AS column_name, CASE WHEN regexp_full_match(Delay_from_due_date, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Delay_from_due_date AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_name, CASE WHEN Num_of_Delayed_Payment IS NULL OR Num_of_Delayed_Payment IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') OR regexp_replace(Num_of_Delayed_Payment, '[^0-9]', '', 'g') = '' THEN NULL ELSE TRY_CAST(regexp_replace(Num_of_Delayed_Payment, '[^0-9]', '', 'g') AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_name, CASE WHEN regexp_full_match(Changed_Credit_Limit, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Changed_Credit_Limit AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_name, CASE WHEN regexp_full_match(Num_Credit_Inquiries, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Credit_Inquiries AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Outstanding_Debt' AS column_name, CASE WHEN regexp_full_match(Outstanding_Debt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Outstanding_Debt AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_name, CASE WHEN regexp_full_match(Credit_Utilization_Ratio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Credit_Utilization_Ratio AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Total_EMI_per_month' AS column_name, CASE WHEN regexp_full_match(Total_EMI_per_month, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Total_EMI_per_month AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Amount_invested_monthly' AS column_name, CASE WHEN regexp_full_match(Amount_invested_monthly, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Amount_invested_monthly AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Monthly_Balance' AS column_name, CASE WHEN regexp_full_match(Monthly_Balance, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Monthly_Balance AS DOUBLE) END AS v FROM credit_records UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_name, CAST(12 * TRY_CAST(NULLIF(regexp_extract(Credit_History_Age, '([0-9]+)\s+Years?\s+and\s+([0-9]+)\s+Months?', 1), '') AS BIGINT) + TRY_CAST(NULLIF(regexp_extract(Credit_History_Age, '([0-9]+)\s+Years?\s+and\s+([0-9]+)\s+Months?', 2), '') AS BIGINT) AS DOUBLE) AS v FROM credit_records
),
q AS (
  SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM u GROUP BY column_name
)
SELECT q.column_name, q1, median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(v) FILTER (WHERE v < q1 - 1.5 * (q3 - q1)) AS below,
  count(v) FILTER (WHERE v > q3 + 1.5 * (q3 - q1)) AS above
FROM q JOIN u ON q.column_name = u.column_name
GROUP BY q.column_name, q1, median, q3
