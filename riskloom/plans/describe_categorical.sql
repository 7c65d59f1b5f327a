-- Present values, distinct values, the most frequent value and its frequency.
WITH u AS (
  SELECT 'Customer_ID' AS column_name, CASE WHEN Customer_ID IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Customer_ID END AS v FROM credit_records UNION ALL
  SELECT 'Month' AS column_name, CASE WHEN Month IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Month END AS v FROM credit_records UNION ALL
  SELECT 'Name' AS column_name, CASE WHEN Name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Name END AS v FROM credit_records UNION ALL
  SELECT 'SSN' AS column_name, CASE WHEN SSN IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE SSN END AS v FROM credit_records UNION ALL
  SELECT 'Occupation' AS column_name, CASE WHEN Occupation IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Occupation END AS v FROM credit_records UNION ALL
  SELECT 'Type_of_Loan' AS column_name, CASE WHEN Type_of_Loan IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Type_of_Loan END AS v FROM credit_records UNION ALL
  SELECT 'Credit_Mix' AS column_name, CASE WHEN Credit_Mix IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Credit_Mix END AS v FROM credit_records UNION ALL
  SELECT 'Credit_History_Age' AS column_name, CASE WHEN Credit_History_Age IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Credit_History_Age END AS v FROM credit_records UNION ALL
  SELECT 'Payment_of_Min_Amount' AS column_name, CASE WHEN Payment_of_Min_Amount IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Payment_of_Min_Amount END AS v FROM credit_records UNION ALL
  SELECT 'Payment_Behaviour' AS column_name, CASE WHEN Payment_Behaviour IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Payment_Behaviour END AS v FROM credit_records UNION ALL
  SELECT 'Credit_Score' AS column_name, CASE WHEN Credit_Score IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Credit_Score END AS v FROM credit_records
),
vc AS (SELECT column_name, v, count(*) AS n FROM u GROUP BY column_name, v),
top AS (
  SELECT column_name, v AS top, n AS freq,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v) AS rk
  FROM vc WHERE v IS NOT NULL
)
SELECT c.column_name, c.count, c.uniq AS unique, t.top, coalesce(t.freq, 0) AS freq
FROM (SELECT column_name, count(v) AS count, count(DISTINCT v) AS uniq FROM u GROUP BY column_name) c
LEFT JOIN top t ON t.column_name = c.column_name AND t.rk = 1
