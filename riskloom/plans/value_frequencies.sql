-- Frequency and share of each present value of the categorical fields.
WITH u AS (
  SELECT 'Occupation' AS column_name, CASE WHEN Occupation IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Occupation END AS value FROM credit_records UNION ALL
  SELECT 'Credit_Mix' AS column_name, CASE WHEN Credit_Mix IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Credit_Mix END AS value FROM credit_records UNION ALL
  SELECT 'Payment_of_Min_Amount' AS column_name, CASE WHEN Payment_of_Min_Amount IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Payment_of_Min_Amount END AS value FROM credit_records UNION ALL
  SELECT 'Payment_Behaviour' AS column_name, CASE WHEN Payment_Behaviour IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Payment_Behaviour END AS value FROM credit_records UNION ALL
  SELECT 'Credit_Score' AS column_name, CASE WHEN Credit_Score IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Credit_Score END AS value FROM credit_records
),
vc AS (SELECT column_name, value, count(*) AS frequency FROM u WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value, frequency, frequency / sum(frequency) OVER (PARTITION BY column_name) AS share FROM vc
