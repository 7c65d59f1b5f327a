-- Rows, missing cells and distinct present values of every column.
WITH u AS (
  SELECT 'row_id' AS column_name, 1 AS position, CASE WHEN CAST(row_id AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(row_id AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'ID' AS column_name, 2 AS position, CASE WHEN CAST(ID AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(ID AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Customer_ID' AS column_name, 3 AS position, CASE WHEN CAST(Customer_ID AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Customer_ID AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Month' AS column_name, 4 AS position, CASE WHEN CAST(Month AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Month AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Name' AS column_name, 5 AS position, CASE WHEN CAST(Name AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Name AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Age' AS column_name, 6 AS position, CASE WHEN CAST(Age AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Age AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'SSN' AS column_name, 7 AS position, CASE WHEN CAST(SSN AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(SSN AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Occupation' AS column_name, 8 AS position, CASE WHEN CAST(Occupation AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Occupation AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Annual_Income' AS column_name, 9 AS position, CASE WHEN CAST(Annual_Income AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Annual_Income AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_name, 10 AS position, CASE WHEN CAST(Monthly_Inhand_Salary AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Monthly_Inhand_Salary AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_name, 11 AS position, CASE WHEN CAST(Num_Bank_Accounts AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Num_Bank_Accounts AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Num_Credit_Card' AS column_name, 12 AS position, CASE WHEN CAST(Num_Credit_Card AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Num_Credit_Card AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Interest_Rate' AS column_name, 13 AS position, CASE WHEN CAST(Interest_Rate AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Interest_Rate AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Num_of_Loan' AS column_name, 14 AS position, CASE WHEN CAST(Num_of_Loan AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Num_of_Loan AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Type_of_Loan' AS column_name, 15 AS position, CASE WHEN CAST(Type_of_Loan AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Type_of_Loan AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Delay_from_due_date' AS column_name, 16 AS position, CASE WHEN CAST(Delay_from_due_date AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Delay_from_due_date AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_name, 17 AS position, CASE WHEN CAST(Num_of_Delayed_Payment AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Num_of_Delayed_Payment AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_name, 18 AS position, CASE WHEN CAST(Changed_Credit_Limit AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Changed_Credit_Limit AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_name, 19 AS position, CASE WHEN CAST(Num_Credit_Inquiries AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Num_Credit_Inquiries AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Credit_Mix' AS column_name, 20 AS position, CASE WHEN CAST(Credit_Mix AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Credit_Mix AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Outstanding_Debt' AS column_name, 21 AS position, CASE WHEN CAST(Outstanding_Debt AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Outstanding_Debt AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_name, 22 AS position, CASE WHEN CAST(Credit_Utilization_Ratio AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Credit_Utilization_Ratio AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Credit_History_Age' AS column_name, 23 AS position, CASE WHEN CAST(Credit_History_Age AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Credit_History_Age AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Payment_of_Min_Amount' AS column_name, 24 AS position, CASE WHEN CAST(Payment_of_Min_Amount AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Payment_of_Min_Amount AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Total_EMI_per_month' AS column_name, 25 AS position, CASE WHEN CAST(Total_EMI_per_month AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Total_EMI_per_month AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Amount_invested_monthly' AS column_name, 26 AS position, CASE WHEN CAST(Amount_invested_monthly AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Amount_invested_monthly AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Payment_Behaviour' AS column_name, 27 AS position, CASE WHEN CAST(Payment_Behaviour AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Payment_Behaviour AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Monthly_Balance' AS column_name, 28 AS position, CASE WHEN CAST(Monthly_Balance AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Monthly_Balance AS VARCHAR) END AS v FROM credit_records UNION ALL
  SELECT 'Credit_Score' AS column_name, 29 AS position, CASE WHEN CAST(Credit_Score AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE CAST(Credit_Score AS VARCHAR) END AS v FROM credit_records
)
SELECT column_name, CAST(position AS INTEGER) AS position, count(*) AS row_count,
  count(*) - count(v) AS missing_count, count(DISTINCT v) AS distinct_count
FROM u GROUP BY column_name, position
