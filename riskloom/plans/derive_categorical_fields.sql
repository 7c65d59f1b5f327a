-- Cleaned occupation and credit mix, spending level, payment size, loan count and flags.
WITH d AS (
  SELECT row_id, CASE WHEN CASE WHEN Occupation IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Occupation END IS NULL OR Occupation = '_______' THEN 'Unknown' ELSE Occupation END AS Occupation, CASE WHEN CASE WHEN Credit_Mix IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Credit_Mix END IS NULL OR Credit_Mix = '_' THEN 'Unknown' ELSE Credit_Mix END AS Credit_Mix,
    coalesce(NULLIF(regexp_extract(CASE WHEN Payment_Behaviour IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Payment_Behaviour END, '(High_spent|Low_spent)', 1), ''), 'Unknown') AS Spending_Level, coalesce(NULLIF(regexp_extract(CASE WHEN Payment_Behaviour IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Payment_Behaviour END, '(Small|Medium|Large)', 1), ''), 'Unknown') AS Payment_Size, coalesce(list_filter(list_transform(string_split(replace(CASE WHEN Type_of_Loan IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Type_of_Loan END, ' and ', ', '), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), []::VARCHAR[]) AS toks
  FROM credit_records
)
SELECT row_id, Occupation, Credit_Mix, Spending_Level, Payment_Size, CAST(len(toks) AS INTEGER) AS Loan_Count,
  CAST(list_contains(toks, 'Auto Loan') AS INTEGER) AS Loan_Auto_Loan,
  CAST(list_contains(toks, 'Credit-Builder Loan') AS INTEGER) AS Loan_Credit_Builder_Loan,
  CAST(list_contains(toks, 'Debt Consolidation Loan') AS INTEGER) AS Loan_Debt_Consolidation_Loan,
  CAST(list_contains(toks, 'Home Equity Loan') AS INTEGER) AS Loan_Home_Equity_Loan,
  CAST(list_contains(toks, 'Mortgage Loan') AS INTEGER) AS Loan_Mortgage_Loan,
  CAST(list_contains(toks, 'Not Specified') AS INTEGER) AS Loan_Not_Specified,
  CAST(list_contains(toks, 'Payday Loan') AS INTEGER) AS Loan_Payday_Loan,
  CAST(list_contains(toks, 'Personal Loan') AS INTEGER) AS Loan_Personal_Loan,
  CAST(list_contains(toks, 'Student Loan') AS INTEGER) AS Loan_Student_Loan
FROM d
