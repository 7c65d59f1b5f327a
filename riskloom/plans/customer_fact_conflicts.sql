-- Records whose occupation, SSN, loan list, income or loan count is not the customer's usual one.
WITH once AS (
  SELECT DISTINCT Customer_ID, row_id, Month, Occupation, SSN, Type_of_Loan, Annual_Income, Num_of_Loan FROM credit_records
),
u AS (
  SELECT Customer_ID, row_id, Month, 'Occupation' AS fact, Occupation AS value FROM once WHERE Occupation <> '_______' UNION ALL
  SELECT Customer_ID, row_id, Month, 'SSN', SSN FROM once UNION ALL
  SELECT Customer_ID, row_id, Month, 'Type_of_Loan', Type_of_Loan FROM once UNION ALL
  SELECT Customer_ID, row_id, Month, 'Annual_Income', Annual_Income FROM once UNION ALL
  SELECT Customer_ID, row_id, Month, 'Num_of_Loan', Num_of_Loan FROM once
),
k AS (
  SELECT *, CASE WHEN fact NOT IN ('Annual_Income', 'Num_of_Loan') THEN value
    WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN CAST(TRY_CAST(value AS DOUBLE) + 0.0 AS VARCHAR) END AS key
  FROM u
  WHERE value NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN')
),
counts AS (
  SELECT Customer_ID, fact, key, count(*) AS n, min(row_id) AS first, arg_min(value, row_id) AS text
  FROM k WHERE key IS NOT NULL GROUP BY Customer_ID, fact, key
),
usual AS (
  SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY Customer_ID, fact ORDER BY n DESC, first) = 1
)
SELECT k.Customer_ID, k.row_id, k.Month, k.fact, k.value, usual.text AS usual_value, usual.n AS usual_records
FROM k JOIN usual USING (Customer_ID, fact) WHERE k.key <> usual.key
