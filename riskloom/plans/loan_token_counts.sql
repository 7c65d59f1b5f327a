-- Loan names over all records, keeping the empty name a trailing ', and' leaves.
WITH t AS (
  SELECT unnest(string_split(replace(Type_of_Loan, ' and ', ', '), ',')) AS piece
  FROM credit_records WHERE CASE WHEN Type_of_Loan IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Type_of_Loan END IS NOT NULL
)
SELECT regexp_replace(piece, '^[ ,]+|[ ,]+$', '', 'g') AS loan_type, count(*) AS frequency
FROM t GROUP BY 1
