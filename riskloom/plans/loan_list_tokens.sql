-- Loan names of each record, in order with repeats.
SELECT row_id, coalesce(list_filter(list_transform(string_split(replace(CASE WHEN Type_of_Loan IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Type_of_Loan END, ' and ', ', '), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), []::VARCHAR[]) AS loans, CAST(len(coalesce(list_filter(list_transform(string_split(replace(CASE WHEN Type_of_Loan IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Type_of_Loan END, ' and ', ', '), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), []::VARCHAR[])) AS INTEGER) AS loan_count FROM credit_records
