-- Delayed payments read after deleting every non-digit.
SELECT row_id, CASE WHEN Num_of_Delayed_Payment IS NULL OR Num_of_Delayed_Payment IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') OR regexp_replace(Num_of_Delayed_Payment, '[^0-9]', '', 'g') = '' THEN NULL ELSE TRY_CAST(regexp_replace(Num_of_Delayed_Payment, '[^0-9]', '', 'g') AS DOUBLE) END AS Num_of_Delayed_Payment FROM credit_records
