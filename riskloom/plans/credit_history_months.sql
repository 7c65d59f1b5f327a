-- Credit history text converted to months.
SELECT row_id, CAST(12 * TRY_CAST(NULLIF(regexp_extract(Credit_History_Age, '([0-9]+)\s+Years?\s+and\s+([0-9]+)\s+Months?', 1), '') AS BIGINT) + TRY_CAST(NULLIF(regexp_extract(Credit_History_Age, '([0-9]+)\s+Years?\s+and\s+([0-9]+)\s+Months?', 2), '') AS BIGINT) AS BIGINT) AS Credit_History_Age_Months FROM credit_records
