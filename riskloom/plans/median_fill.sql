-- Remaining gaps in age and credit history filled with the column median.
WITH p AS (
  SELECT row_id,
    CASE WHEN CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Age AS DOUBLE) END BETWEEN 18 AND 100 THEN CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Age AS DOUBLE) END END AS Age,
    CASE WHEN CAST(12 * TRY_CAST(NULLIF(regexp_extract(Credit_History_Age, '([0-9]+)\s+Years?\s+and\s+([0-9]+)\s+Months?', 1), '') AS BIGINT) + TRY_CAST(NULLIF(regexp_extract(Credit_History_Age, '([0-9]+)\s+Years?\s+and\s+([0-9]+)\s+Months?', 2), '') AS BIGINT) AS DOUBLE) < 0 THEN 0.0 ELSE CAST(12 * TRY_CAST(NULLIF(regexp_extract(Credit_History_Age, '([0-9]+)\s+Years?\s+and\s+([0-9]+)\s+Months?', 1), '') AS BIGINT) + TRY_CAST(NULLIF(regexp_extract(Credit_History_Age, '([0-9]+)\s+Years?\s+and\s+([0-9]+)\s+Months?', 2), '') AS BIGINT) AS DOUBLE) END AS Credit_History_Age_Months
  FROM credit_records
),
m AS (SELECT quantile_cont(Age, 0.5) AS ma, quantile_cont(Credit_History_Age_Months, 0.5) AS mh FROM p)
SELECT row_id, coalesce(Age, ma) AS Age, coalesce(Credit_History_Age_Months, mh) AS Credit_History_Age_Months
FROM p, m
