-- Gaps in age and salary filled from the customer's latest earlier record.
WITH p AS (
  SELECT row_id, Customer_ID,
    CASE WHEN CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Age AS DOUBLE) END BETWEEN 18 AND 100 THEN CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Age AS DOUBLE) END END AS Age,
    CASE WHEN regexp_full_match(Monthly_Inhand_Salary, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Monthly_Inhand_Salary AS DOUBLE) END AS Monthly_Inhand_Salary
  FROM credit_records
)
SELECT row_id,
  last_value(Age IGNORE NULLS) OVER w AS Age,
  last_value(Monthly_Inhand_Salary IGNORE NULLS) OVER w AS Monthly_Inhand_Salary
FROM p
WINDOW w AS (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
