-- Per-customer forward fill, then backward fill over the whole table.
WITH p AS (
  SELECT row_id, Customer_ID,
    CASE WHEN CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Age AS DOUBLE) END BETWEEN 18 AND 100 THEN CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Age AS DOUBLE) END END AS Age,
    CASE WHEN regexp_full_match(Monthly_Inhand_Salary, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Monthly_Inhand_Salary AS DOUBLE) END AS Monthly_Inhand_Salary
  FROM credit_records
),
ff AS (
  SELECT row_id, Customer_ID,
    last_value(Age IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Age,
    last_value(Monthly_Inhand_Salary IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Monthly_Inhand_Salary
  FROM p
),
bf AS (
  SELECT row_id, Customer_ID,
    first_value(Age IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Age,
    first_value(Monthly_Inhand_Salary IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Monthly_Inhand_Salary
  FROM ff
)
SELECT row_id, Age, Monthly_Inhand_Salary FROM bf
