-- Impossible ages, incomes and card counts blanked.
SELECT row_id,
  CASE WHEN CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Age AS DOUBLE) END BETWEEN 18 AND 100 THEN CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Age AS DOUBLE) END END AS Age,
  CASE WHEN CASE WHEN regexp_full_match(Annual_Income, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Annual_Income AS DOUBLE) END <= 300000 THEN CASE WHEN regexp_full_match(Annual_Income, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Annual_Income AS DOUBLE) END END AS Annual_Income,
  CASE WHEN CASE WHEN regexp_full_match(Num_Credit_Card, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Credit_Card AS DOUBLE) END <= 12 THEN CASE WHEN regexp_full_match(Num_Credit_Card, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Credit_Card AS DOUBLE) END END AS Num_Credit_Card
FROM credit_records
