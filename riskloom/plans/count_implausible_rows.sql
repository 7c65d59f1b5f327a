-- Records breaking each plausibility check.
SELECT * FROM (
  SELECT 'age_below_18' AS check_name, count(*) FILTER (WHERE CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Age AS DOUBLE) END < 18) AS row_count FROM credit_records
  UNION ALL SELECT 'age_above_100', count(*) FILTER (WHERE CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Age AS DOUBLE) END > 100) FROM credit_records
  UNION ALL SELECT 'income_above_300000', count(*) FILTER (WHERE CASE WHEN regexp_full_match(Annual_Income, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Annual_Income AS DOUBLE) END > 300000) FROM credit_records
  UNION ALL SELECT 'cards_above_12', count(*) FILTER (WHERE CASE WHEN regexp_full_match(Num_Credit_Card, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Credit_Card AS DOUBLE) END > 12) FROM credit_records
  UNION ALL SELECT 'rate_above_100', count(*) FILTER (WHERE CASE WHEN regexp_full_match(Interest_Rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Interest_Rate AS DOUBLE) END > 100) FROM credit_records
  UNION ALL SELECT 'delay_negative', count(*) FILTER (WHERE CASE WHEN regexp_full_match(Delay_from_due_date, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Delay_from_due_date AS DOUBLE) END < 0) FROM credit_records
  UNION ALL SELECT 'loans_negative', count(*) FILTER (WHERE CASE WHEN regexp_full_match(Num_of_Loan, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_of_Loan AS DOUBLE) END < 0) FROM credit_records
  UNION ALL SELECT 'debt_negative', count(*) FILTER (WHERE CASE WHEN regexp_full_match(Outstanding_Debt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Outstanding_Debt AS DOUBLE) END < 0) FROM credit_records
  UNION ALL SELECT 'balance_negative', count(*) FILTER (WHERE CASE WHEN regexp_full_match(Monthly_Balance, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Monthly_Balance AS DOUBLE) END < 0) FROM credit_records
)
