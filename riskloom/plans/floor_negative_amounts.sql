-- Negative counts and amounts raised to zero; NULL stays NULL.
SELECT row_id,
  CASE WHEN CASE WHEN regexp_full_match(Delay_from_due_date, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Delay_from_due_date AS DOUBLE) END < 0 THEN 0.0 ELSE CASE WHEN regexp_full_match(Delay_from_due_date, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Delay_from_due_date AS DOUBLE) END END AS Delay_from_due_date,
  CASE WHEN CASE WHEN regexp_full_match(Num_of_Loan, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_of_Loan AS DOUBLE) END < 0 THEN 0.0 ELSE CASE WHEN regexp_full_match(Num_of_Loan, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_of_Loan AS DOUBLE) END END AS Num_of_Loan,
  CASE WHEN CASE WHEN regexp_full_match(Num_Credit_Inquiries, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Credit_Inquiries AS DOUBLE) END < 0 THEN 0.0 ELSE CASE WHEN regexp_full_match(Num_Credit_Inquiries, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Credit_Inquiries AS DOUBLE) END END AS Num_Credit_Inquiries,
  CASE WHEN CASE WHEN regexp_full_match(Outstanding_Debt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Outstanding_Debt AS DOUBLE) END < 0 THEN 0.0 ELSE CASE WHEN regexp_full_match(Outstanding_Debt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Outstanding_Debt AS DOUBLE) END END AS Outstanding_Debt,
  CASE WHEN CASE WHEN regexp_full_match(Amount_invested_monthly, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Amount_invested_monthly AS DOUBLE) END < 0 THEN 0.0 ELSE CASE WHEN regexp_full_match(Amount_invested_monthly, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Amount_invested_monthly AS DOUBLE) END END AS Amount_invested_monthly,
  CASE WHEN CASE WHEN regexp_full_match(Monthly_Balance, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Monthly_Balance AS DOUBLE) END < 0 THEN 0.0 ELSE CASE WHEN regexp_full_match(Monthly_Balance, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Monthly_Balance AS DOUBLE) END END AS Monthly_Balance,
  CASE WHEN CASE WHEN regexp_full_match(Changed_Credit_Limit, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Changed_Credit_Limit AS DOUBLE) END < 0 THEN 0.0 ELSE CASE WHEN regexp_full_match(Changed_Credit_Limit, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Changed_Credit_Limit AS DOUBLE) END END AS Changed_Credit_Limit
FROM credit_records
