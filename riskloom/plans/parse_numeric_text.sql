-- The fifteen numeric text columns parsed as plain decimal numbers.
SELECT row_id,
  CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Age AS DOUBLE) END AS Age,
  CASE WHEN regexp_full_match(Annual_Income, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Annual_Income AS DOUBLE) END AS Annual_Income,
  CASE WHEN regexp_full_match(Monthly_Inhand_Salary, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Monthly_Inhand_Salary AS DOUBLE) END AS Monthly_Inhand_Salary,
  CASE WHEN regexp_full_match(Num_Bank_Accounts, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Bank_Accounts AS DOUBLE) END AS Num_Bank_Accounts,
  CASE WHEN regexp_full_match(Num_Credit_Card, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Credit_Card AS DOUBLE) END AS Num_Credit_Card,
  CASE WHEN regexp_full_match(Interest_Rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Interest_Rate AS DOUBLE) END AS Interest_Rate,
  CASE WHEN regexp_full_match(Num_of_Loan, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_of_Loan AS DOUBLE) END AS Num_of_Loan,
  CASE WHEN regexp_full_match(Delay_from_due_date, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Delay_from_due_date AS DOUBLE) END AS Delay_from_due_date,
  CASE WHEN regexp_full_match(Changed_Credit_Limit, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Changed_Credit_Limit AS DOUBLE) END AS Changed_Credit_Limit,
  CASE WHEN regexp_full_match(Num_Credit_Inquiries, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Credit_Inquiries AS DOUBLE) END AS Num_Credit_Inquiries,
  CASE WHEN regexp_full_match(Outstanding_Debt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Outstanding_Debt AS DOUBLE) END AS Outstanding_Debt,
  CASE WHEN regexp_full_match(Credit_Utilization_Ratio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Credit_Utilization_Ratio AS DOUBLE) END AS Credit_Utilization_Ratio,
  CASE WHEN regexp_full_match(Total_EMI_per_month, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Total_EMI_per_month AS DOUBLE) END AS Total_EMI_per_month,
  CASE WHEN regexp_full_match(Amount_invested_monthly, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Amount_invested_monthly AS DOUBLE) END AS Amount_invested_monthly,
  CASE WHEN regexp_full_match(Monthly_Balance, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Monthly_Balance AS DOUBLE) END AS Monthly_Balance
FROM credit_records
