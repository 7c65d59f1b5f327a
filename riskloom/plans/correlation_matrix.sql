-- Pearson correlation of every ordered pair over pairwise-complete rows.
WITH p AS (
  SELECT
    CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Age AS DOUBLE) END AS Age,
    CASE WHEN regexp_full_match(Annual_Income, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Annual_Income AS DOUBLE) END AS Annual_Income,
    CASE WHEN regexp_full_match(Monthly_Inhand_Salary, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Monthly_Inhand_Salary AS DOUBLE) END AS Monthly_Inhand_Salary,
    CASE WHEN regexp_full_match(Num_Bank_Accounts, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Bank_Accounts AS DOUBLE) END AS Num_Bank_Accounts,
    CASE WHEN regexp_full_match(Num_Credit_Card, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Credit_Card AS DOUBLE) END AS Num_Credit_Card,
    CASE WHEN regexp_full_match(Interest_Rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Interest_Rate AS DOUBLE) END AS Interest_Rate,
    CASE WHEN regexp_full_match(Num_of_Loan, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_of_Loan AS DOUBLE) END AS Num_of_Loan,
    CASE WHEN regexp_full_match(Delay_from_due_date, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Delay_from_due_date AS DOUBLE) END AS Delay_from_due_date,
    CASE WHEN Num_of_Delayed_Payment IS NULL OR Num_of_Delayed_Payment IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') OR regexp_replace(Num_of_Delayed_Payment, '[^0-9]', '', 'g') = '' THEN NULL ELSE TRY_CAST(regexp_replace(Num_of_Delayed_Payment, '[^0-9]', '', 'g') AS DOUBLE) END AS Num_of_Delayed_Payment,
    CASE WHEN regexp_full_match(Changed_Credit_Limit, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Changed_Credit_Limit AS DOUBLE) END AS Changed_Credit_Limit,
    CASE WHEN regexp_full_match(Num_Credit_Inquiries, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Credit_Inquiries AS DOUBLE) END AS Num_Credit_Inquiries,
    CASE WHEN regexp_full_match(Outstanding_Debt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Outstanding_Debt AS DOUBLE) END AS Outstanding_Debt,
    CASE WHEN regexp_full_match(Credit_Utilization_Ratio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Credit_Utilization_Ratio AS DOUBLE) END AS Credit_Utilization_Ratio,
    CASE WHEN regexp_full_match(Total_EMI_per_month, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Total_EMI_per_month AS DOUBLE) END AS Total_EMI_per_month,
    CASE WHEN regexp_full_match(Amount_invested_monthly, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Amount_invested_monthly AS DOUBLE) END AS Amount_invested_monthly,
    CASE WHEN regexp_full_match(Monthly_Balance, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Monthly_Balance AS DOUBLE) END AS Monthly_Balance,
    CAST(12 * TRY_CAST(NULLIF(regexp_extract(Credit_History_Age, '([0-9]+)\s+Years?\s+and\s+([0-9]+)\s+Months?', 1), '') AS BIGINT) + TRY_CAST(NULLIF(regexp_extract(Credit_History_Age, '([0-9]+)\s+Years?\s+and\s+([0-9]+)\s+Months?', 2), '') AS BIGINT) AS DOUBLE) AS Credit_History_Age_Months
  FROM credit_records
),
s AS (
  SELECT 'Age' AS column_a, 'Age' AS column_b, regr_count(Age, Age) AS n, regr_sxx(Age, Age) AS sxx, regr_syy(Age, Age) AS syy, regr_sxy(Age, Age) AS sxy FROM p UNION ALL
  SELECT 'Age' AS column_a, 'Annual_Income' AS column_b, regr_count(Annual_Income, Age) AS n, regr_sxx(Annual_Income, Age) AS sxx, regr_syy(Annual_Income, Age) AS syy, regr_sxy(Annual_Income, Age) AS sxy FROM p UNION ALL
  SELECT 'Age' AS column_a, 'Monthly_Inhand_Salary' AS column_b, regr_count(Monthly_Inhand_Salary, Age) AS n, regr_sxx(Monthly_Inhand_Salary, Age) AS sxx, regr_syy(Monthly_Inhand_Salary, Age) AS syy, regr_sxy(Monthly_Inhand_Salary, Age) AS sxy FROM p UNION ALL
  SELECT 'Age' AS column_a, 'Num_Bank_Accounts' AS column_b, regr_count(Num_Bank_Accounts, Age) AS n, regr_sxx(Num_Bank_Accounts, Age) AS sxx, regr_syy(Num_Bank_Accounts, Age) AS syy, regr_sxy(Num_Bank_Accounts, Age) AS sxy FROM p UNION ALL
  SELECT 'Age' AS column_a, 'Num_Credit_Card' AS column_b, regr_count(Num_Credit_Card, Age) AS n, regr_sxx(Num_Credit_Card, Age) AS sxx, regr_syy(Num_Credit_Card, Age) AS syy, regr_sxy(Num_Credit_Card, Age) AS sxy FROM p UNION ALL
  SELECT 'Age' AS column_a, 'Interest_Rate' AS column_b, regr_count(Interest_Rate, Age) AS n, regr_sxx(Interest_Rate, Age) AS sxx, regr_syy(Interest_Rate, Age) AS syy, regr_sxy(Interest_Rate, Age) AS sxy FROM p UNION ALL
  SELECT 'Age' AS column_a, 'Num_of_Loan' AS column_b, regr_count(Num_of_Loan, Age) AS n, regr_sxx(Num_of_Loan, Age) AS sxx, regr_syy(Num_of_Loan, Age) AS syy, regr_sxy(Num_of_Loan, Age) AS sxy FROM p UNION ALL
  SELECT 'Age' AS column_a, 'Delay_from_due_date' AS column_b, regr_count(Delay_from_due_date, Age) AS n, regr_sxx(Delay_from_due_date, Age) AS sxx, regr_syy(Delay_from_due_date, Age) AS syy, regr_sxy(Delay_from_due_date, Age) AS sxy FROM p UNION ALL
  SELECT 'Age' AS column_a, 'Num_of_Delayed_Payment' AS column_b, regr_count(Num_of_Delayed_Payment, Age) AS n, regr_sxx(Num_of_Delayed_Payment, Age) AS sxx, regr_syy(Num_of_Delayed_Payment, Age) AS syy, regr_sxy(Num_of_Delayed_Payment, Age) AS sxy FROM p UNION ALL
  SELECT 'Age' AS column_a, 'Changed_Credit_Limit' AS column_b, regr_count(Changed_Credit_Limit, Age) AS n, regr_sxx(Changed_Credit_Limit, Age) AS sxx, regr_syy(Changed_Credit_Limit, Age) AS syy, regr_sxy(Changed_Credit_Limit, Age) AS sxy FROM p UNION ALL
  SELECT 'Age' AS column_a, 'Num_Credit_Inquiries' AS column_b, regr_count(Num_Credit_Inquiries, Age) AS n, regr_sxx(Num_Credit_Inquiries, Age) AS sxx, regr_syy(Num_Credit_Inquiries, Age) AS syy, regr_sxy(Num_Credit_Inquiries, Age) AS sxy FROM p UNION ALL
  SELECT 'Age' AS column_a, 'Outstanding_Debt' AS column_b, regr_count(Outstanding_Debt, Age) AS n, regr_sxx(Outstanding_Debt, Age) AS sxx, regr_syy(Outstanding_Debt, Age) AS syy, regr_sxy(Outstanding_Debt, Age) AS sxy FROM p UNION ALL
  SELECT 'Age' AS column_a, 'Credit_Utilization_Ratio' AS column_b, regr_count(Credit_Utilization_Ratio, Age) AS n, regr_sxx(Credit_Utilization_Ratio, Age) AS sxx, regr_syy(Credit_Utilization_Ratio, Age) AS syy, regr_sxy(Credit_Utilization_Ratio, Age) AS sxy FROM p UNION ALL
  SELECT 'Age' AS column_a, 'Total_EMI_per_month' AS column_b, regr_count(Total_EMI_per_month, Age) AS n, regr_sxx(Total_EMI_per_month, Age) AS sxx, regr_syy(Total_EMI_per_month, Age) AS syy, regr_sxy(Total_EMI_per_month, Age) AS sxy FROM p UNION ALL
  SELECT 'Age' AS column_a, 'Amount_invested_monthly' AS column_b, regr_count(Amount_invested_monthly, Age) AS n, regr_sxx(Amount_invested_monthly, Age) AS sxx, regr_syy(Amount_invested_monthly, Age) AS syy, regr_sxy(Amount_invested_monthly, Age) AS sxy FROM p UNION ALL
  SELECT 'Age' AS column_a, 'Monthly_Balance' AS column_b, regr_count(Monthly_Balance, Age) AS n, regr_sxx(Monthly_Balance, Age) AS sxx, regr_syy(Monthly_Balance, Age) AS syy, regr_sxy(Monthly_Balance, Age) AS sxy FROM p UNION ALL
  SELECT 'Age' AS column_a, 'Credit_History_Age_Months' AS column_b, regr_count(Credit_History_Age_Months, Age) AS n, regr_sxx(Credit_History_Age_Months, Age) AS sxx, regr_syy(Credit_History_Age_Months, Age) AS syy, regr_sxy(Credit_History_Age_Months, Age) AS sxy FROM p UNION ALL
  SELECT 'Annual_Income' AS column_a, 'Age' AS column_b, regr_count(Age, Annual_Income) AS n, regr_sxx(Age, Annual_Income) AS sxx, regr_syy(Age, Annual_Income) AS syy, regr_sxy(Age, Annual_Income) AS sxy FROM p UNION ALL
  SELECT 'Annual_Income' AS column_a, 'Annual_Income' AS column_b, regr_count(Annual_Income, Annual_Income) AS n, regr_sxx(Annual_Income, Annual_Income) AS sxx, regr_syy(Annual_Income, Annual_Income) AS syy, regr_sxy(Annual_Income, Annual_Income) AS sxy FROM p UNION ALL
  SELECT 'Annual_Income' AS column_a, 'Monthly_Inhand_Salary' AS column_b, regr_count(Monthly_Inhand_Salary, Annual_Income) AS n, regr_sxx(Monthly_Inhand_Salary, Annual_Income) AS sxx, regr_syy(Monthly_Inhand_Salary, Annual_Income) AS syy, regr_sxy(Monthly_Inhand_Salary, Annual_Income) AS sxy FROM p UNION ALL
  SELECT 'Annual_Income' AS column_a, 'Num_Bank_Accounts' AS column_b, regr_count(Num_Bank_Accounts, Annual_Income) AS n, regr_sxx(Num_Bank_Accounts, Annual_Income) AS sxx, regr_syy(Num_Bank_Accounts, Annual_Income) AS syy, regr_sxy(Num_Bank_Accounts, Annual_Income) AS sxy FROM p UNION ALL
  SELECT 'Annual_Income' AS column_a, 'Num_Credit_Card' AS column_b, regr_count(Num_Credit_Card, Annual_Income) AS n, regr_sxx(Num_Credit_Card, Annual_Income) AS sxx, regr_syy(Num_Credit_Card, Annual_Income) AS syy, regr_sxy(Num_Credit_Card, Annual_Income) AS sxy FROM p UNION ALL
  SELECT 'Annual_Income' AS column_a, 'Interest_Rate' AS column_b, regr_count(Interest_Rate, Annual_Income) AS n, regr_sxx(Interest_Rate, Annual_Income) AS sxx, regr_syy(Interest_Rate, Annual_Income) AS syy, regr_sxy(Interest_Rate, Annual_Income) AS sxy FROM p UNION ALL
  SELECT 'Annual_Income' AS column_a, 'Num_of_Loan' AS column_b, regr_count(Num_of_Loan, Annual_Income) AS n, regr_sxx(Num_of_Loan, Annual_Income) AS sxx, regr_syy(Num_of_Loan, Annual_Income) AS syy, regr_sxy(Num_of_Loan, Annual_Income) AS sxy FROM p UNION ALL
  SELECT 'Annual_Income' AS column_a, 'Delay_from_due_date' AS column_b, regr_count(Delay_from_due_date, Annual_Income) AS n, regr_sxx(Delay_from_due_date, Annual_Income) AS sxx, regr_syy(Delay_from_due_date, Annual_Income) AS syy, regr_sxy(Delay_from_due_date, Annual_Income) AS sxy FROM p UNION ALL
  SELECT 'Annual_Income' AS column_a, 'Num_of_Delayed_Payment' AS column_b, regr_count(Num_of_Delayed_Payment, Annual_Income) AS n, regr_sxx(Num_of_Delayed_Payment, Annual_Income) AS sxx, regr_syy(Num_of_Delayed_Payment, Annual_Income) AS syy, regr_sxy(Num_of_Delayed_Payment, Annual_Income) AS sxy FROM p UNION ALL
  SELECT 'Annual_Income' AS column_a, 'Changed_Credit_Limit' AS column_b, regr_count(Changed_Credit_Limit, Annual_Income) AS n, regr_sxx(Changed_Credit_Limit, Annual_Income) AS sxx, regr_syy(Changed_Credit_Limit, Annual_Income) AS syy, regr_sxy(Changed_Credit_Limit, Annual_Income) AS sxy FROM p UNION ALL
  SELECT 'Annual_Income' AS column_a, 'Num_Credit_Inquiries' AS column_b, regr_count(Num_Credit_Inquiries, Annual_Income) AS n, regr_sxx(Num_Credit_Inquiries, Annual_Income) AS sxx, regr_syy(Num_Credit_Inquiries, Annual_Income) AS syy, regr_sxy(Num_Credit_Inquiries, Annual_Income) AS sxy FROM p UNION ALL
  SELECT 'Annual_Income' AS column_a, 'Outstanding_Debt' AS column_b, regr_count(Outstanding_Debt, Annual_Income) AS n, regr_sxx(Outstanding_Debt, Annual_Income) AS sxx, regr_syy(Outstanding_Debt, Annual_Income) AS syy, regr_sxy(Outstanding_Debt, Annual_Income) AS sxy FROM p UNION ALL
  SELECT 'Annual_Income' AS column_a, 'Credit_Utilization_Ratio' AS column_b, regr_count(Credit_Utilization_Ratio, Annual_Income) AS n, regr_sxx(Credit_Utilization_Ratio, Annual_Income) AS sxx, regr_syy(Credit_Utilization_Ratio, Annual_Income) AS syy, regr_sxy(Credit_Utilization_Ratio, Annual_Income) AS sxy FROM p UNION ALL
  SELECT 'Annual_Income' AS column_a, 'Total_EMI_per_month' AS column_b, regr_count(Total_EMI_per_month, Annual_Income) AS n, regr_sxx(Total_EMI_per_month, Annual_Income) AS sxx, regr_syy(Total_EMI_per_month, Annual_Income) AS syy, regr_sxy(Total_EMI_per_month, Annual_Income) AS sxy FROM p UNION ALL
  SELECT 'Annual_Income' AS column_a, 'Amount_invested_monthly' AS column_b, regr_count(Amount_invested_monthly, Annual_Income) AS n, regr_sxx(Amount_invested_monthly, Annual_Income) AS sxx, regr_syy(Amount_invested_monthly, Annual_Income) AS syy, regr_sxy(Amount_invested_monthly, Annual_Income) AS sxy FROM p UNION ALL
  SELECT 'Annual_Income' AS column_a, 'Monthly_Balance' AS column_b, regr_count(Monthly_Balance, Annual_Income) AS n, regr_sxx(Monthly_Balance, Annual_Income) AS sxx, regr_syy(Monthly_Balance, Annual_Income) AS syy, regr_sxy(Monthly_Balance, Annual_Income) AS sxy FROM p UNION ALL
  SELECT 'Annual_Income' AS column_a, 'Credit_History_Age_Months' AS column_b, regr_count(Credit_History_Age_Months, Annual_Income) AS n, regr_sxx(Credit_History_Age_Months, Annual_Income) AS sxx, regr_syy(Credit_History_Age_Months, Annual_Income) AS syy, regr_sxy(Credit_History_Age_Months, Annual_Income) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_a, 'Age' AS column_b, regr_count(Age, Monthly_Inhand_Salary) AS n, regr_sxx(Age, Monthly_Inhand_Salary) AS sxx, regr_syy(Age, Monthly_Inhand_Salary) AS syy, regr_sxy(Age, Monthly_Inhand_Salary) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_a, 'Annual_Income' AS column_b, regr_count(Annual_Income, Monthly_Inhand_Salary) AS n, regr_sxx(Annual_Income, Monthly_Inhand_Salary) AS sxx, regr_syy(Annual_Income, Monthly_Inhand_Salary) AS syy, regr_sxy(Annual_Income, Monthly_Inhand_Salary) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_a, 'Monthly_Inhand_Salary' AS column_b, regr_count(Monthly_Inhand_Salary, Monthly_Inhand_Salary) AS n, regr_sxx(Monthly_Inhand_Salary, Monthly_Inhand_Salary) AS sxx, regr_syy(Monthly_Inhand_Salary, Monthly_Inhand_Salary) AS syy, regr_sxy(Monthly_Inhand_Salary, Monthly_Inhand_Salary) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_a, 'Num_Bank_Accounts' AS column_b, regr_count(Num_Bank_Accounts, Monthly_Inhand_Salary) AS n, regr_sxx(Num_Bank_Accounts, Monthly_Inhand_Salary) AS sxx, regr_syy(Num_Bank_Accounts, Monthly_Inhand_Salary) AS syy, regr_sxy(Num_Bank_Accounts, Monthly_Inhand_Salary) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_a, 'Num_Credit_Card' AS column_b, regr_count(Num_Credit_Card, Monthly_Inhand_Salary) AS n, regr_sxx(Num_Credit_Card, Monthly_Inhand_Salary) AS sxx, regr_syy(Num_Credit_Card, Monthly_Inhand_Salary) AS syy, regr_sxy(Num_Credit_Card, Monthly_Inhand_Salary) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_a, 'Interest_Rate' AS column_b, regr_count(Interest_Rate, Monthly_Inhand_Salary) AS n, regr_sxx(Interest_Rate, Monthly_Inhand_Salary) AS sxx, regr_syy(Interest_Rate, Monthly_Inhand_Salary) AS syy, regr_sxy(Interest_Rate, Monthly_Inhand_Salary) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_a, 'Num_of_Loan' AS column_b, regr_count(Num_of_Loan, Monthly_Inhand_Salary) AS n, regr_sxx(Num_of_Loan, Monthly_Inhand_Salary) AS sxx, regr_syy(Num_of_Loan, Monthly_Inhand_Salary) AS syy, regr_sxy(Num_of_Loan, Monthly_Inhand_Salary) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_a, 'Delay_from_due_date' AS column_b, regr_count(Delay_from_due_date, Monthly_Inhand_Salary) AS n, regr_sxx(Delay_from_due_date, Monthly_Inhand_Salary) AS sxx, regr_syy(Delay_from_due_date, Monthly_Inhand_Salary) AS syy, regr_sxy(Delay_from_due_date, Monthly_Inhand_Salary) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_a, 'Num_of_Delayed_Payment' AS column_b, regr_count(Num_of_Delayed_Payment, Monthly_Inhand_Salary) AS n, regr_sxx(Num_of_Delayed_Payment, Monthly_Inhand_Salary) AS sxx, regr_syy(Num_of_Delayed_Payment, Monthly_Inhand_Salary) AS syy, regr_sxy(Num_of_Delayed_Payment, Monthly_Inhand_Salary) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_a, 'Changed_Credit_Limit' AS column_b, regr_count(Changed_Credit_Limit, Monthly_Inhand_Salary) AS n, regr_sxx(Changed_Credit_Limit, Monthly_Inhand_Salary) AS sxx, regr_syy(Changed_Credit_Limit, Monthly_Inhand_Salary) AS syy, regr_sxy(Changed_Credit_Limit, Monthly_Inhand_Salary) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_a, 'Num_Credit_Inquiries' AS column_b, regr_count(Num_Credit_Inquiries, Monthly_Inhand_Salary) AS n, regr_sxx(Num_Credit_Inquiries, Monthly_Inhand_Salary) AS sxx, regr_syy(Num_Credit_Inquiries, Monthly_Inhand_Salary) AS syy, regr_sxy(Num_Credit_Inquiries, Monthly_Inhand_Salary) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_a, 'Outstanding_Debt' AS column_b, regr_count(Outstanding_Debt, Monthly_Inhand_Salary) AS n, regr_sxx(Outstanding_Debt, Monthly_Inhand_Salary) AS sxx, regr_syy(Outstanding_Debt, Monthly_Inhand_Salary) AS syy, regr_sxy(Outstanding_Debt, Monthly_Inhand_Salary) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_a, 'Credit_Utilization_Ratio' AS column_b, regr_count(Credit_Utilization_Ratio, Monthly_Inhand_Salary) AS n, regr_sxx(Credit_Utilization_Ratio, Monthly_Inhand_Salary) AS sxx, regr_syy(Credit_Utilization_Ratio, Monthly_Inhand_Salary) AS syy, regr_sxy(Credit_Utilization_Ratio, Monthly_Inhand_Salary) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_a, 'Total_EMI_per_month' AS column_b, regr_count(Total_EMI_per_month, Monthly_Inhand_Salary) AS n, regr_sxx(Total_EMI_per_month, Monthly_Inhand_Salary) AS sxx, regr_syy(Total_EMI_per_month, Monthly_Inhand_Salary) AS syy, regr_sxy(Total_EMI_per_month, Monthly_Inhand_Salary) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_a, 'Amount_invested_monthly' AS column_b, regr_count(Amount_invested_monthly, Monthly_Inhand_Salary) AS n, regr_sxx(Amount_invested_monthly, Monthly_Inhand_Salary) AS sxx, regr_syy(Amount_invested_monthly, Monthly_Inhand_Salary) AS syy, regr_sxy(Amount_invested_monthly, Monthly_Inhand_Salary) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_a, 'Monthly_Balance' AS column_b, regr_count(Monthly_Balance, Monthly_Inhand_Salary) AS n, regr_sxx(Monthly_Balance, Monthly_Inhand_Salary) AS sxx, regr_syy(Monthly_Balance, Monthly_Inhand_Salary) AS syy, regr_sxy(Monthly_Balance, Monthly_Inhand_Salary) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Inhand_Salary' AS column_a, 'Credit_History_Age_Months' AS column_b, regr_count(Credit_History_Age_Months, Monthly_Inhand_Salary) AS n, regr_sxx(Credit_History_Age_Months, Monthly_Inhand_Salary) AS sxx, regr_syy(Credit_History_Age_Months, Monthly_Inhand_Salary) AS syy, regr_sxy(Credit_History_Age_Months, Monthly_Inhand_Salary) AS sxy FROM p UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_a, 'Age' AS column_b, regr_count(Age, Num_Bank_Accounts) AS n, regr_sxx(Age, Num_Bank_Accounts) AS sxx, regr_syy(Age, Num_Bank_Accounts) AS syy, regr_sxy(Age, Num_Bank_Accounts) AS sxy FROM p UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_a, 'Annual_Income' AS column_b, regr_count(Annual_Income, Num_Bank_Accounts) AS n, regr_sxx(Annual_Income, Num_Bank_Accounts) AS sxx, regr_syy(Annual_Income, Num_Bank_Accounts) AS syy, regr_sxy(Annual_Income, Num_Bank_Accounts) AS sxy FROM p UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_a, 'Monthly_Inhand_Salary' AS column_b, regr_count(Monthly_Inhand_Salary, Num_Bank_Accounts) AS n, regr_sxx(Monthly_Inhand_Salary, Num_Bank_Accounts) AS sxx, regr_syy(Monthly_Inhand_Salary, Num_Bank_Accounts) AS syy, regr_sxy(Monthly_Inhand_Salary, Num_Bank_Accounts) AS sxy FROM p UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_a, 'Num_Bank_Accounts' AS column_b, regr_count(Num_Bank_Accounts, Num_Bank_Accounts) AS n, regr_sxx(Num_Bank_Accounts, Num_Bank_Accounts) AS sxx, regr_syy(Num_Bank_Accounts, Num_Bank_Accounts) AS syy, regr_sxy(Num_Bank_Accounts, Num_Bank_Accounts) AS sxy FROM p UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_a, 'Num_Credit_Card' AS column_b, regr_count(Num_Credit_Card, Num_Bank_Accounts) AS n, regr_sxx(Num_Credit_Card, Num_Bank_Accounts) AS sxx, regr_syy(Num_Credit_Card, Num_Bank_Accounts) AS syy, regr_sxy(Num_Credit_Card, Num_Bank_Accounts) AS sxy FROM p UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_a, 'Interest_Rate' AS column_b, regr_count(Interest_Rate, Num_Bank_Accounts) AS n, regr_sxx(Interest_Rate, Num_Bank_Accounts) AS sxx, regr_syy(Interest_Rate, Num_Bank_Accounts) AS syy, regr_sxy(Interest_Rate, Num_Bank_Accounts) AS sxy FROM p UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_a, 'Num_of_Loan' AS column_b, regr_count(Num_of_Loan, Num_Bank_Accounts) AS n, regr_sxx(Num_of_Loan, Num_Bank_Accounts) AS sxx, regr_syy(Num_of_Loan, Num_Bank_Accounts) AS syy, regr_sxy(Num_of_Loan, Num_Bank_Accounts) AS sxy FROM p UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_a, 'Delay_from_due_date' AS column_b, regr_count(Delay_from_due_date, Num_Bank_Accounts) AS n, regr_sxx(Delay_from_due_date, Num_Bank_Accounts) AS sxx, regr_syy(Delay_from_due_date, Num_Bank_Accounts) AS syy, regr_sxy(Delay_from_due_date, Num_Bank_Accounts) AS sxy FROM p UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_a, 'Num_of_Delayed_Payment' AS column_b, regr_count(Num_of_Delayed_Payment, Num_Bank_Accounts) AS n, regr_sxx(Num_of_Delayed_Payment, Num_Bank_Accounts) AS sxx, regr_syy(Num_of_Delayed_Payment, Num_Bank_Accounts) AS syy, regr_sxy(Num_of_Delayed_Payment, Num_Bank_Accounts) AS sxy FROM p UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_a, 'Changed_Credit_Limit' AS column_b, regr_count(Changed_Credit_Limit, Num_Bank_Accounts) AS n, regr_sxx(Changed_Credit_Limit, Num_Bank_Accounts) AS sxx, regr_syy(Changed_Credit_Limit, Num_Bank_Accounts) AS syy, regr_sxy(Changed_Credit_Limit, Num_Bank_Accounts) AS sxy FROM p UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_a, 'Num_Credit_Inquiries' AS column_b, regr_count(Num_Credit_Inquiries, Num_Bank_Accounts) AS n, regr_sxx(Num_Credit_Inquiries, Num_Bank_Accounts) AS sxx, regr_syy(Num_Credit_Inquiries, Num_Bank_Accounts) AS syy, regr_sxy(Num_Credit_Inquiries, Num_Bank_Accounts) AS sxy FROM p UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_a, 'Outstanding_Debt' AS column_b, regr_count(Outstanding_Debt, Num_Bank_Accounts) AS n, regr_sxx(Outstanding_Debt, Num_Bank_Accounts) AS sxx, regr_syy(Outstanding_Debt, Num_Bank_Accounts) AS syy, regr_sxy(Outstanding_Debt, Num_Bank_Accounts) AS sxy FROM p UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_a, 'Credit_Utilization_Ratio' AS column_b, regr_count(Credit_Utilization_Ratio, Num_Bank_Accounts) AS n, regr_sxx(Credit_Utilization_Ratio, Num_Bank_Accounts) AS sxx, regr_syy(Credit_Utilization_Ratio, Num_Bank_Accounts) AS syy, regr_sxy(Credit_Utilization_Ratio, Num_Bank_Accounts) AS sxy FROM p UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_a, 'Total_EMI_per_month' AS column_b, regr_count(Total_EMI_per_month, Num_Bank_Accounts) AS n, regr_sxx(Total_EMI_per_month, Num_Bank_Accounts) AS sxx, regr_syy(Total_EMI_per_month, Num_Bank_Accounts) AS syy, regr_sxy(Total_EMI_per_month, Num_Bank_Accounts) AS sxy FROM p UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_a, 'Amount_invested_monthly' AS column_b, regr_count(Amount_invested_monthly, Num_Bank_Accounts) AS n, regr_sxx(Amount_invested_monthly, Num_Bank_Accounts) AS sxx, regr_syy(Amount_invested_monthly, Num_Bank_Accounts) AS syy, regr_sxy(Amount_invested_monthly, Num_Bank_Accounts) AS sxy FROM p UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_a, 'Monthly_Balance' AS column_b, regr_count(Monthly_Balance, Num_Bank_Accounts) AS n, regr_sxx(Monthly_Balance, Num_Bank_Accounts) AS sxx, regr_syy(Monthly_Balance, Num_Bank_Accounts) AS syy, regr_sxy(Monthly_Balance, Num_Bank_Accounts) AS sxy FROM p UNION ALL
  SELECT 'Num_Bank_Accounts' AS column_a, 'Credit_History_Age_Months' AS column_b, regr_count(Credit_History_Age_Months, Num_Bank_Accounts) AS n, regr_sxx(Credit_History_Age_Months, Num_Bank_Accounts) AS sxx, regr_syy(Credit_History_Age_Months, Num_Bank_Accounts) AS syy, regr_sxy(Credit_History_Age_Months, Num_Bank_Accounts) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Card' AS column_a, 'Age' AS column_b, regr_count(Age, Num_Credit_Card) AS n, regr_sxx(Age, Num_Credit_Card) AS sxx, regr_syy(Age, Num_Credit_Card) AS syy, regr_sxy(Age, Num_Credit_Card) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Card' AS column_a, 'Annual_Income' AS column_b, regr_count(Annual_Income, Num_Credit_Card) AS n, regr_sxx(Annual_Income, Num_Credit_Card) AS sxx, regr_syy(Annual_Income, Num_Credit_Card) AS syy, regr_sxy(Annual_Income, Num_Credit_Card) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Card' AS column_a, 'Monthly_Inhand_Salary' AS column_b, regr_count(Monthly_Inhand_Salary, Num_Credit_Card) AS n, regr_sxx(Monthly_Inhand_Salary, Num_Credit_Card) AS sxx, regr_syy(Monthly_Inhand_Salary, Num_Credit_Card) AS syy, regr_sxy(Monthly_Inhand_Salary, Num_Credit_Card) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Card' AS column_a, 'Num_Bank_Accounts' AS column_b, regr_count(Num_Bank_Accounts, Num_Credit_Card) AS n, regr_sxx(Num_Bank_Accounts, Num_Credit_Card) AS sxx, regr_syy(Num_Bank_Accounts, Num_Credit_Card) AS syy, regr_sxy(Num_Bank_Accounts, Num_Credit_Card) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Card' AS column_a, 'Num_Credit_Card' AS column_b, regr_count(Num_Credit_Card, Num_Credit_Card) AS n, regr_sxx(Num_Credit_Card, Num_Credit_Card) AS sxx, regr_syy(Num_Credit_Card, Num_Credit_Card) AS syy, regr_sxy(Num_Credit_Card, Num_Credit_Card) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Card' AS column_a, 'Interest_Rate' AS column_b, regr_count(Interest_Rate, Num_Credit_Card) AS n, regr_sxx(Interest_Rate, Num_Credit_Card) AS sxx, regr_syy(Interest_Rate, Num_Credit_Card) AS syy, regr_sxy(Interest_Rate, Num_Credit_Card) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Card' AS column_a, 'Num_of_Loan' AS column_b, regr_count(Num_of_Loan, Num_Credit_Card) AS n, regr_sxx(Num_of_Loan, Num_Credit_Card) AS sxx, regr_syy(Num_of_Loan, Num_Credit_Card) AS syy, regr_sxy(Num_of_Loan, Num_Credit_Card) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Card' AS column_a, 'Delay_from_due_date' AS column_b, regr_count(Delay_from_due_date, Num_Credit_Card) AS n, regr_sxx(Delay_from_due_date, Num_Credit_Card) AS sxx, regr_syy(Delay_from_due_date, Num_Credit_Card) AS syy, regr_sxy(Delay_from_due_date, Num_Credit_Card) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Card' AS column_a, 'Num_of_Delayed_Payment' AS column_b, regr_count(Num_of_Delayed_Payment, Num_Credit_Card) AS n, regr_sxx(Num_of_Delayed_Payment, Num_Credit_Card) AS sxx, regr_syy(Num_of_Delayed_Payment, Num_Credit_Card) AS syy, regr_sxy(Num_of_Delayed_Payment, Num_Credit_Card) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Card' AS column_a, 'Changed_Credit_Limit' AS column_b, regr_count(Changed_Credit_Limit, Num_Credit_Card) AS n, regr_sxx(Changed_Credit_Limit, Num_Credit_Card) AS sxx, regr_syy(Changed_Credit_Limit, Num_Credit_Card) AS syy, regr_sxy(Changed_Credit_Limit, Num_Credit_Card) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Card' AS column_a, 'Num_Credit_Inquiries' AS column_b, regr_count(Num_Credit_Inquiries, Num_Credit_Card) AS n, regr_sxx(Num_Credit_Inquiries, Num_Credit_Card) AS sxx, regr_syy(Num_Credit_Inquiries, Num_Credit_Card) AS syy, regr_sxy(Num_Credit_Inquiries, Num_Credit_Card) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Card' AS column_a, 'Outstanding_Debt' AS column_b, regr_count(Outstanding_Debt, Num_Credit_Card) AS n, regr_sxx(Outstanding_Debt, Num_Credit_Card) AS sxx, regr_syy(Outstanding_Debt, Num_Credit_Card) AS syy, regr_sxy(Outstanding_Debt, Num_Credit_Card) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Card' AS column_a, 'Credit_Utilization_Ratio' AS column_b, regr_count(Credit_Utilization_Ratio, Num_Credit_Card) AS n, regr_sxx(Credit_Utilization_Ratio, Num_Credit_Card) AS sxx, regr_syy(Credit_Utilization_Ratio, Num_Credit_Card) AS syy, regr_sxy(Credit_Utilization_Ratio, Num_Credit_Card) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Card' AS column_a, 'Total_EMI_per_month' AS column_b, regr_count(Total_EMI_per_month, Num_Credit_Card) AS n, regr_sxx(Total_EMI_per_month, Num_Credit_Card) AS sxx, regr_syy(Total_EMI_per_month, Num_Credit_Card) AS syy, regr_sxy(Total_EMI_per_month, Num_Credit_Card) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Card' AS column_a, 'Amount_invested_monthly' AS column_b, regr_count(Amount_invested_monthly, Num_Credit_Card) AS n, regr_sxx(Amount_invested_monthly, Num_Credit_Card) AS sxx, regr_syy(Amount_invested_monthly, Num_Credit_Card) AS syy, regr_sxy(Amount_invested_monthly, Num_Credit_Card) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Card' AS column_a, 'Monthly_Balance' AS column_b, regr_count(Monthly_Balance, Num_Credit_Card) AS n, regr_sxx(Monthly_Balance, Num_Credit_Card) AS sxx, regr_syy(Monthly_Balance, Num_Credit_Card) AS syy, regr_sxy(Monthly_Balance, Num_Credit_Card) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Card' AS column_a, 'Credit_History_Age_Months' AS column_b, regr_count(Credit_History_Age_Months, Num_Credit_Card) AS n, regr_sxx(Credit_History_Age_Months, Num_Credit_Card) AS sxx, regr_syy(Credit_History_Age_Months, Num_Credit_Card) AS syy, regr_sxy(Credit_History_Age_Months, Num_Credit_Card) AS sxy FROM p UNION ALL
  SELECT 'Interest_Rate' AS column_a, 'Age' AS column_b, regr_count(Age, Interest_Rate) AS n, regr_sxx(Age, Interest_Rate) AS sxx, regr_syy(Age, Interest_Rate) AS syy, regr_sxy(Age, Interest_Rate) AS sxy FROM p UNION ALL
  SELECT 'Interest_Rate' AS column_a, 'Annual_Income' AS column_b, regr_count(Annual_Income, Interest_Rate) AS n, regr_sxx(Annual_Income, Interest_Rate) AS sxx, regr_syy(Annual_Income, Interest_Rate) AS syy, regr_sxy(Annual_Income, Interest_Rate) AS sxy FROM p UNION ALL
  SELECT 'Interest_Rate' AS column_a, 'Monthly_Inhand_Salary' AS column_b, regr_count(Monthly_Inhand_Salary, Interest_Rate) AS n, regr_sxx(Monthly_Inhand_Salary, Interest_Rate) AS sxx, regr_syy(Monthly_Inhand_Salary, Interest_Rate) AS syy, regr_sxy(Monthly_Inhand_Salary, Interest_Rate) AS sxy FROM p UNION ALL
  SELECT 'Interest_Rate' AS column_a, 'Num_Bank_Accounts' AS column_b, regr_count(Num_Bank_Accounts, Interest_Rate) AS n, regr_sxx(Num_Bank_Accounts, Interest_Rate) AS sxx, regr_syy(Num_Bank_Accounts, Interest_Rate) AS syy, regr_sxy(Num_Bank_Accounts, Interest_Rate) AS sxy FROM p UNION ALL
  SELECT 'Interest_Rate' AS column_a, 'Num_Credit_Card' AS column_b, regr_count(Num_Credit_Card, Interest_Rate) AS n, regr_sxx(Num_Credit_Card, Interest_Rate) AS sxx, regr_syy(Num_Credit_Card, Interest_Rate) AS syy, regr_sxy(Num_Credit_Card, Interest_Rate) AS sxy FROM p UNION ALL
  SELECT 'Interest_Rate' AS column_a, 'Interest_Rate' AS column_b, regr_count(Interest_Rate, Interest_Rate) AS n, regr_sxx(Interest_Rate, Interest_Rate) AS sxx, regr_syy(Interest_Rate, Interest_Rate) AS syy, regr_sxy(Interest_Rate, Interest_Rate) AS sxy FROM p UNION ALL
  SELECT 'Interest_Rate' AS column_a, 'Num_of_Loan' AS column_b, regr_count(Num_of_Loan, Interest_Rate) AS n, regr_sxx(Num_of_Loan, Interest_Rate) AS sxx, regr_syy(Num_of_Loan, Interest_Rate) AS syy, regr_sxy(Num_of_Loan, Interest_Rate) AS sxy FROM p UNION ALL
  SELECT 'Interest_Rate' AS column_a, 'Delay_from_due_date' AS column_b, regr_count(Delay_from_due_date, Interest_Rate) AS n, regr_sxx(Delay_from_due_date, Interest_Rate) AS sxx, regr_syy(Delay_from_due_date, Interest_Rate) AS syy, regr_sxy(Delay_from_due_date, Interest_Rate) AS sxy FROM p UNION ALL
  SELECT 'Interest_Rate' AS column_a, 'Num_of_Delayed_Payment' AS column_b, regr_count(Num_of_Delayed_Payment, Interest_Rate) AS n, regr_sxx(Num_of_Delayed_Payment, Interest_Rate) AS sxx, regr_syy(Num_of_Delayed_Payment, Interest_Rate) AS syy, regr_sxy(Num_of_Delayed_Payment, Interest_Rate) AS sxy FROM p UNION ALL
  SELECT 'Interest_Rate' AS column_a, 'Changed_Credit_Limit' AS column_b, regr_count(Changed_Credit_Limit, Interest_Rate) AS n, regr_sxx(Changed_Credit_Limit, Interest_Rate) AS sxx, regr_syy(Changed_Credit_Limit, Interest_Rate) AS syy, regr_sxy(Changed_Credit_Limit, Interest_Rate) AS sxy FROM p UNION ALL
  SELECT 'Interest_Rate' AS column_a, 'Num_Credit_Inquiries' AS column_b, regr_count(Num_Credit_Inquiries, Interest_Rate) AS n, regr_sxx(Num_Credit_Inquiries, Interest_Rate) AS sxx, regr_syy(Num_Credit_Inquiries, Interest_Rate) AS syy, regr_sxy(Num_Credit_Inquiries, Interest_Rate) AS sxy FROM p UNION ALL
  SELECT 'Interest_Rate' AS column_a, 'Outstanding_Debt' AS column_b, regr_count(Outstanding_Debt, Interest_Rate) AS n, regr_sxx(Outstanding_Debt, Interest_Rate) AS sxx, regr_syy(Outstanding_Debt, Interest_Rate) AS syy, regr_sxy(Outstanding_Debt, Interest_Rate) AS sxy FROM p UNION ALL
  SELECT 'Interest_Rate' AS column_a, 'Credit_Utilization_Ratio' AS column_b, regr_count(Credit_Utilization_Ratio, Interest_Rate) AS n, regr_sxx(Credit_Utilization_Ratio, Interest_Rate) AS sxx, regr_syy(Credit_Utilization_Ratio, Interest_Rate) AS syy, regr_sxy(Credit_Utilization_Ratio, Interest_Rate) AS sxy FROM p UNION ALL
  SELECT 'Interest_Rate' AS column_a, 'Total_EMI_per_month' AS column_b, regr_count(Total_EMI_per_month, Interest_Rate) AS n, regr_sxx(Total_EMI_per_month, Interest_Rate) AS sxx, regr_syy(Total_EMI_per_month, Interest_Rate) AS syy, regr_sxy(Total_EMI_per_month, Interest_Rate) AS sxy FROM p UNION ALL
  SELECT 'Interest_Rate' AS column_a, 'Amount_invested_monthly' AS column_b, regr_count(Amount_invested_monthly, Interest_Rate) AS n, regr_sxx(Amount_invested_monthly, Interest_Rate) AS sxx, regr_syy(Amount_invested_monthly, Interest_Rate) AS syy, regr_sxy(Amount_invested_monthly, Interest_Rate) AS sxy FROM p UNION ALL
  SELECT 'Interest_Rate' AS column_a, 'Monthly_Balance' AS column_b, regr_count(Monthly_Balance, Interest_Rate) AS n, regr_sxx(Monthly_Balance, Interest_Rate) AS sxx, regr_syy(Monthly_Balance, Interest_Rate) AS syy, regr_sxy(Monthly_Balance, Interest_Rate) AS sxy FROM p UNION ALL
  SELECT 'Interest_Rate' AS column_a, 'Credit_History_Age_Months' AS column_b, regr_count(Credit_History_Age_Months, Interest_Rate) AS n, regr_sxx(Credit_History_Age_Months, Interest_Rate) AS sxx, regr_syy(Credit_History_Age_Months, Interest_Rate) AS syy, regr_sxy(Credit_History_Age_Months, Interest_Rate) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Loan' AS column_a, 'Age' AS column_b, regr_count(Age, Num_of_Loan) AS n, regr_sxx(Age, Num_of_Loan) AS sxx, regr_syy(Age, Num_of_Loan) AS syy, regr_sxy(Age, Num_of_Loan) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Loan' AS column_a, 'Annual_Income' AS column_b, regr_count(Annual_Income, Num_of_Loan) AS n, regr_sxx(Annual_Income, Num_of_Loan) AS sxx, regr_syy(Annual_Income, Num_of_Loan) AS syy, regr_sxy(Annual_Income, Num_of_Loan) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Loan' AS column_a, 'Monthly_Inhand_Salary' AS column_b, regr_count(Monthly_Inhand_Salary, Num_of_Loan) AS n, regr_sxx(Monthly_Inhand_Salary, Num_of_Loan) AS sxx, regr_syy(Monthly_Inhand_Salary, Num_of_Loan) AS syy, regr_sxy(Monthly_Inhand_Salary, Num_of_Loan) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Loan' AS column_a, 'Num_Bank_Accounts' AS column_b, regr_count(Num_Bank_Accounts, Num_of_Loan) AS n, regr_sxx(Num_Bank_Accounts, Num_of_Loan) AS sxx, regr_syy(Num_Bank_Accounts, Num_of_Loan) AS syy, regr_sxy(Num_Bank_Accounts, Num_of_Loan) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Loan' AS column_a, 'Num_Credit_Card' AS column_b, regr_count(Num_Credit_Card, Num_of_Loan) AS n, regr_sxx(Num_Credit_Card, Num_of_Loan) AS sxx, regr_syy(Num_Credit_Card, Num_of_Loan) AS syy, regr_sxy(Num_Credit_Card, Num_of_Loan) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Loan' AS column_a, 'Interest_Rate' AS column_b, regr_count(Interest_Rate, Num_of_Loan) AS n, regr_sxx(Interest_Rate, Num_of_Loan) AS sxx, regr_syy(Interest_Rate, Num_of_Loan) AS syy, regr_sxy(Interest_Rate, Num_of_Loan) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Loan' AS column_a, 'Num_of_Loan' AS column_b, regr_count(Num_of_Loan, Num_of_Loan) AS n, regr_sxx(Num_of_Loan, Num_of_Loan) AS sxx, regr_syy(Num_of_Loan, Num_of_Loan) AS syy, regr_sxy(Num_of_Loan, Num_of_Loan) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Loan' AS column_a, 'Delay_from_due_date' AS column_b, regr_count(Delay_from_due_date, Num_of_Loan) AS n, regr_sxx(Delay_from_due_date, Num_of_Loan) AS sxx, regr_syy(Delay_from_due_date, Num_of_Loan) AS syy, regr_sxy(Delay_from_due_date, Num_of_Loan) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Loan' AS column_a, 'Num_of_Delayed_Payment' AS column_b, regr_count(Num_of_Delayed_Payment, Num_of_Loan) AS n, regr_sxx(Num_of_Delayed_Payment, Num_of_Loan) AS sxx, regr_syy(Num_of_Delayed_Payment, Num_of_Loan) AS syy, regr_sxy(Num_of_Delayed_Payment, Num_of_Loan) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Loan' AS column_a, 'Changed_Credit_Limit' AS column_b, regr_count(Changed_Credit_Limit, Num_of_Loan) AS n, regr_sxx(Changed_Credit_Limit, Num_of_Loan) AS sxx, regr_syy(Changed_Credit_Limit, Num_of_Loan) AS syy, regr_sxy(Changed_Credit_Limit, Num_of_Loan) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Loan' AS column_a, 'Num_Credit_Inquiries' AS column_b, regr_count(Num_Credit_Inquiries, Num_of_Loan) AS n, regr_sxx(Num_Credit_Inquiries, Num_of_Loan) AS sxx, regr_syy(Num_Credit_Inquiries, Num_of_Loan) AS syy, regr_sxy(Num_Credit_Inquiries, Num_of_Loan) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Loan' AS column_a, 'Outstanding_Debt' AS column_b, regr_count(Outstanding_Debt, Num_of_Loan) AS n, regr_sxx(Outstanding_Debt, Num_of_Loan) AS sxx, regr_syy(Outstanding_Debt, Num_of_Loan) AS syy, regr_sxy(Outstanding_Debt, Num_of_Loan) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Loan' AS column_a, 'Credit_Utilization_Ratio' AS column_b, regr_count(Credit_Utilization_Ratio, Num_of_Loan) AS n, regr_sxx(Credit_Utilization_Ratio, Num_of_Loan) AS sxx, regr_syy(Credit_Utilization_Ratio, Num_of_Loan) AS syy, regr_sxy(Credit_Utilization_Ratio, Num_of_Loan) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Loan' AS column_a, 'Total_EMI_per_month' AS column_b, regr_count(Total_EMI_per_month, Num_of_Loan) AS n, regr_sxx(Total_EMI_per_month, Num_of_Loan) AS sxx, regr_syy(Total_EMI_per_month, Num_of_Loan) AS syy, regr_sxy(Total_EMI_per_month, Num_of_Loan) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Loan' AS column_a, 'Amount_invested_monthly' AS column_b, regr_count(Amount_invested_monthly, Num_of_Loan) AS n, regr_sxx(Amount_invested_monthly, Num_of_Loan) AS sxx, regr_syy(Amount_invested_monthly, Num_of_Loan) AS syy, regr_sxy(Amount_invested_monthly, Num_of_Loan) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Loan' AS column_a, 'Monthly_Balance' AS column_b, regr_count(Monthly_Balance, Num_of_Loan) AS n, regr_sxx(Monthly_Balance, Num_of_Loan) AS sxx, regr_syy(Monthly_Balance, Num_of_Loan) AS syy, regr_sxy(Monthly_Balance, Num_of_Loan) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Loan' AS column_a, 'Credit_History_Age_Months' AS column_b, regr_count(Credit_History_Age_Months, Num_of_Loan) AS n, regr_sxx(Credit_History_Age_Months, Num_of_Loan) AS sxx, regr_syy(Credit_History_Age_Months, Num_of_Loan) AS syy, regr_sxy(Credit_History_Age_Months, Num_of_Loan) AS sxy FROM p UNION ALL
  SELECT 'Delay_from_due_date' AS column_a, 'Age' AS column_b, regr_count(Age, Delay_from_due_date) AS n, regr_sxx(Age, Delay_from_due_date) AS sxx, regr_syy(Age, Delay_from_due_date) AS syy, regr_sxy(Age, Delay_from_due_date) AS sxy FROM p UNION ALL
  SELECT 'Delay_from_due_date' AS column_a, 'Annual_Income' AS column_b, regr_count(Annual_Income, Delay_from_due_date) AS n, regr_sxx(Annual_Income, Delay_from_due_date) AS sxx, regr_syy(Annual_Income, Delay_from_due_date) AS syy, regr_sxy(Annual_Income, Delay_from_due_date) AS sxy FROM p UNION ALL
  SELECT 'Delay_from_due_date' AS column_a, 'Monthly_Inhand_Salary' AS column_b, regr_count(Monthly_Inhand_Salary, Delay_from_due_date) AS n, regr_sxx(Monthly_Inhand_Salary, Delay_from_due_date) AS sxx, regr_syy(Monthly_Inhand_Salary, Delay_from_due_date) AS syy, regr_sxy(Monthly_Inhand_Salary, Delay_from_due_date) AS sxy FROM p UNION ALL
  SELECT 'Delay_from_due_date' AS column_a, 'Num_Bank_Accounts' AS column_b, regr_count(Num_Bank_Accounts, Delay_from_due_date) AS n, regr_sxx(Num_Bank_Accounts, Delay_from_due_date) AS sxx, regr_syy(Num_Bank_Accounts, Delay_from_due_date) AS syy, regr_sxy(Num_Bank_Accounts, Delay_from_due_date) AS sxy FROM p UNION ALL
  SELECT 'Delay_from_due_date' AS column_a, 'Num_Credit_Card' AS column_b, regr_count(Num_Credit_Card, Delay_from_due_date) AS n, regr_sxx(Num_Credit_Card, Delay_from_due_date) AS sxx, regr_syy(Num_Credit_Card, Delay_from_due_date) AS syy, regr_sxy(Num_Credit_Card, Delay_from_due_date) AS sxy FROM p UNION ALL
  SELECT 'Delay_from_due_date' AS column_a, 'Interest_Rate' AS column_b, regr_count(Interest_Rate, Delay_from_due_date) AS n, regr_sxx(Interest_Rate, Delay_from_due_date) AS sxx, regr_syy(Interest_Rate, Delay_from_due_date) AS syy, regr_sxy(Interest_Rate, Delay_from_due_date) AS sxy FROM p UNION ALL
  SELECT 'Delay_from_due_date' AS column_a, 'Num_of_Loan' AS column_b, regr_count(Num_of_Loan, Delay_from_due_date) AS n, regr_sxx(Num_of_Loan, Delay_from_due_date) AS sxx, regr_syy(Num_of_Loan, Delay_from_due_date) AS syy, regr_sxy(Num_of_Loan, Delay_from_due_date) AS sxy FROM p UNION ALL
  SELECT 'Delay_from_due_date' AS column_a, 'Delay_from_due_date' AS column_b, regr_count(Delay_from_due_date, Delay_from_due_date) AS n, regr_sxx(Delay_from_due_date, Delay_from_due_date) AS sxx, regr_syy(Delay_from_due_date, Delay_from_due_date) AS syy, regr_sxy(Delay_from_due_date, Delay_from_due_date) AS sxy FROM p UNION ALL
  SELECT 'Delay_from_due_date' AS column_a, 'Num_of_Delayed_Payment' AS column_b, regr_count(Num_of_Delayed_Payment, Delay_from_due_date) AS n, regr_sxx(Num_of_Delayed_Payment, Delay_from_due_date) AS sxx, regr_syy(Num_of_Delayed_Payment, Delay_from_due_date) AS syy, regr_sxy(Num_of_Delayed_Payment, Delay_from_due_date) AS sxy FROM p UNION ALL
  SELECT 'Delay_from_due_date' AS column_a, 'Changed_Credit_Limit' AS column_b, regr_count(Changed_Credit_Limit, Delay_from_due_date) AS n, regr_sxx(Changed_Credit_Limit, Delay_from_due_date) AS sxx, regr_syy(Changed_Credit_Limit, Delay_from_due_date) AS syy, regr_sxy(Changed_Credit_Limit, Delay_from_due_date) AS sxy FROM p UNION ALL
  SELECT 'Delay_from_due_date' AS column_a, 'Num_Credit_Inquiries' AS column_b, regr_count(Num_Credit_Inquiries, Delay_from_due_date) AS n, regr_sxx(Num_Credit_Inquiries, Delay_from_due_date) AS sxx, regr_syy(Num_Credit_Inquiries, Delay_from_due_date) AS syy, regr_sxy(Num_Credit_Inquiries, Delay_from_due_date) AS sxy FROM p UNION ALL
  SELECT 'Delay_from_due_date' AS column_a, 'Outstanding_Debt' AS column_b, regr_count(Outstanding_Debt, Delay_from_due_date) AS n, regr_sxx(Outstanding_Debt, Delay_from_due_date) AS sxx, regr_syy(Outstanding_Debt, Delay_from_due_date) AS syy, regr_sxy(Outstanding_Debt, Delay_from_due_date) AS sxy FROM p UNION ALL
  SELECT 'Delay_from_due_date' AS column_a, 'Credit_Utilization_Ratio' AS column_b, regr_count(Credit_Utilization_Ratio, Delay_from_due_date) AS n, regr_sxx(Credit_Utilization_Ratio, Delay_from_due_date) AS sxx, regr_syy(Credit_Utilization_Ratio, Delay_from_due_date) AS syy, regr_sxy(Credit_Utilization_Ratio, Delay_from_due_date) AS sxy FROM p UNION ALL
  SELECT 'Delay_from_due_date' AS column_a, 'Total_EMI_per_month' AS column_b, regr_count(Total_EMI_per_month, Delay_from_due_date) AS n, regr_sxx(Total_EMI_per_month, Delay_from_due_date) AS sxx, regr_syy(Total_EMI_per_month, Delay_from_due_date) AS syy, regr_sxy(Total_EMI_per_month, Delay_from_due_date) AS sxy FROM p UNION ALL
  SELECT 'Delay_from_due_date' AS column_a, 'Amount_invested_monthly' AS column_b, regr_count(Amount_invested_monthly, Delay_from_due_date) AS n, regr_sxx(Amount_invested_monthly, Delay_from_due_date) AS sxx, regr_syy(Amount_invested_monthly, Delay_from_due_date) AS syy, regr_sxy(Amount_invested_monthly, Delay_from_due_date) AS sxy FROM p UNION ALL
  SELECT 'Delay_from_due_date' AS column_a, 'Monthly_Balance' AS column_b, regr_count(Monthly_Balance, Delay_from_due_date) AS n, regr_sxx(Monthly_Balance, Delay_from_due_date) AS sxx, regr_syy(Monthly_Balance, Delay_from_due_date) AS syy, regr_sxy(Monthly_Balance, Delay_from_due_date) AS sxy FROM p UNION ALL
  SELECT 'Delay_from_due_date' AS column_a, 'Credit_History_Age_Months' AS column_b, regr_count(Credit_History_Age_Months, Delay_from_due_date) AS n, regr_sxx(Credit_History_Age_Months, Delay_from_due_date) AS sxx, regr_syy(Credit_History_Age_Months, Delay_from_due_date) AS syy, regr_sxy(Credit_History_Age_Months, Delay_from_due_date) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_a, 'Age' AS column_b, regr_count(Age, Num_of_Delayed_Payment) AS n, regr_sxx(Age, Num_of_Delayed_Payment) AS sxx, regr_syy(Age, Num_of_Delayed_Payment) AS syy, regr_sxy(Age, Num_of_Delayed_Payment) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_a, 'Annual_Income' AS column_b, regr_count(Annual_Income, Num_of_Delayed_Payment) AS n, regr_sxx(Annual_Income, Num_of_Delayed_Payment) AS sxx, regr_syy(Annual_Income, Num_of_Delayed_Payment) AS syy, regr_sxy(Annual_Income, Num_of_Delayed_Payment) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_a, 'Monthly_Inhand_Salary' AS column_b, regr_count(Monthly_Inhand_Salary, Num_of_Delayed_Payment) AS n, regr_sxx(Monthly_Inhand_Salary, Num_of_Delayed_Payment) AS sxx, regr_syy(Monthly_Inhand_Salary, Num_of_Delayed_Payment) AS syy, regr_sxy(Monthly_Inhand_Salary, Num_of_Delayed_Payment) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_a, 'Num_Bank_Accounts' AS column_b, regr_count(Num_Bank_Accounts, Num_of_Delayed_Payment) AS n, regr_sxx(Num_Bank_Accounts, Num_of_Delayed_Payment) AS sxx, regr_syy(Num_Bank_Accounts, Num_of_Delayed_Payment) AS syy, regr_sxy(Num_Bank_Accounts, Num_of_Delayed_Payment) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_a, 'Num_Credit_Card' AS column_b, regr_count(Num_Credit_Card, Num_of_Delayed_Payment) AS n, regr_sxx(Num_Credit_Card, Num_of_Delayed_Payment) AS sxx, regr_syy(Num_Credit_Card, Num_of_Delayed_Payment) AS syy, regr_sxy(Num_Credit_Card, Num_of_Delayed_Payment) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_a, 'Interest_Rate' AS column_b, regr_count(Interest_Rate, Num_of_Delayed_Payment) AS n, regr_sxx(Interest_Rate, Num_of_Delayed_Payment) AS sxx, regr_syy(Interest_Rate, Num_of_Delayed_Payment) AS syy, regr_sxy(Interest_Rate, Num_of_Delayed_Payment) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_a, 'Num_of_Loan' AS column_b, regr_count(Num_of_Loan, Num_of_Delayed_Payment) AS n, regr_sxx(Num_of_Loan, Num_of_Delayed_Payment) AS sxx, regr_syy(Num_of_Loan, Num_of_Delayed_Payment) AS syy, regr_sxy(Num_of_Loan, Num_of_Delayed_Payment) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_a, 'Delay_from_due_date' AS column_b, regr_count(Delay_from_due_date, Num_of_Delayed_Payment) AS n, regr_sxx(Delay_from_due_date, Num_of_Delayed_Payment) AS sxx, regr_syy(Delay_from_due_date, Num_of_Delayed_Payment) AS syy, regr_sxy(Delay_from_due_date, Num_of_Delayed_Payment) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_a, 'Num_of_Delayed_Payment' AS column_b, regr_count(Num_of_Delayed_Payment, Num_of_Delayed_Payment) AS n, regr_sxx(Num_of_Delayed_Payment, Num_of_Delayed_Payment) AS sxx, regr_syy(Num_of_Delayed_Payment, Num_of_Delayed_Payment) AS syy, regr_sxy(Num_of_Delayed_Payment, Num_of_Delayed_Payment) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_a, 'Changed_Credit_Limit' AS column_b, regr_count(Changed_Credit_Limit, Num_of_Delayed_Payment) AS n, regr_sxx(Changed_Credit_Limit, Num_of_Delayed_Payment) AS sxx, regr_syy(Changed_Credit_Limit, Num_of_Delayed_Payment) AS syy, regr_sxy(Changed_Credit_Limit, Num_of_Delayed_Payment) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_a, 'Num_Credit_Inquiries' AS column_b, regr_count(Num_Credit_Inquiries, Num_of_Delayed_Payment) AS n, regr_sxx(Num_Credit_Inquiries, Num_of_Delayed_Payment) AS sxx, regr_syy(Num_Credit_Inquiries, Num_of_Delayed_Payment) AS syy, regr_sxy(Num_Credit_Inquiries, Num_of_Delayed_Payment) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_a, 'Outstanding_Debt' AS column_b, regr_count(Outstanding_Debt, Num_of_Delayed_Payment) AS n, regr_sxx(Outstanding_Debt, Num_of_Delayed_Payment) AS sxx, regr_syy(Outstanding_Debt, Num_of_Delayed_Payment) AS syy, regr_sxy(Outstanding_Debt, Num_of_Delayed_Payment) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_a, 'Credit_Utilization_Ratio' AS column_b, regr_count(Credit_Utilization_Ratio, Num_of_Delayed_Payment) AS n, regr_sxx(Credit_Utilization_Ratio, Num_of_Delayed_Payment) AS sxx, regr_syy(Credit_Utilization_Ratio, Num_of_Delayed_Payment) AS syy, regr_sxy(Credit_Utilization_Ratio, Num_of_Delayed_Payment) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_a, 'Total_EMI_per_month' AS column_b, regr_count(Total_EMI_per_month, Num_of_Delayed_Payment) AS n, regr_sxx(Total_EMI_per_month, Num_of_Delayed_Payment) AS sxx, regr_syy(Total_EMI_per_month, Num_of_Delayed_Payment) AS syy, regr_sxy(Total_EMI_per_month, Num_of_Delayed_Payment) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_a, 'Amount_invested_monthly' AS column_b, regr_count(Amount_invested_monthly, Num_of_Delayed_Payment) AS n, regr_sxx(Amount_invested_monthly, Num_of_Delayed_Payment) AS sxx, regr_syy(Amount_invested_monthly, Num_of_Delayed_Payment) AS syy, regr_sxy(Amount_invested_monthly, Num_of_Delayed_Payment) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_a, 'Monthly_Balance' AS column_b, regr_count(Monthly_Balance, Num_of_Delayed_Payment) AS n, regr_sxx(Monthly_Balance, Num_of_Delayed_Payment) AS sxx, regr_syy(Monthly_Balance, Num_of_Delayed_Payment) AS syy, regr_sxy(Monthly_Balance, Num_of_Delayed_Payment) AS sxy FROM p UNION ALL
  SELECT 'Num_of_Delayed_Payment' AS column_a, 'Credit_History_Age_Months' AS column_b, regr_count(Credit_History_Age_Months, Num_of_Delayed_Payment) AS n, regr_sxx(Credit_History_Age_Months, Num_of_Delayed_Payment) AS sxx, regr_syy(Credit_History_Age_Months, Num_of_Delayed_Payment) AS syy, regr_sxy(Credit_History_Age_Months, Num_of_Delayed_Payment) AS sxy FROM p UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_a, 'Age' AS column_b, regr_count(Age, Changed_Credit_Limit) AS n, regr_sxx(Age, Changed_Credit_Limit) AS sxx, regr_syy(Age, Changed_Credit_Limit) AS syy, regr_sxy(Age, Changed_Credit_Limit) AS sxy FROM p UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_a, 'Annual_Income' AS column_b, regr_count(Annual_Income, Changed_Credit_Limit) AS n, regr_sxx(Annual_Income, Changed_Credit_Limit) AS sxx, regr_syy(Annual_Income, Changed_Credit_Limit) AS syy, regr_sxy(Annual_Income, Changed_Credit_Limit) AS sxy FROM p UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_a, 'Monthly_Inhand_Salary' AS column_b, regr_count(Monthly_Inhand_Salary, Changed_Credit_Limit) AS n, regr_sxx(Monthly_Inhand_Salary, Changed_Credit_Limit) AS sxx, regr_syy(Monthly_Inhand_Salary, Changed_Credit_Limit) AS syy, regr_sxy(Monthly_Inhand_Salary, Changed_Credit_Limit) AS sxy FROM p UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_a, 'Num_Bank_Accounts' AS column_b, regr_count(Num_Bank_Accounts, Changed_Credit_Limit) AS n, regr_sxx(Num_Bank_Accounts, Changed_Credit_Limit) AS sxx, regr_syy(Num_Bank_Accounts, Changed_Credit_Limit) AS syy, regr_sxy(Num_Bank_Accounts, Changed_Credit_Limit) AS sxy FROM p UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_a, 'Num_Credit_Card' AS column_b, regr_count(Num_Credit_Card, Changed_Credit_Limit) AS n, regr_sxx(Num_Credit_Card, Changed_Credit_Limit) AS sxx, regr_syy(Num_Credit_Card, Changed_Credit_Limit) AS syy, regr_sxy(Num_Credit_Card, Changed_Credit_Limit) AS sxy FROM p UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_a, 'Interest_Rate' AS column_b, regr_count(Interest_Rate, Changed_Credit_Limit) AS n, regr_sxx(Interest_Rate, Changed_Credit_Limit) AS sxx, regr_syy(Interest_Rate, Changed_Credit_Limit) AS syy, regr_sxy(Interest_Rate, Changed_Credit_Limit) AS sxy FROM p UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_a, 'Num_of_Loan' AS column_b, regr_count(Num_of_Loan, Changed_Credit_Limit) AS n, regr_sxx(Num_of_Loan, Changed_Credit_Limit) AS sxx, regr_syy(Num_of_Loan, Changed_Credit_Limit) AS syy, regr_sxy(Num_of_Loan, Changed_Credit_Limit) AS sxy FROM p UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_a, 'Delay_from_due_date' AS column_b, regr_count(Delay_from_due_date, Changed_Credit_Limit) AS n, regr_sxx(Delay_from_due_date, Changed_Credit_Limit) AS sxx, regr_syy(Delay_from_due_date, Changed_Credit_Limit) AS syy, regr_sxy(Delay_from_due_date, Changed_Credit_Limit) AS sxy FROM p UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_a, 'Num_of_Delayed_Payment' AS column_b, regr_count(Num_of_Delayed_Payment, Changed_Credit_Limit) AS n, regr_sxx(Num_of_Delayed_Payment, Changed_Credit_Limit) AS sxx, regr_syy(Num_of_Delayed_Payment, Changed_Credit_Limit) AS syy, regr_sxy(Num_of_Delayed_Payment, Changed_Credit_Limit) AS sxy FROM p UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_a, 'Changed_Credit_Limit' AS column_b, regr_count(Changed_Credit_Limit, Changed_Credit_Limit) AS n, regr_sxx(Changed_Credit_Limit, Changed_Credit_Limit) AS sxx, regr_syy(Changed_Credit_Limit, Changed_Credit_Limit) AS syy, regr_sxy(Changed_Credit_Limit, Changed_Credit_Limit) AS sxy FROM p UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_a, 'Num_Credit_Inquiries' AS column_b, regr_count(Num_Credit_Inquiries, Changed_Credit_Limit) AS n, regr_sxx(Num_Credit_Inquiries, Changed_Credit_Limit) AS sxx, regr_syy(Num_Credit_Inquiries, Changed_Credit_Limit) AS syy, regr_sxy(Num_Credit_Inquiries, Changed_Credit_Limit) AS sxy FROM p UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_a, 'Outstanding_Debt' AS column_b, regr_count(Outstanding_Debt, Changed_Credit_Limit) AS n, regr_sxx(Outstanding_Debt, Changed_Credit_Limit) AS sxx, regr_syy(Outstanding_Debt, Changed_Credit_Limit) AS syy, regr_sxy(Outstanding_Debt, Changed_Credit_Limit) AS sxy FROM p UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_a, 'Credit_Utilization_Ratio' AS column_b, regr_count(Credit_Utilization_Ratio, Changed_Credit_Limit) AS n, regr_sxx(Credit_Utilization_Ratio, Changed_Credit_Limit) AS sxx, regr_syy(Credit_Utilization_Ratio, Changed_Credit_Limit) AS syy, regr_sxy(Credit_Utilization_Ratio, Changed_Credit_Limit) AS sxy FROM p UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_a, 'Total_EMI_per_month' AS column_b, regr_count(Total_EMI_per_month, Changed_Credit_Limit) AS n, regr_sxx(Total_EMI_per_month, Changed_Credit_Limit) AS sxx, regr_syy(Total_EMI_per_month, Changed_Credit_Limit) AS syy, regr_sxy(Total_EMI_per_month, Changed_Credit_Limit) AS sxy FROM p UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_a, 'Amount_invested_monthly' AS column_b, regr_count(Amount_invested_monthly, Changed_Credit_Limit) AS n, regr_sxx(Amount_invested_monthly, Changed_Credit_Limit) AS sxx, regr_syy(Amount_invested_monthly, Changed_Credit_Limit) AS syy, regr_sxy(Amount_invested_monthly, Changed_Credit_Limit) AS sxy FROM p UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_a, 'Monthly_Balance' AS column_b, regr_count(Monthly_Balance, Changed_Credit_Limit) AS n, regr_sxx(Monthly_Balance, Changed_Credit_Limit) AS sxx, regr_syy(Monthly_Balance, Changed_Credit_Limit) AS syy, regr_sxy(Monthly_Balance, Changed_Credit_Limit) AS sxy FROM p UNION ALL
  SELECT 'Changed_Credit_Limit' AS column_a, 'Credit_History_Age_Months' AS column_b, regr_count(Credit_History_Age_Months, Changed_Credit_Limit) AS n, regr_sxx(Credit_History_Age_Months, Changed_Credit_Limit) AS sxx, regr_syy(Credit_History_Age_Months, Changed_Credit_Limit) AS syy, regr_sxy(Credit_History_Age_Months, Changed_Credit_Limit) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_a, 'Age' AS column_b, regr_count(Age, Num_Credit_Inquiries) AS n, regr_sxx(Age, Num_Credit_Inquiries) AS sxx, regr_syy(Age, Num_Credit_Inquiries) AS syy, regr_sxy(Age, Num_Credit_Inquiries) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_a, 'Annual_Income' AS column_b, regr_count(Annual_Income, Num_Credit_Inquiries) AS n, regr_sxx(Annual_Income, Num_Credit_Inquiries) AS sxx, regr_syy(Annual_Income, Num_Credit_Inquiries) AS syy, regr_sxy(Annual_Income, Num_Credit_Inquiries) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_a, 'Monthly_Inhand_Salary' AS column_b, regr_count(Monthly_Inhand_Salary, Num_Credit_Inquiries) AS n, regr_sxx(Monthly_Inhand_Salary, Num_Credit_Inquiries) AS sxx, regr_syy(Monthly_Inhand_Salary, Num_Credit_Inquiries) AS syy, regr_sxy(Monthly_Inhand_Salary, Num_Credit_Inquiries) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_a, 'Num_Bank_Accounts' AS column_b, regr_count(Num_Bank_Accounts, Num_Credit_Inquiries) AS n, regr_sxx(Num_Bank_Accounts, Num_Credit_Inquiries) AS sxx, regr_syy(Num_Bank_Accounts, Num_Credit_Inquiries) AS syy, regr_sxy(Num_Bank_Accounts, Num_Credit_Inquiries) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_a, 'Num_Credit_Card' AS column_b, regr_count(Num_Credit_Card, Num_Credit_Inquiries) AS n, regr_sxx(Num_Credit_Card, Num_Credit_Inquiries) AS sxx, regr_syy(Num_Credit_Card, Num_Credit_Inquiries) AS syy, regr_sxy(Num_Credit_Card, Num_Credit_Inquiries) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_a, 'Interest_Rate' AS column_b, regr_count(Interest_Rate, Num_Credit_Inquiries) AS n, regr_sxx(Interest_Rate, Num_Credit_Inquiries) AS sxx, regr_syy(Interest_Rate, Num_Credit_Inquiries) AS syy, regr_sxy(Interest_Rate, Num_Credit_Inquiries) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_a, 'Num_of_Loan' AS column_b, regr_count(Num_of_Loan, Num_Credit_Inquiries) AS n, regr_sxx(Num_of_Loan, Num_Credit_Inquiries) AS sxx, regr_syy(Num_of_Loan, Num_Credit_Inquiries) AS syy, regr_sxy(Num_of_Loan, Num_Credit_Inquiries) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_a, 'Delay_from_due_date' AS column_b, regr_count(Delay_from_due_date, Num_Credit_Inquiries) AS n, regr_sxx(Delay_from_due_date, Num_Credit_Inquiries) AS sxx, regr_syy(Delay_from_due_date, Num_Credit_Inquiries) AS syy, regr_sxy(Delay_from_due_date, Num_Credit_Inquiries) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_a, 'Num_of_Delayed_Payment' AS column_b, regr_count(Num_of_Delayed_Payment, Num_Credit_Inquiries) AS n, regr_sxx(Num_of_Delayed_Payment, Num_Credit_Inquiries) AS sxx, regr_syy(Num_of_Delayed_Payment, Num_Credit_Inquiries) AS syy, regr_sxy(Num_of_Delayed_Payment, Num_Credit_Inquiries) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_a, 'Changed_Credit_Limit' AS column_b, regr_count(Changed_Credit_Limit, Num_Credit_Inquiries) AS n, regr_sxx(Changed_Credit_Limit, Num_Credit_Inquiries) AS sxx, regr_syy(Changed_Credit_Limit, Num_Credit_Inquiries) AS syy, regr_sxy(Changed_Credit_Limit, Num_Credit_Inquiries) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_a, 'Num_Credit_Inquiries' AS column_b, regr_count(Num_Credit_Inquiries, Num_Credit_Inquiries) AS n, regr_sxx(Num_Credit_Inquiries, Num_Credit_Inquiries) AS sxx, regr_syy(Num_Credit_Inquiries, Num_Credit_Inquiries) AS syy, regr_sxy(Num_Credit_Inquiries, Num_Credit_Inquiries) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_a, 'Outstanding_Debt' AS column_b, regr_count(Outstanding_Debt, Num_Credit_Inquiries) AS n, regr_sxx(Outstanding_Debt, Num_Credit_Inquiries) AS sxx, regr_syy(Outstanding_Debt, Num_Credit_Inquiries) AS syy, regr_sxy(Outstanding_Debt, Num_Credit_Inquiries) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_a, 'Credit_Utilization_Ratio' AS column_b, regr_count(Credit_Utilization_Ratio, Num_Credit_Inquiries) AS n, regr_sxx(Credit_Utilization_Ratio, Num_Credit_Inquiries) AS sxx, regr_syy(Credit_Utilization_Ratio, Num_Credit_Inquiries) AS syy, regr_sxy(Credit_Utilization_Ratio, Num_Credit_Inquiries) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_a, 'Total_EMI_per_month' AS column_b, regr_count(Total_EMI_per_month, Num_Credit_Inquiries) AS n, regr_sxx(Total_EMI_per_month, Num_Credit_Inquiries) AS sxx, regr_syy(Total_EMI_per_month, Num_Credit_Inquiries) AS syy, regr_sxy(Total_EMI_per_month, Num_Credit_Inquiries) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_a, 'Amount_invested_monthly' AS column_b, regr_count(Amount_invested_monthly, Num_Credit_Inquiries) AS n, regr_sxx(Amount_invested_monthly, Num_Credit_Inquiries) AS sxx, regr_syy(Amount_invested_monthly, Num_Credit_Inquiries) AS syy, regr_sxy(Amount_invested_monthly, Num_Credit_Inquiries) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_a, 'Monthly_Balance' AS column_b, regr_count(Monthly_Balance, Num_Credit_Inquiries) AS n, regr_sxx(Monthly_Balance, Num_Credit_Inquiries) AS sxx, regr_syy(Monthly_Balance, Num_Credit_Inquiries) AS syy, regr_sxy(Monthly_Balance, Num_Credit_Inquiries) AS sxy FROM p UNION ALL
  SELECT 'Num_Credit_Inquiries' AS column_a, 'Credit_History_Age_Months' AS column_b, regr_count(Credit_History_Age_Months, Num_Credit_Inquiries) AS n, regr_sxx(Credit_History_Age_Months, Num_Credit_Inquiries) AS sxx, regr_syy(Credit_History_Age_Months, Num_Credit_Inquiries) AS syy, regr_sxy(Credit_History_Age_Months, Num_Credit_Inquiries) AS sxy FROM p UNION ALL
  SELECT 'Outstanding_Debt' AS column_a, 'Age' AS column_b, regr_count(Age, Outstanding_Debt) AS n, regr_sxx(Age, Outstanding_Debt) AS sxx, regr_syy(Age, Outstanding_Debt) AS syy, regr_sxy(Age, Outstanding_Debt) AS sxy FROM p UNION ALL
  SELECT 'Outstanding_Debt' AS column_a, 'Annual_Income' AS column_b, regr_count(Annual_Income, Outstanding_Debt) AS n, regr_sxx(Annual_Income, Outstanding_Debt) AS sxx, regr_syy(Annual_Income, Outstanding_Debt) AS syy, regr_sxy(Annual_Income, Outstanding_Debt) AS sxy FROM p UNION ALL
  SELECT 'Outstanding_Debt' AS column_a, 'Monthly_Inhand_Salary' AS column_b, regr_count(Monthly_Inhand_Salary, Outstanding_Debt) AS n, regr_sxx(Monthly_Inhand_Salary, Outstanding_Debt) AS sxx, regr_syy(Monthly_Inhand_Salary, Outstanding_Debt) AS syy, regr_sxy(Monthly_Inhand_Salary, Outstanding_Debt) AS sxy FROM p UNION ALL
  SELECT 'Outstanding_Debt' AS column_a, 'Num_Bank_Accounts' AS column_b, regr_count(Num_Bank_Accounts, Outstanding_Debt) AS n, regr_sxx(Num_Bank_Accounts, Outstanding_Debt) AS sxx, regr_syy(Num_Bank_Accounts, Outstanding_Debt) AS syy, regr_sxy(Num_Bank_Accounts, Outstanding_Debt) AS sxy FROM p UNION ALL
  SELECT 'Outstanding_Debt' AS column_a, 'Num_Credit_Card' AS column_b, regr_count(Num_Credit_Card, Outstanding_Debt) AS n, regr_sxx(Num_Credit_Card, Outstanding_Debt) AS sxx, regr_syy(Num_Credit_Card, Outstanding_Debt) AS syy, regr_sxy(Num_Credit_Card, Outstanding_Debt) AS sxy FROM p UNION ALL
  SELECT 'Outstanding_Debt' AS column_a, 'Interest_Rate' AS column_b, regr_count(Interest_Rate, Outstanding_Debt) AS n, regr_sxx(Interest_Rate, Outstanding_Debt) AS sxx, regr_syy(Interest_Rate, Outstanding_Debt) AS syy, regr_sxy(Interest_Rate, Outstanding_Debt) AS sxy FROM p UNION ALL
  SELECT 'Outstanding_Debt' AS column_a, 'Num_of_Loan' AS column_b, regr_count(Num_of_Loan, Outstanding_Debt) AS n, regr_sxx(Num_of_Loan, Outstanding_Debt) AS sxx, regr_syy(Num_of_Loan, Outstanding_Debt) AS syy, regr_sxy(Num_of_Loan, Outstanding_Debt) AS sxy FROM p UNION ALL
  SELECT 'Outstanding_Debt' AS column_a, 'Delay_from_due_date' AS column_b, regr_count(Delay_from_due_date, Outstanding_Debt) AS n, regr_sxx(Delay_from_due_date, Outstanding_Debt) AS sxx, regr_syy(Delay_from_due_date, Outstanding_Debt) AS syy, regr_sxy(Delay_from_due_date, Outstanding_Debt) AS sxy FROM p UNION ALL
  SELECT 'Outstanding_Debt' AS column_a, 'Num_of_Delayed_Payment' AS column_b, regr_count(Num_of_Delayed_Payment, Outstanding_Debt) AS n, regr_sxx(Num_of_Delayed_Payment, Outstanding_Debt) AS sxx, regr_syy(Num_of_Delayed_Payment, Outstanding_Debt) AS syy, regr_sxy(Num_of_Delayed_Payment, Outstanding_Debt) AS sxy FROM p UNION ALL
  SELECT 'Outstanding_Debt' AS column_a, 'Changed_Credit_Limit' AS column_b, regr_count(Changed_Credit_Limit, Outstanding_Debt) AS n, regr_sxx(Changed_Credit_Limit, Outstanding_Debt) AS sxx, regr_syy(Changed_Credit_Limit, Outstanding_Debt) AS syy, regr_sxy(Changed_Credit_Limit, Outstanding_Debt) AS sxy FROM p UNION ALL
  SELECT 'Outstanding_Debt' AS column_a, 'Num_Credit_Inquiries' AS column_b, regr_count(Num_Credit_Inquiries, Outstanding_Debt) AS n, regr_sxx(Num_Credit_Inquiries, Outstanding_Debt) AS sxx, regr_syy(Num_Credit_Inquiries, Outstanding_Debt) AS syy, regr_sxy(Num_Credit_Inquiries, Outstanding_Debt) AS sxy FROM p UNION ALL
  SELECT 'Outstanding_Debt' AS column_a, 'Outstanding_Debt' AS column_b, regr_count(Outstanding_Debt, Outstanding_Debt) AS n, regr_sxx(Outstanding_Debt, Outstanding_Debt) AS sxx, regr_syy(Outstanding_Debt, Outstanding_Debt) AS syy, regr_sxy(Outstanding_Debt, Outstanding_Debt) AS sxy FROM p UNION ALL
  SELECT 'Outstanding_Debt' AS column_a, 'Credit_Utilization_Ratio' AS column_b, regr_count(Credit_Utilization_Ratio, Outstanding_Debt) AS n, regr_sxx(Credit_Utilization_Ratio, Outstanding_Debt) AS sxx, regr_syy(Credit_Utilization_Ratio, Outstanding_Debt) AS syy, regr_sxy(Credit_Utilization_Ratio, Outstanding_Debt) AS sxy FROM p UNION ALL
  SELECT 'Outstanding_Debt' AS column_a, 'Total_EMI_per_month' AS column_b, regr_count(Total_EMI_per_month, Outstanding_Debt) AS n, regr_sxx(Total_EMI_per_month, Outstanding_Debt) AS sxx, regr_syy(Total_EMI_per_month, Outstanding_Debt) AS syy, regr_sxy(Total_EMI_per_month, Outstanding_Debt) AS sxy FROM p UNION ALL
  SELECT 'Outstanding_Debt' AS column_a, 'Amount_invested_monthly' AS column_b, regr_count(Amount_invested_monthly, Outstanding_Debt) AS n, regr_sxx(Amount_invested_monthly, Outstanding_Debt) AS sxx, regr_syy(Amount_invested_monthly, Outstanding_Debt) AS syy, regr_sxy(Amount_invested_monthly, Outstanding_Debt) AS sxy FROM p UNION ALL
  SELECT 'Outstanding_Debt' AS column_a, 'Monthly_Balance' AS column_b, regr_count(Monthly_Balance, Outstanding_Debt) AS n, regr_sxx(Monthly_Balance, Outstanding_Debt) AS sxx, regr_syy(Monthly_Balance, Outstanding_Debt) AS syy, regr_sxy(Monthly_Balance, Outstanding_Debt) AS sxy FROM p UNION ALL
  SELECT 'Outstanding_Debt' AS column_a, 'Credit_History_Age_Months' AS column_b, regr_count(Credit_History_Age_Months, Outstanding_Debt) AS n, regr_sxx(Credit_History_Age_Months, Outstanding_Debt) AS sxx, regr_syy(Credit_History_Age_Months, Outstanding_Debt) AS syy, regr_sxy(Credit_History_Age_Months, Outstanding_Debt) AS sxy FROM p UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_a, 'Age' AS column_b, regr_count(Age, Credit_Utilization_Ratio) AS n, regr_sxx(Age, Credit_Utilization_Ratio) AS sxx, regr_syy(Age, Credit_Utilization_Ratio) AS syy, regr_sxy(Age, Credit_Utilization_Ratio) AS sxy FROM p UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_a, 'Annual_Income' AS column_b, regr_count(Annual_Income, Credit_Utilization_Ratio) AS n, regr_sxx(Annual_Income, Credit_Utilization_Ratio) AS sxx, regr_syy(Annual_Income, Credit_Utilization_Ratio) AS syy, regr_sxy(Annual_Income, Credit_Utilization_Ratio) AS sxy FROM p UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_a, 'Monthly_Inhand_Salary' AS column_b, regr_count(Monthly_Inhand_Salary, Credit_Utilization_Ratio) AS n, regr_sxx(Monthly_Inhand_Salary, Credit_Utilization_Ratio) AS sxx, regr_syy(Monthly_Inhand_Salary, Credit_Utilization_Ratio) AS syy, regr_sxy(Monthly_Inhand_Salary, Credit_Utilization_Ratio) AS sxy FROM p UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_a, 'Num_Bank_Accounts' AS column_b, regr_count(Num_Bank_Accounts, Credit_Utilization_Ratio) AS n, regr_sxx(Num_Bank_Accounts, Credit_Utilization_Ratio) AS sxx, regr_syy(Num_Bank_Accounts, Credit_Utilization_Ratio) AS syy, regr_sxy(Num_Bank_Accounts, Credit_Utilization_Ratio) AS sxy FROM p UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_a, 'Num_Credit_Card' AS column_b, regr_count(Num_Credit_Card, Credit_Utilization_Ratio) AS n, regr_sxx(Num_Credit_Card, Credit_Utilization_Ratio) AS sxx, regr_syy(Num_Credit_Card, Credit_Utilization_Ratio) AS syy, regr_sxy(Num_Credit_Card, Credit_Utilization_Ratio) AS sxy FROM p UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_a, 'Interest_Rate' AS column_b, regr_count(Interest_Rate, Credit_Utilization_Ratio) AS n, regr_sxx(Interest_Rate, Credit_Utilization_Ratio) AS sxx, regr_syy(Interest_Rate, Credit_Utilization_Ratio) AS syy, regr_sxy(Interest_Rate, Credit_Utilization_Ratio) AS sxy FROM p UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_a, 'Num_of_Loan' AS column_b, regr_count(Num_of_Loan, Credit_Utilization_Ratio) AS n, regr_sxx(Num_of_Loan, Credit_Utilization_Ratio) AS sxx, regr_syy(Num_of_Loan, Credit_Utilization_Ratio) AS syy, regr_sxy(Num_of_Loan, Credit_Utilization_Ratio) AS sxy FROM p UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_a, 'Delay_from_due_date' AS column_b, regr_count(Delay_from_due_date, Credit_Utilization_Ratio) AS n, regr_sxx(Delay_from_due_date, Credit_Utilization_Ratio) AS sxx, regr_syy(Delay_from_due_date, Credit_Utilization_Ratio) AS syy, regr_sxy(Delay_from_due_date, Credit_Utilization_Ratio) AS sxy FROM p UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_a, 'Num_of_Delayed_Payment' AS column_b, regr_count(Num_of_Delayed_Payment, Credit_Utilization_Ratio) AS n, regr_sxx(Num_of_Delayed_Payment, Credit_Utilization_Ratio) AS sxx, regr_syy(Num_of_Delayed_Payment, Credit_Utilization_Ratio) AS syy, regr_sxy(Num_of_Delayed_Payment, Credit_Utilization_Ratio) AS sxy FROM p UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_a, 'Changed_Credit_Limit' AS column_b, regr_count(Changed_Credit_Limit, Credit_Utilization_Ratio) AS n, regr_sxx(Changed_Credit_Limit, Credit_Utilization_Ratio) AS sxx, regr_syy(Changed_Credit_Limit, Credit_Utilization_Ratio) AS syy, regr_sxy(Changed_Credit_Limit, Credit_Utilization_Ratio) AS sxy FROM p UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_a, 'Num_Credit_Inquiries' AS column_b, regr_count(Num_Credit_Inquiries, Credit_Utilization_Ratio) AS n, regr_sxx(Num_Credit_Inquiries, Credit_Utilization_Ratio) AS sxx, regr_syy(Num_Credit_Inquiries, Credit_Utilization_Ratio) AS syy, regr_sxy(Num_Credit_Inquiries, Credit_Utilization_Ratio) AS sxy FROM p UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_a, 'Outstanding_Debt' AS column_b, regr_count(Outstanding_Debt, Credit_Utilization_Ratio) AS n, regr_sxx(Outstanding_Debt, Credit_Utilization_Ratio) AS sxx, regr_syy(Outstanding_Debt, Credit_Utilization_Ratio) AS syy, regr_sxy(Outstanding_Debt, Credit_Utilization_Ratio) AS sxy FROM p UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_a, 'Credit_Utilization_Ratio' AS column_b, regr_count(Credit_Utilization_Ratio, Credit_Utilization_Ratio) AS n, regr_sxx(Credit_Utilization_Ratio, Credit_Utilization_Ratio) AS sxx, regr_syy(Credit_Utilization_Ratio, Credit_Utilization_Ratio) AS syy, regr_sxy(Credit_Utilization_Ratio, Credit_Utilization_Ratio) AS sxy FROM p UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_a, 'Total_EMI_per_month' AS column_b, regr_count(Total_EMI_per_month, Credit_Utilization_Ratio) AS n, regr_sxx(Total_EMI_per_month, Credit_Utilization_Ratio) AS sxx, regr_syy(Total_EMI_per_month, Credit_Utilization_Ratio) AS syy, regr_sxy(Total_EMI_per_month, Credit_Utilization_Ratio) AS sxy FROM p UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_a, 'Amount_invested_monthly' AS column_b, regr_count(Amount_invested_monthly, Credit_Utilization_Ratio) AS n, regr_sxx(Amount_invested_monthly, Credit_Utilization_Ratio) AS sxx, regr_syy(Amount_invested_monthly, Credit_Utilization_Ratio) AS syy, regr_sxy(Amount_invested_monthly, Credit_Utilization_Ratio) AS sxy FROM p UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_a, 'Monthly_Balance' AS column_b, regr_count(Monthly_Balance, Credit_Utilization_Ratio) AS n, regr_sxx(Monthly_Balance, Credit_Utilization_Ratio) AS sxx, regr_syy(Monthly_Balance, Credit_Utilization_Ratio) AS syy, regr_sxy(Monthly_Balance, Credit_Utilization_Ratio) AS sxy FROM p UNION ALL
  SELECT 'Credit_Utilization_Ratio' AS column_a, 'Credit_History_Age_Months' AS column_b, regr_count(Credit_History_Age_Months, Credit_Utilization_Ratio) AS n, regr_sxx(Credit_History_Age_Months, Credit_Utilization_Ratio) AS sxx, regr_syy(Credit_History_Age_Months, Credit_Utilization_Ratio) AS syy, regr_sxy(Credit_History_Age_Months, Credit_Utilization_Ratio) AS sxy FROM p UNION ALL
  SELECT 'Total_EMI_per_month' AS column_a, 'Age' AS column_b, regr_count(Age, Total_EMI_per_month) AS n, regr_sxx(Age, Total_EMI_per_month) AS sxx, regr_syy(Age, Total_EMI_per_month) AS syy, regr_sxy(Age, Total_EMI_per_month) AS sxy FROM p UNION ALL
  SELECT 'Total_EMI_per_month' AS column_a, 'Annual_Income' AS column_b, regr_count(Annual_Income, Total_EMI_per_month) AS n, regr_sxx(Annual_Income, Total_EMI_per_month) AS sxx, regr_syy(Annual_Income, Total_EMI_per_month) AS syy, regr_sxy(Annual_Income, Total_EMI_per_month) AS sxy FROM p UNION ALL
  SELECT 'Total_EMI_per_month' AS column_a, 'Monthly_Inhand_Salary' AS column_b, regr_count(Monthly_Inhand_Salary, Total_EMI_per_month) AS n, regr_sxx(Monthly_Inhand_Salary, Total_EMI_per_month) AS sxx, regr_syy(Monthly_Inhand_Salary, Total_EMI_per_month) AS syy, regr_sxy(Monthly_Inhand_Salary, Total_EMI_per_month) AS sxy FROM p UNION ALL
  SELECT 'Total_EMI_per_month' AS column_a, 'Num_Bank_Accounts' AS column_b, regr_count(Num_Bank_Accounts, Total_EMI_per_month) AS n, regr_sxx(Num_Bank_Accounts, Total_EMI_per_month) AS sxx, regr_syy(Num_Bank_Accounts, Total_EMI_per_month) AS syy, regr_sxy(Num_Bank_Accounts, Total_EMI_per_month) AS sxy FROM p UNION ALL
  SELECT 'Total_EMI_per_month' AS column_a, 'Num_Credit_Card' AS column_b, regr_count(Num_Credit_Card, Total_EMI_per_month) AS n, regr_sxx(Num_Credit_Card, Total_EMI_per_month) AS sxx, regr_syy(Num_Credit_Card, Total_EMI_per_month) AS syy, regr_sxy(Num_Credit_Card, Total_EMI_per_month) AS sxy FROM p UNION ALL
  SELECT 'Total_EMI_per_month' AS column_a, 'Interest_Rate' AS column_b, regr_count(Interest_Rate, Total_EMI_per_month) AS n, regr_sxx(Interest_Rate, Total_EMI_per_month) AS sxx, regr_syy(Interest_Rate, Total_EMI_per_month) AS syy, regr_sxy(Interest_Rate, Total_EMI_per_month) AS sxy FROM p UNION ALL
  SELECT 'Total_EMI_per_month' AS column_a, 'Num_of_Loan' AS column_b, regr_count(Num_of_Loan, Total_EMI_per_month) AS n, regr_sxx(Num_of_Loan, Total_EMI_per_month) AS sxx, regr_syy(Num_of_Loan, Total_EMI_per_month) AS syy, regr_sxy(Num_of_Loan, Total_EMI_per_month) AS sxy FROM p UNION ALL
  SELECT 'Total_EMI_per_month' AS column_a, 'Delay_from_due_date' AS column_b, regr_count(Delay_from_due_date, Total_EMI_per_month) AS n, regr_sxx(Delay_from_due_date, Total_EMI_per_month) AS sxx, regr_syy(Delay_from_due_date, Total_EMI_per_month) AS syy, regr_sxy(Delay_from_due_date, Total_EMI_per_month) AS sxy FROM p UNION ALL
  SELECT 'Total_EMI_per_month' AS column_a, 'Num_of_Delayed_Payment' AS column_b, regr_count(Num_of_Delayed_Payment, Total_EMI_per_month) AS n, regr_sxx(Num_of_Delayed_Payment, Total_EMI_per_month) AS sxx, regr_syy(Num_of_Delayed_Payment, Total_EMI_per_month) AS syy, regr_sxy(Num_of_Delayed_Payment, Total_EMI_per_month) AS sxy FROM p UNION ALL
  SELECT 'Total_EMI_per_month' AS column_a, 'Changed_Credit_Limit' AS column_b, regr_count(Changed_Credit_Limit, Total_EMI_per_month) AS n, regr_sxx(Changed_Credit_Limit, Total_EMI_per_month) AS sxx, regr_syy(Changed_Credit_Limit, Total_EMI_per_month) AS syy, regr_sxy(Changed_Credit_Limit, Total_EMI_per_month) AS sxy FROM p UNION ALL
  SELECT 'Total_EMI_per_month' AS column_a, 'Num_Credit_Inquiries' AS column_b, regr_count(Num_Credit_Inquiries, Total_EMI_per_month) AS n, regr_sxx(Num_Credit_Inquiries, Total_EMI_per_month) AS sxx, regr_syy(Num_Credit_Inquiries, Total_EMI_per_month) AS syy, regr_sxy(Num_Credit_Inquiries, Total_EMI_per_month) AS sxy FROM p UNION ALL
  SELECT 'Total_EMI_per_month' AS column_a, 'Outstanding_Debt' AS column_b, regr_count(Outstanding_Debt, Total_EMI_per_month) AS n, regr_sxx(Outstanding_Debt, Total_EMI_per_month) AS sxx, regr_syy(Outstanding_Debt, Total_EMI_per_month) AS syy, regr_sxy(Outstanding_Debt, Total_EMI_per_month) AS sxy FROM p UNION ALL
  SELECT 'Total_EMI_per_month' AS column_a, 'Credit_Utilization_Ratio' AS column_b, regr_count(Credit_Utilization_Ratio, Total_EMI_per_month) AS n, regr_sxx(Credit_Utilization_Ratio, Total_EMI_per_month) AS sxx, regr_syy(Credit_Utilization_Ratio, Total_EMI_per_month) AS syy, regr_sxy(Credit_Utilization_Ratio, Total_EMI_per_month) AS sxy FROM p UNION ALL
  SELECT 'Total_EMI_per_month' AS column_a, 'Total_EMI_per_month' AS column_b, regr_count(Total_EMI_per_month, Total_EMI_per_month) AS n, regr_sxx(Total_EMI_per_month, Total_EMI_per_month) AS sxx, regr_syy(Total_EMI_per_month, Total_EMI_per_month) AS syy, regr_sxy(Total_EMI_per_month, Total_EMI_per_month) AS sxy FROM p UNION ALL
  SELECT 'Total_EMI_per_month' AS column_a, 'Amount_invested_monthly' AS column_b, regr_count(Amount_invested_monthly, Total_EMI_per_month) AS n, regr_sxx(Amount_invested_monthly, Total_EMI_per_month) AS sxx, regr_syy(Amount_invested_monthly, Total_EMI_per_month) AS syy, regr_sxy(Amount_invested_monthly, Total_EMI_per_month) AS sxy FROM p UNION ALL
  SELECT 'Total_EMI_per_month' AS column_a, 'Monthly_Balance' AS column_b, regr_count(Monthly_Balance, Total_EMI_per_month) AS n, regr_sxx(Monthly_Balance, Total_EMI_per_month) AS sxx, regr_syy(Monthly_Balance, Total_EMI_per_month) AS syy, regr_sxy(Monthly_Balance, Total_EMI_per_month) AS sxy FROM p UNION ALL
  SELECT 'Total_EMI_per_month' AS column_a, 'Credit_History_Age_Months' AS column_b, regr_count(Credit_History_Age_Months, Total_EMI_per_month) AS n, regr_sxx(Credit_History_Age_Months, Total_EMI_per_month) AS sxx, regr_syy(Credit_History_Age_Months, Total_EMI_per_month) AS syy, regr_sxy(Credit_History_Age_Months, Total_EMI_per_month) AS sxy FROM p UNION ALL
  SELECT 'Amount_invested_monthly' AS column_a, 'Age' AS column_b, regr_count(Age, Amount_invested_monthly) AS n, regr_sxx(Age, Amount_invested_monthly) AS sxx, regr_syy(Age, Amount_invested_monthly) AS syy, regr_sxy(Age, Amount_invested_monthly) AS sxy FROM p UNION ALL
  SELECT 'Amount_invested_monthly' AS column_a, 'Annual_Income' AS column_b, regr_count(Annual_Income, Amount_invested_monthly) AS n, regr_sxx(Annual_Income, Amount_invested_monthly) AS sxx, regr_syy(Annual_Income, Amount_invested_monthly) AS syy, regr_sxy(Annual_Income, Amount_invested_monthly) AS sxy FROM p UNION ALL
  SELECT 'Amount_invested_monthly' AS column_a, 'Monthly_Inhand_Salary' AS column_b, regr_count(Monthly_Inhand_Salary, Amount_invested_monthly) AS n, regr_sxx(Monthly_Inhand_Salary, Amount_invested_monthly) AS sxx, regr_syy(Monthly_Inhand_Salary, Amount_invested_monthly) AS syy, regr_sxy(Monthly_Inhand_Salary, Amount_invested_monthly) AS sxy FROM p UNION ALL
  SELECT 'Amount_invested_monthly' AS column_a, 'Num_Bank_Accounts' AS column_b, regr_count(Num_Bank_Accounts, Amount_invested_monthly) AS n, regr_sxx(Num_Bank_Accounts, Amount_invested_monthly) AS sxx, regr_syy(Num_Bank_Accounts, Amount_invested_monthly) AS syy, regr_sxy(Num_Bank_Accounts, Amount_invested_monthly) AS sxy FROM p UNION ALL
  SELECT 'Amount_invested_monthly' AS column_a, 'Num_Credit_Card' AS column_b, regr_count(Num_Credit_Card, Amount_invested_monthly) AS n, regr_sxx(Num_Credit_Card, Amount_invested_monthly) AS sxx, regr_syy(Num_Credit_Card, Amount_invested_monthly) AS syy, regr_sxy(Num_Credit_Card, Amount_invested_monthly) AS sxy FROM p UNION ALL
  SELECT 'Amount_invested_monthly' AS column_a, 'Interest_Rate' AS column_b, regr_count(Interest_Rate, Amount_invested_monthly) AS n, regr_sxx(Interest_Rate, Amount_invested_monthly) AS sxx, regr_syy(Interest_Rate, Amount_invested_monthly) AS syy, regr_sxy(Interest_Rate, Amount_invested_monthly) AS sxy FROM p UNION ALL
  SELECT 'Amount_invested_monthly' AS column_a, 'Num_of_Loan' AS column_b, regr_count(Num_of_Loan, Amount_invested_monthly) AS n, regr_sxx(Num_of_Loan, Amount_invested_monthly) AS sxx, regr_syy(Num_of_Loan, Amount_invested_monthly) AS syy, regr_sxy(Num_of_Loan, Amount_invested_monthly) AS sxy FROM p UNION ALL
  SELECT 'Amount_invested_monthly' AS column_a, 'Delay_from_due_date' AS column_b, regr_count(Delay_from_due_date, Amount_invested_monthly) AS n, regr_sxx(Delay_from_due_date, Amount_invested_monthly) AS sxx, regr_syy(Delay_from_due_date, Amount_invested_monthly) AS syy, regr_sxy(Delay_from_due_date, Amount_invested_monthly) AS sxy FROM p UNION ALL
  SELECT 'Amount_invested_monthly' AS column_a, 'Num_of_Delayed_Payment' AS column_b, regr_count(Num_of_Delayed_Payment, Amount_invested_monthly) AS n, regr_sxx(Num_of_Delayed_Payment, Amount_invested_monthly) AS sxx, regr_syy(Num_of_Delayed_Payment, Amount_invested_monthly) AS syy, regr_sxy(Num_of_Delayed_Payment, Amount_invested_monthly) AS sxy FROM p UNION ALL
  SELECT 'Amount_invested_monthly' AS column_a, 'Changed_Credit_Limit' AS column_b, regr_count(Changed_Credit_Limit, Amount_invested_monthly) AS n, regr_sxx(Changed_Credit_Limit, Amount_invested_monthly) AS sxx, regr_syy(Changed_Credit_Limit, Amount_invested_monthly) AS syy, regr_sxy(Changed_Credit_Limit, Amount_invested_monthly) AS sxy FROM p UNION ALL
  SELECT 'Amount_invested_monthly' AS column_a, 'Num_Credit_Inquiries' AS column_b, regr_count(Num_Credit_Inquiries, Amount_invested_monthly) AS n, regr_sxx(Num_Credit_Inquiries, Amount_invested_monthly) AS sxx, regr_syy(Num_Credit_Inquiries, Amount_invested_monthly) AS syy, regr_sxy(Num_Credit_Inquiries, Amount_invested_monthly) AS sxy FROM p UNION ALL
  SELECT 'Amount_invested_monthly' AS column_a, 'Outstanding_Debt' AS column_b, regr_count(Outstanding_Debt, Amount_invested_monthly) AS n, regr_sxx(Outstanding_Debt, Amount_invested_monthly) AS sxx, regr_syy(Outstanding_Debt, Amount_invested_monthly) AS syy, regr_sxy(Outstanding_Debt, Amount_invested_monthly) AS sxy FROM p UNION ALL
  SELECT 'Amount_invested_monthly' AS column_a, 'Credit_Utilization_Ratio' AS column_b, regr_count(Credit_Utilization_Ratio, Amount_invested_monthly) AS n, regr_sxx(Credit_Utilization_Ratio, Amount_invested_monthly) AS sxx, regr_syy(Credit_Utilization_Ratio, Amount_invested_monthly) AS syy, regr_sxy(Credit_Utilization_Ratio, Amount_invested_monthly) AS sxy FROM p UNION ALL
  SELECT 'Amount_invested_monthly' AS column_a, 'Total_EMI_per_month' AS column_b, regr_count(Total_EMI_per_month, Amount_invested_monthly) AS n, regr_sxx(Total_EMI_per_month, Amount_invested_monthly) AS sxx, regr_syy(Total_EMI_per_month, Amount_invested_monthly) AS syy, regr_sxy(Total_EMI_per_month, Amount_invested_monthly) AS sxy FROM p UNION ALL
  SELECT 'Amount_invested_monthly' AS column_a, 'Amount_invested_monthly' AS column_b, regr_count(Amount_invested_monthly, Amount_invested_monthly) AS n, regr_sxx(Amount_invested_monthly, Amount_invested_monthly) AS sxx, regr_syy(Amount_invested_monthly, Amount_invested_monthly) AS syy, regr_sxy(Amount_invested_monthly, Amount_invested_monthly) AS sxy FROM p UNION ALL
  SELECT 'Amount_invested_monthly' AS column_a, 'Monthly_Balance' AS column_b, regr_count(Monthly_Balance, Amount_invested_monthly) AS n, regr_sxx(Monthly_Balance, Amount_invested_monthly) AS sxx, regr_syy(Monthly_Balance, Amount_invested_monthly) AS syy, regr_sxy(Monthly_Balance, Amount_invested_monthly) AS sxy FROM p UNION ALL
  SELECT 'Amount_invested_monthly' AS column_a, 'Credit_History_Age_Months' AS column_b, regr_count(Credit_History_Age_Months, Amount_invested_monthly) AS n, regr_sxx(Credit_History_Age_Months, Amount_invested_monthly) AS sxx, regr_syy(Credit_History_Age_Months, Amount_invested_monthly) AS syy, regr_sxy(Credit_History_Age_Months, Amount_invested_monthly) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Balance' AS column_a, 'Age' AS column_b, regr_count(Age, Monthly_Balance) AS n, regr_sxx(Age, Monthly_Balance) AS sxx, regr_syy(Age, Monthly_Balance) AS syy, regr_sxy(Age, Monthly_Balance) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Balance' AS column_a, 'Annual_Income' AS column_b, regr_count(Annual_Income, Monthly_Balance) AS n, regr_sxx(Annual_Income, Monthly_Balance) AS sxx, regr_syy(Annual_Income, Monthly_Balance) AS syy, regr_sxy(Annual_Income, Monthly_Balance) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Balance' AS column_a, 'Monthly_Inhand_Salary' AS column_b, regr_count(Monthly_Inhand_Salary, Monthly_Balance) AS n, regr_sxx(Monthly_Inhand_Salary, Monthly_Balance) AS sxx, regr_syy(Monthly_Inhand_Salary, Monthly_Balance) AS syy, regr_sxy(Monthly_Inhand_Salary, Monthly_Balance) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Balance' AS column_a, 'Num_Bank_Accounts' AS column_b, regr_count(Num_Bank_Accounts, Monthly_Balance) AS n, regr_sxx(Num_Bank_Accounts, Monthly_Balance) AS sxx, regr_syy(Num_Bank_Accounts, Monthly_Balance) AS syy, regr_sxy(Num_Bank_Accounts, Monthly_Balance) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Balance' AS column_a, 'Num_Credit_Card' AS column_b, regr_count(Num_Credit_Card, Monthly_Balance) AS n, regr_sxx(Num_Credit_Card, Monthly_Balance) AS sxx, regr_syy(Num_Credit_Card, Monthly_Balance) AS syy, regr_sxy(Num_Credit_Card, Monthly_Balance) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Balance' AS column_a, 'Interest_Rate' AS column_b, regr_count(Interest_Rate, Monthly_Balance) AS n, regr_sxx(Interest_Rate, Monthly_Balance) AS sxx, regr_syy(Interest_Rate, Monthly_Balance) AS syy, regr_sxy(Interest_Rate, Monthly_Balance) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Balance' AS column_a, 'Num_of_Loan' AS column_b, regr_count(Num_of_Loan, Monthly_Balance) AS n, regr_sxx(Num_of_Loan, Monthly_Balance) AS sxx, regr_syy(Num_of_Loan, Monthly_Balance) AS syy, regr_sxy(Num_of_Loan, Monthly_Balance) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Balance' AS column_a, 'Delay_from_due_date' AS column_b, regr_count(Delay_from_due_date, Monthly_Balance) AS n, regr_sxx(Delay_from_due_date, Monthly_Balance) AS sxx, regr_syy(Delay_from_due_date, Monthly_Balance) AS syy, regr_sxy(Delay_from_due_date, Monthly_Balance) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Balance' AS column_a, 'Num_of_Delayed_Payment' AS column_b, regr_count(Num_of_Delayed_Payment, Monthly_Balance) AS n, regr_sxx(Num_of_Delayed_Payment, Monthly_Balance) AS sxx, regr_syy(Num_of_Delayed_Payment, Monthly_Balance) AS syy, regr_sxy(Num_of_Delayed_Payment, Monthly_Balance) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Balance' AS column_a, 'Changed_Credit_Limit' AS column_b, regr_count(Changed_Credit_Limit, Monthly_Balance) AS n, regr_sxx(Changed_Credit_Limit, Monthly_Balance) AS sxx, regr_syy(Changed_Credit_Limit, Monthly_Balance) AS syy, regr_sxy(Changed_Credit_Limit, Monthly_Balance) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Balance' AS column_a, 'Num_Credit_Inquiries' AS column_b, regr_count(Num_Credit_Inquiries, Monthly_Balance) AS n, regr_sxx(Num_Credit_Inquiries, Monthly_Balance) AS sxx, regr_syy(Num_Credit_Inquiries, Monthly_Balance) AS syy, regr_sxy(Num_Credit_Inquiries, Monthly_Balance) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Balance' AS column_a, 'Outstanding_Debt' AS column_b, regr_count(Outstanding_Debt, Monthly_Balance) AS n, regr_sxx(Outstanding_Debt, Monthly_Balance) AS sxx, regr_syy(Outstanding_Debt, Monthly_Balance) AS syy, regr_sxy(Outstanding_Debt, Monthly_Balance) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Balance' AS column_a, 'Credit_Utilization_Ratio' AS column_b, regr_count(Credit_Utilization_Ratio, Monthly_Balance) AS n, regr_sxx(Credit_Utilization_Ratio, Monthly_Balance) AS sxx, regr_syy(Credit_Utilization_Ratio, Monthly_Balance) AS syy, regr_sxy(Credit_Utilization_Ratio, Monthly_Balance) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Balance' AS column_a, 'Total_EMI_per_month' AS column_b, regr_count(Total_EMI_per_month, Monthly_Balance) AS n, regr_sxx(Total_EMI_per_month, Monthly_Balance) AS sxx, regr_syy(Total_EMI_per_month, Monthly_Balance) AS syy, regr_sxy(Total_EMI_per_month, Monthly_Balance) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Balance' AS column_a, 'Amount_invested_monthly' AS column_b, regr_count(Amount_invested_monthly, Monthly_Balance) AS n, regr_sxx(Amount_invested_monthly, Monthly_Balance) AS sxx, regr_syy(Amount_invested_monthly, Monthly_Balance) AS syy, regr_sxy(Amount_invested_monthly, Monthly_Balance) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Balance' AS column_a, 'Monthly_Balance' AS column_b, regr_count(Monthly_Balance, Monthly_Balance) AS n, regr_sxx(Monthly_Balance, Monthly_Balance) AS sxx, regr_syy(Monthly_Balance, Monthly_Balance) AS syy, regr_sxy(Monthly_Balance, Monthly_Balance) AS sxy FROM p UNION ALL
  SELECT 'Monthly_Balance' AS column_a, 'Credit_History_Age_Months' AS column_b, regr_count(Credit_History_Age_Months, Monthly_Balance) AS n, regr_sxx(Credit_History_Age_Months, Monthly_Balance) AS sxx, regr_syy(Credit_History_Age_Months, Monthly_Balance) AS syy, regr_sxy(Credit_History_Age_Months, Monthly_Balance) AS sxy FROM p UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_a, 'Age' AS column_b, regr_count(Age, Credit_History_Age_Months) AS n, regr_sxx(Age, Credit_History_Age_Months) AS sxx, regr_syy(Age, Credit_History_Age_Months) AS syy, regr_sxy(Age, Credit_History_Age_Months) AS sxy FROM p UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_a, 'Annual_Income' AS column_b, regr_count(Annual_Income, Credit_History_Age_Months) AS n, regr_sxx(Annual_Income, Credit_History_Age_Months) AS sxx, regr_syy(Annual_Income, Credit_History_Age_Months) AS syy, regr_sxy(Annual_Income, Credit_History_Age_Months) AS sxy FROM p UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_a, 'Monthly_Inhand_Salary' AS column_b, regr_count(Monthly_Inhand_Salary, Credit_History_Age_Months) AS n, regr_sxx(Monthly_Inhand_Salary, Credit_History_Age_Months) AS sxx, regr_syy(Monthly_Inhand_Salary, Credit_History_Age_Months) AS syy, regr_sxy(Monthly_Inhand_Salary, Credit_History_Age_Months) AS sxy FROM p UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_a, 'Num_Bank_Accounts' AS column_b, regr_count(Num_Bank_Accounts, Credit_History_Age_Months) AS n, regr_sxx(Num_Bank_Accounts, Credit_History_Age_Months) AS sxx, regr_syy(Num_Bank_Accounts, Credit_History_Age_Months) AS syy, regr_sxy(Num_Bank_Accounts, Credit_History_Age_Months) AS sxy FROM p UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_a, 'Num_Credit_Card' AS column_b, regr_count(Num_Credit_Card, Credit_History_Age_Months) AS n, regr_sxx(Num_Credit_Card, Credit_History_Age_Months) AS sxx, regr_syy(Num_Credit_Card, Credit_History_Age_Months) AS syy, regr_sxy(Num_Credit_Card, Credit_History_Age_Months) AS sxy FROM p UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_a, 'Interest_Rate' AS column_b, regr_count(Interest_Rate, Credit_History_Age_Months) AS n, regr_sxx(Interest_Rate, Credit_History_Age_Months) AS sxx, regr_syy(Interest_Rate, Credit_History_Age_Months) AS syy, regr_sxy(Interest_Rate, Credit_History_Age_Months) AS sxy FROM p UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_a, 'Num_of_Loan' AS column_b, regr_count(Num_of_Loan, Credit_History_Age_Months) AS n, regr_sxx(Num_of_Loan, Credit_History_Age_Months) AS sxx, regr_syy(Num_of_Loan, Credit_History_Age_Months) AS syy, regr_sxy(Num_of_Loan, Credit_History_Age_Months) AS sxy FROM p UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_a, 'Delay_from_due_date' AS column_b, regr_count(Delay_from_due_date, Credit_History_Age_Months) AS n, regr_sxx(Delay_from_due_date, Credit_History_Age_Months) AS sxx, regr_syy(Delay_from_due_date, Credit_History_Age_Months) AS syy, regr_sxy(Delay_from_due_date, Credit_History_Age_Months) AS sxy FROM p UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_a, 'Num_of_Delayed_Payment' AS column_b, regr_count(Num_of_Delayed_Payment, Credit_History_Age_Months) AS n, regr_sxx(Num_of_Delayed_Payment, Credit_History_Age_Months) AS sxx, regr_syy(Num_of_Delayed_Payment, Credit_History_Age_Months) AS syy, regr_sxy(Num_of_Delayed_Payment, Credit_History_Age_Months) AS sxy FROM p UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_a, 'Changed_Credit_Limit' AS column_b, regr_count(Changed_Credit_Limit, Credit_History_Age_Months) AS n, regr_sxx(Changed_Credit_Limit, Credit_History_Age_Months) AS sxx, regr_syy(Changed_Credit_Limit, Credit_History_Age_Months) AS syy, regr_sxy(Changed_Credit_Limit, Credit_History_Age_Months) AS sxy FROM p UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_a, 'Num_Credit_Inquiries' AS column_b, regr_count(Num_Credit_Inquiries, Credit_History_Age_Months) AS n, regr_sxx(Num_Credit_Inquiries, Credit_History_Age_Months) AS sxx, regr_syy(Num_Credit_Inquiries, Credit_History_Age_Months) AS syy, regr_sxy(Num_Credit_Inquiries, Credit_History_Age_Months) AS sxy FROM p UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_a, 'Outstanding_Debt' AS column_b, regr_count(Outstanding_Debt, Credit_History_Age_Months) AS n, regr_sxx(Outstanding_Debt, Credit_History_Age_Months) AS sxx, regr_syy(Outstanding_Debt, Credit_History_Age_Months) AS syy, regr_sxy(Outstanding_Debt, Credit_History_Age_Months) AS sxy FROM p UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_a, 'Credit_Utilization_Ratio' AS column_b, regr_count(Credit_Utilization_Ratio, Credit_History_Age_Months) AS n, regr_sxx(Credit_Utilization_Ratio, Credit_History_Age_Months) AS sxx, regr_syy(Credit_Utilization_Ratio, Credit_History_Age_Months) AS syy, regr_sxy(Credit_Utilization_Ratio, Credit_History_Age_Months) AS sxy FROM p UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_a, 'Total_EMI_per_month' AS column_b, regr_count(Total_EMI_per_month, Credit_History_Age_Months) AS n, regr_sxx(Total_EMI_per_month, Credit_History_Age_Months) AS sxx, regr_syy(Total_EMI_per_month, Credit_History_Age_Months) AS syy, regr_sxy(Total_EMI_per_month, Credit_History_Age_Months) AS sxy FROM p UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_a, 'Amount_invested_monthly' AS column_b, regr_count(Amount_invested_monthly, Credit_History_Age_Months) AS n, regr_sxx(Amount_invested_monthly, Credit_History_Age_Months) AS sxx, regr_syy(Amount_invested_monthly, Credit_History_Age_Months) AS syy, regr_sxy(Amount_invested_monthly, Credit_History_Age_Months) AS sxy FROM p UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_a, 'Monthly_Balance' AS column_b, regr_count(Monthly_Balance, Credit_History_Age_Months) AS n, regr_sxx(Monthly_Balance, Credit_History_Age_Months) AS sxx, regr_syy(Monthly_Balance, Credit_History_Age_Months) AS syy, regr_sxy(Monthly_Balance, Credit_History_Age_Months) AS sxy FROM p UNION ALL
  SELECT 'Credit_History_Age_Months' AS column_a, 'Credit_History_Age_Months' AS column_b, regr_count(Credit_History_Age_Months, Credit_History_Age_Months) AS n, regr_sxx(Credit_History_Age_Months, Credit_History_Age_Months) AS sxx, regr_syy(Credit_History_Age_Months, Credit_History_Age_Months) AS syy, regr_sxy(Credit_History_Age_Months, Credit_History_Age_Months) AS sxy FROM p
)
SELECT column_a, column_b,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN
    CASE WHEN column_a = column_b THEN 1.0 ELSE sxy / sqrt(sxx * syy) END END AS correlation
FROM s
