-- The exploration notebook's variant of the numeric repair.
WITH p AS (
  SELECT row_id, Customer_ID,
    CASE WHEN CASE WHEN Occupation IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Occupation END IS NULL OR Occupation = '_______' THEN 'Unknown' ELSE Occupation END AS occ,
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
f1 AS (
  SELECT quantile_cont(Annual_Income, 0.75) + 1.5 * (quantile_cont(Annual_Income, 0.75) - quantile_cont(Annual_Income, 0.25)) AS inc_fence, quantile_cont(Interest_Rate, 0.75) + 1.5 * (quantile_cont(Interest_Rate, 0.75) - quantile_cont(Interest_Rate, 0.25)) AS rate_fence,
    quantile_cont(Monthly_Inhand_Salary, 0.75) + 1.5 * (quantile_cont(Monthly_Inhand_Salary, 0.75) - quantile_cont(Monthly_Inhand_Salary, 0.25)) AS sal_fence, quantile_cont(Num_Credit_Inquiries, 0.75) + 1.5 * (quantile_cont(Num_Credit_Inquiries, 0.75) - quantile_cont(Num_Credit_Inquiries, 0.25)) AS inq_fence
  FROM p
),
s1 AS (
  SELECT row_id, Customer_ID, occ,
    CASE WHEN Age >= 18 AND Age <= 100 THEN Age END AS Age,
    CASE WHEN Annual_Income <= inc_fence THEN Annual_Income END AS Annual_Income,
    Monthly_Inhand_Salary, Num_Bank_Accounts,
    CASE WHEN Num_Credit_Card <= 12 THEN Num_Credit_Card END AS Num_Credit_Card,
    CASE WHEN Interest_Rate <= rate_fence THEN Interest_Rate END AS Interest_Rate,
    coalesce(CASE WHEN Num_of_Loan < 0 THEN 0.0 ELSE Num_of_Loan END, 0.0) AS Num_of_Loan,
    CASE WHEN Delay_from_due_date < 0 THEN 0.0 ELSE Delay_from_due_date END AS Delay_from_due_date,
    coalesce(CASE WHEN Num_of_Delayed_Payment < 0 THEN 0.0 ELSE Num_of_Delayed_Payment END, 0.0) AS Num_of_Delayed_Payment,
    Changed_Credit_Limit,
    CASE WHEN Num_Credit_Inquiries >= 0 AND Num_Credit_Inquiries <= inq_fence THEN Num_Credit_Inquiries ELSE 0.0 END AS Num_Credit_Inquiries,
    CASE WHEN Outstanding_Debt < 0 THEN 0.0 ELSE Outstanding_Debt END AS Outstanding_Debt,
    Credit_Utilization_Ratio, Total_EMI_per_month,
    CASE WHEN Amount_invested_monthly < 0 THEN 0.0 ELSE Amount_invested_monthly END AS Amount_invested_monthly,
    CASE WHEN Monthly_Balance < 0 THEN 0.0 ELSE Monthly_Balance END AS Monthly_Balance,
    CASE WHEN Credit_History_Age_Months < 0 THEN 0.0 ELSE Credit_History_Age_Months END AS Credit_History_Age_Months,
    sal_fence
  FROM p, f1
),
ff AS (
  SELECT row_id, Customer_ID, occ, Annual_Income, Num_Bank_Accounts, Credit_Utilization_Ratio, Total_EMI_per_month, Num_of_Loan, Num_of_Delayed_Payment, Num_Credit_Inquiries, sal_fence,
    last_value(Age IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Age,
    last_value(Interest_Rate IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Interest_Rate,
    last_value(Monthly_Inhand_Salary IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Monthly_Inhand_Salary,
    last_value(Num_Credit_Card IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Num_Credit_Card,
    last_value(Delay_from_due_date IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Delay_from_due_date,
    last_value(Changed_Credit_Limit IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Changed_Credit_Limit,
    last_value(Outstanding_Debt IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Outstanding_Debt,
    last_value(Amount_invested_monthly IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Amount_invested_monthly,
    last_value(Monthly_Balance IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Monthly_Balance,
    last_value(Credit_History_Age_Months IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Credit_History_Age_Months
  FROM s1
),
bf AS (
  SELECT row_id, Customer_ID, occ, Annual_Income, Num_Bank_Accounts, Credit_Utilization_Ratio, Total_EMI_per_month, Num_of_Loan, Num_of_Delayed_Payment, Num_Credit_Inquiries, sal_fence,
    first_value(Age IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Age,
    first_value(Interest_Rate IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Interest_Rate,
    first_value(Monthly_Inhand_Salary IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Monthly_Inhand_Salary,
    first_value(Num_Credit_Card IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Num_Credit_Card,
    first_value(Delay_from_due_date IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Delay_from_due_date,
    first_value(Changed_Credit_Limit IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Changed_Credit_Limit,
    first_value(Outstanding_Debt IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Outstanding_Debt,
    first_value(Amount_invested_monthly IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Amount_invested_monthly,
    first_value(Monthly_Balance IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Monthly_Balance,
    first_value(Credit_History_Age_Months IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Credit_History_Age_Months
  FROM ff
),
st AS (
  SELECT quantile_cont(Num_Credit_Card, 0.5) AS m_card, quantile_cont(Delay_from_due_date, 0.5) AS m_delay,
    quantile_cont(Changed_Credit_Limit, 0.5) AS m_ccl,
    quantile_cont(Num_of_Loan, 0.75) + 1.5 * (quantile_cont(Num_of_Loan, 0.75) - quantile_cont(Num_of_Loan, 0.25)) AS f_loan, quantile_cont(Num_of_Delayed_Payment, 0.75) + 1.5 * (quantile_cont(Num_of_Delayed_Payment, 0.75) - quantile_cont(Num_of_Delayed_Payment, 0.25)) AS f_dp
  FROM bf
),
occm AS (
  SELECT occ, quantile_cont(Annual_Income, 0.5) AS m_inc, quantile_cont(Monthly_Inhand_Salary, 0.5) AS m_sal
  FROM bf GROUP BY occ
),
s3 AS (
  SELECT bf.* REPLACE (
    coalesce(bf.Annual_Income, occm.m_inc) AS Annual_Income,
    coalesce(bf.Monthly_Inhand_Salary, occm.m_sal) AS Monthly_Inhand_Salary),
    coalesce(bf.Changed_Credit_Limit, st.m_ccl) AS ccl, st.*
  FROM bf LEFT JOIN occm ON bf.occ = occm.occ, st
)
SELECT row_id,
  Age,
  Annual_Income,
  CASE WHEN Monthly_Inhand_Salary > sal_fence THEN sal_fence ELSE Monthly_Inhand_Salary END AS Monthly_Inhand_Salary,
  Num_Bank_Accounts,
  coalesce(Num_Credit_Card, m_card) AS Num_Credit_Card,
  Interest_Rate,
  CASE WHEN Num_of_Loan > f_loan THEN f_loan ELSE Num_of_Loan END AS Num_of_Loan,
  coalesce(Delay_from_due_date, m_delay) AS Delay_from_due_date,
  CASE WHEN Num_of_Delayed_Payment > f_dp THEN f_dp ELSE Num_of_Delayed_Payment END AS Num_of_Delayed_Payment,
  CASE WHEN ccl < 0 THEN 0.0 ELSE ccl END AS Changed_Credit_Limit,
  Num_Credit_Inquiries,
  coalesce(Outstanding_Debt, 0.0) AS Outstanding_Debt,
  Credit_Utilization_Ratio, Total_EMI_per_month,
  coalesce(Amount_invested_monthly, 0.0) AS Amount_invested_monthly,
  coalesce(Monthly_Balance, 0.0) AS Monthly_Balance,
  coalesce(Credit_History_Age_Months, 0.0) AS Credit_History_Age_Months
FROM s3
