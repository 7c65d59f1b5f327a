-- Repaired numbers, derived categories and copied text of every record.
WITH repaired AS (
WITH p AS (
  SELECT row_id, Customer_ID,
    CASE WHEN Occupation IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Occupation END AS occ,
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
s1 AS (
  SELECT row_id, Customer_ID, occ,
    CASE WHEN Age >= 18 AND Age <= 100 THEN Age END AS Age,
    CASE WHEN Annual_Income <= 300000 THEN Annual_Income END AS Annual_Income,
    Monthly_Inhand_Salary, Num_Bank_Accounts,
    CASE WHEN Num_Credit_Card <= 12 THEN Num_Credit_Card END AS Num_Credit_Card,
    Interest_Rate,
    CASE WHEN Num_of_Loan < 0 THEN 0.0 ELSE Num_of_Loan END AS Num_of_Loan,
    CASE WHEN Delay_from_due_date < 0 THEN 0.0 ELSE Delay_from_due_date END AS Delay_from_due_date,
    CASE WHEN Num_of_Delayed_Payment < 0 THEN 0.0 ELSE Num_of_Delayed_Payment END AS Num_of_Delayed_Payment,
    Changed_Credit_Limit,
    CASE WHEN Num_Credit_Inquiries < 0 THEN 0.0 ELSE Num_Credit_Inquiries END AS Num_Credit_Inquiries,
    CASE WHEN Outstanding_Debt < 0 THEN 0.0 ELSE Outstanding_Debt END AS Outstanding_Debt,
    Credit_Utilization_Ratio, Total_EMI_per_month,
    CASE WHEN Amount_invested_monthly < 0 THEN 0.0 ELSE Amount_invested_monthly END AS Amount_invested_monthly,
    CASE WHEN Monthly_Balance < 0 THEN 0.0 ELSE Monthly_Balance END AS Monthly_Balance,
    CASE WHEN Credit_History_Age_Months < 0 THEN 0.0 ELSE Credit_History_Age_Months END AS Credit_History_Age_Months
  FROM p
),
f1 AS (
  SELECT quantile_cont(Annual_Income, 0.75) + 1.5 * (quantile_cont(Annual_Income, 0.75) - quantile_cont(Annual_Income, 0.25)) AS inc_fence, quantile_cont(Interest_Rate, 0.75) + 1.5 * (quantile_cont(Interest_Rate, 0.75) - quantile_cont(Interest_Rate, 0.25)) AS rate_fence FROM s1
),
s2 AS (
  SELECT s1.* REPLACE (
    CASE WHEN Annual_Income <= inc_fence THEN Annual_Income END AS Annual_Income,
    CASE WHEN Interest_Rate <= rate_fence THEN Interest_Rate END AS Interest_Rate)
  FROM s1, f1
),
ff AS (
  SELECT row_id, Customer_ID, occ, Annual_Income, Num_Bank_Accounts, Credit_Utilization_Ratio, Total_EMI_per_month,
    last_value(Age IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Age,
    last_value(Interest_Rate IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Interest_Rate,
    last_value(Monthly_Inhand_Salary IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Monthly_Inhand_Salary,
    last_value(Num_Credit_Card IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Num_Credit_Card,
    last_value(Delay_from_due_date IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Delay_from_due_date,
    last_value(Changed_Credit_Limit IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Changed_Credit_Limit,
    last_value(Num_of_Loan IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Num_of_Loan,
    last_value(Num_of_Delayed_Payment IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Num_of_Delayed_Payment,
    last_value(Num_Credit_Inquiries IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Num_Credit_Inquiries,
    last_value(Outstanding_Debt IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Outstanding_Debt,
    last_value(Amount_invested_monthly IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Amount_invested_monthly,
    last_value(Monthly_Balance IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Monthly_Balance,
    last_value(Credit_History_Age_Months IGNORE NULLS) OVER (PARTITION BY Customer_ID ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Credit_History_Age_Months
  FROM s2
),
bf AS (
  SELECT row_id, Customer_ID, occ, Annual_Income, Num_Bank_Accounts, Credit_Utilization_Ratio, Total_EMI_per_month,
    first_value(Age IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Age,
    first_value(Interest_Rate IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Interest_Rate,
    first_value(Monthly_Inhand_Salary IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Monthly_Inhand_Salary,
    first_value(Num_Credit_Card IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Num_Credit_Card,
    first_value(Delay_from_due_date IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Delay_from_due_date,
    first_value(Changed_Credit_Limit IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Changed_Credit_Limit,
    first_value(Num_of_Loan IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Num_of_Loan,
    first_value(Num_of_Delayed_Payment IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Num_of_Delayed_Payment,
    first_value(Num_Credit_Inquiries IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Num_Credit_Inquiries,
    first_value(Outstanding_Debt IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Outstanding_Debt,
    first_value(Amount_invested_monthly IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Amount_invested_monthly,
    first_value(Monthly_Balance IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Monthly_Balance,
    first_value(Credit_History_Age_Months IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS Credit_History_Age_Months
  FROM ff
),
st AS (
  SELECT quantile_cont(Age, 0.5) AS m_age, quantile_cont(Interest_Rate, 0.5) AS m_rate,
    quantile_cont(Num_Credit_Card, 0.5) AS m_card, quantile_cont(Delay_from_due_date, 0.5) AS m_delay,
    quantile_cont(Changed_Credit_Limit, 0.5) AS m_ccl, quantile_cont(Credit_History_Age_Months, 0.5) AS m_hist,
    quantile_cont(coalesce(Num_of_Loan, 0.0), 0.75) + 1.5 * (quantile_cont(coalesce(Num_of_Loan, 0.0), 0.75) - quantile_cont(coalesce(Num_of_Loan, 0.0), 0.25)) AS f_loan,
    quantile_cont(coalesce(Num_of_Delayed_Payment, 0.0), 0.75) + 1.5 * (quantile_cont(coalesce(Num_of_Delayed_Payment, 0.0), 0.75) - quantile_cont(coalesce(Num_of_Delayed_Payment, 0.0), 0.25)) AS f_dp,
    quantile_cont(coalesce(Num_Credit_Inquiries, 0.0), 0.75) + 1.5 * (quantile_cont(coalesce(Num_Credit_Inquiries, 0.0), 0.75) - quantile_cont(coalesce(Num_Credit_Inquiries, 0.0), 0.25)) AS f_inq
  FROM bf
),
occm AS (
  SELECT occ, quantile_cont(Annual_Income, 0.5) AS m_inc, quantile_cont(Monthly_Inhand_Salary, 0.5) AS m_sal
  FROM bf WHERE occ IS NOT NULL GROUP BY occ
),
s3 AS (
  SELECT bf.* REPLACE (
    coalesce(bf.Annual_Income, occm.m_inc) AS Annual_Income,
    coalesce(bf.Monthly_Inhand_Salary, occm.m_sal) AS Monthly_Inhand_Salary)
  FROM bf LEFT JOIN occm ON bf.occ = occm.occ
),
sf AS (SELECT quantile_cont(Monthly_Inhand_Salary, 0.75) + 1.5 * (quantile_cont(Monthly_Inhand_Salary, 0.75) - quantile_cont(Monthly_Inhand_Salary, 0.25)) AS f_sal FROM s3),
s4 AS (
  SELECT s3.*, coalesce(Num_Credit_Card, m_card) AS card, coalesce(Num_of_Loan, 0.0) AS loan,
    coalesce(Num_of_Delayed_Payment, 0.0) AS dp, coalesce(Changed_Credit_Limit, m_ccl) AS ccl,
    coalesce(Num_Credit_Inquiries, 0.0) AS inq, st.*, sf.*
  FROM s3, st, sf
)
SELECT row_id,
  coalesce(Age, m_age) AS Age,
  Annual_Income,
  CASE WHEN Monthly_Inhand_Salary > f_sal THEN f_sal ELSE Monthly_Inhand_Salary END AS Monthly_Inhand_Salary,
  Num_Bank_Accounts,
  CASE WHEN card > 11 THEN 11.0 ELSE card END AS Num_Credit_Card,
  coalesce(Interest_Rate, m_rate) AS Interest_Rate,
  CASE WHEN loan > f_loan THEN f_loan ELSE loan END AS Num_of_Loan,
  coalesce(Delay_from_due_date, m_delay) AS Delay_from_due_date,
  CASE WHEN dp > f_dp THEN f_dp ELSE dp END AS Num_of_Delayed_Payment,
  CASE WHEN ccl < 0 THEN 0.0 ELSE ccl END AS Changed_Credit_Limit,
  CASE WHEN inq > f_inq THEN f_inq ELSE inq END AS Num_Credit_Inquiries,
  coalesce(Outstanding_Debt, 0.0) AS Outstanding_Debt,
  Credit_Utilization_Ratio, Total_EMI_per_month,
  coalesce(Amount_invested_monthly, 0.0) AS Amount_invested_monthly,
  coalesce(Monthly_Balance, 0.0) AS Monthly_Balance,
  coalesce(Credit_History_Age_Months, m_hist) AS Credit_History_Age_Months
FROM s4
),
derived AS (
WITH d AS (
  SELECT row_id, CASE WHEN CASE WHEN Occupation IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Occupation END IS NULL OR Occupation = '_______' THEN 'Unknown' ELSE Occupation END AS Occupation, CASE WHEN CASE WHEN Credit_Mix IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Credit_Mix END IS NULL OR Credit_Mix = '_' THEN 'Unknown' ELSE Credit_Mix END AS Credit_Mix,
    coalesce(NULLIF(regexp_extract(CASE WHEN Payment_Behaviour IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Payment_Behaviour END, '(High_spent|Low_spent)', 1), ''), 'Unknown') AS Spending_Level, coalesce(NULLIF(regexp_extract(CASE WHEN Payment_Behaviour IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Payment_Behaviour END, '(Small|Medium|Large)', 1), ''), 'Unknown') AS Payment_Size, coalesce(list_filter(list_transform(string_split(replace(CASE WHEN Type_of_Loan IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Type_of_Loan END, ' and ', ', '), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), []::VARCHAR[]) AS toks
  FROM credit_records
)
SELECT row_id, Occupation, Credit_Mix, Spending_Level, Payment_Size, CAST(len(toks) AS INTEGER) AS Loan_Count,
  CAST(list_contains(toks, 'Auto Loan') AS INTEGER) AS Loan_Auto_Loan,
  CAST(list_contains(toks, 'Credit-Builder Loan') AS INTEGER) AS Loan_Credit_Builder_Loan,
  CAST(list_contains(toks, 'Debt Consolidation Loan') AS INTEGER) AS Loan_Debt_Consolidation_Loan,
  CAST(list_contains(toks, 'Home Equity Loan') AS INTEGER) AS Loan_Home_Equity_Loan,
  CAST(list_contains(toks, 'Mortgage Loan') AS INTEGER) AS Loan_Mortgage_Loan,
  CAST(list_contains(toks, 'Not Specified') AS INTEGER) AS Loan_Not_Specified,
  CAST(list_contains(toks, 'Payday Loan') AS INTEGER) AS Loan_Payday_Loan,
  CAST(list_contains(toks, 'Personal Loan') AS INTEGER) AS Loan_Personal_Loan,
  CAST(list_contains(toks, 'Student Loan') AS INTEGER) AS Loan_Student_Loan
FROM d
),
text AS (
  SELECT row_id, CASE WHEN Month IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Month END AS Month, CASE WHEN Payment_of_Min_Amount IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Payment_of_Min_Amount END AS Payment_of_Min_Amount,
    CASE WHEN Credit_Score IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Credit_Score END AS Credit_Score
  FROM credit_records
),
r AS (SELECT *, row_number() OVER (PARTITION BY row_id) AS k FROM repaired),
d AS (SELECT *, row_number() OVER (PARTITION BY row_id) AS k FROM derived),
t AS (SELECT *, row_number() OVER (PARTITION BY row_id) AS k FROM text)
SELECT r.row_id, t.Month, d.Occupation, r.Age, r.Annual_Income, r.Monthly_Inhand_Salary, r.Num_Bank_Accounts, r.Num_Credit_Card, r.Interest_Rate, r.Num_of_Loan, r.Delay_from_due_date, r.Num_of_Delayed_Payment, r.Changed_Credit_Limit, r.Num_Credit_Inquiries, r.Outstanding_Debt, r.Credit_Utilization_Ratio, r.Total_EMI_per_month, r.Amount_invested_monthly, r.Monthly_Balance, r.Credit_History_Age_Months,
  d.Credit_Mix, t.Payment_of_Min_Amount, t.Credit_Score, d.Spending_Level, d.Payment_Size, d.Loan_Count,
  d.Loan_Auto_Loan, d.Loan_Credit_Builder_Loan, d.Loan_Debt_Consolidation_Loan, d.Loan_Home_Equity_Loan, d.Loan_Mortgage_Loan, d.Loan_Not_Specified, d.Loan_Payday_Loan, d.Loan_Personal_Loan, d.Loan_Student_Loan
FROM r JOIN d ON r.row_id = d.row_id AND r.k = d.k JOIN t ON r.row_id = t.row_id AND r.k = t.k
