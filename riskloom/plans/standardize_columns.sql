-- z-scores with population statistics.
WITH p AS (SELECT row_id, CASE WHEN regexp_full_match(Num_Bank_Accounts, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Num_Bank_Accounts AS DOUBLE) END AS Num_Bank_Accounts, CASE WHEN regexp_full_match(Credit_Utilization_Ratio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Credit_Utilization_Ratio AS DOUBLE) END AS Credit_Utilization_Ratio, CASE WHEN regexp_full_match(Total_EMI_per_month, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Total_EMI_per_month AS DOUBLE) END AS Total_EMI_per_month FROM credit_records),
s AS (SELECT avg(Num_Bank_Accounts) AS m_Num_Bank_Accounts, CASE WHEN stddev_pop(Num_Bank_Accounts) = 0 THEN 1.0 ELSE stddev_pop(Num_Bank_Accounts) END AS s_Num_Bank_Accounts, avg(Credit_Utilization_Ratio) AS m_Credit_Utilization_Ratio, CASE WHEN stddev_pop(Credit_Utilization_Ratio) = 0 THEN 1.0 ELSE stddev_pop(Credit_Utilization_Ratio) END AS s_Credit_Utilization_Ratio, avg(Total_EMI_per_month) AS m_Total_EMI_per_month, CASE WHEN stddev_pop(Total_EMI_per_month) = 0 THEN 1.0 ELSE stddev_pop(Total_EMI_per_month) END AS s_Total_EMI_per_month FROM p)
SELECT row_id, (Num_Bank_Accounts - m_Num_Bank_Accounts) / s_Num_Bank_Accounts AS Num_Bank_Accounts, (Credit_Utilization_Ratio - m_Credit_Utilization_Ratio) / s_Credit_Utilization_Ratio AS Credit_Utilization_Ratio, (Total_EMI_per_month - m_Total_EMI_per_month) / s_Total_EMI_per_month AS Total_EMI_per_month FROM p, s
