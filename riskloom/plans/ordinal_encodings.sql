-- Training codes of month, credit mix, minimum payment, spending level and payment size.
SELECT row_id, CASE Month WHEN 'January' THEN 0.0 WHEN 'February' THEN 1.0 WHEN 'March' THEN 2.0 WHEN 'April' THEN 3.0 WHEN 'May' THEN 4.0 WHEN 'June' THEN 5.0 WHEN 'July' THEN 6.0 WHEN 'August' THEN 7.0 WHEN 'September' THEN 8.0 WHEN 'October' THEN 9.0 WHEN 'November' THEN 10.0 WHEN 'December' THEN 11.0 ELSE 1.0 END AS Month, CASE Credit_Mix WHEN 'Bad' THEN 0.0 WHEN 'Standard' THEN 2.0 WHEN 'Good' THEN 3.0 ELSE 1.0 END AS Credit_Mix, CASE regexp_replace(Payment_of_Min_Amount, '^\s+|\s+$', '', 'g') WHEN 'Yes' THEN 1.0 WHEN 'No' THEN 0.0 ELSE 0.5 END AS Payment_of_Min_Amount,
  CASE coalesce(NULLIF(regexp_extract(Payment_Behaviour, '(High_spent|Low_spent)', 1), ''), 'Unknown') WHEN 'Low_spent' THEN 0.0 WHEN 'High_spent' THEN 2.0 ELSE 1.0 END AS Spending_Level,
  CASE coalesce(NULLIF(regexp_extract(Payment_Behaviour, '(Small|Medium|Large)', 1), ''), 'Unknown') WHEN 'Small' THEN 0.0 WHEN 'Medium' THEN 2.0 WHEN 'Large' THEN 3.0 ELSE 1.0 END AS Payment_Size
FROM credit_records
