-- Credit score coded Poor 0, Standard 1, Good 2.
SELECT row_id, CAST(CASE Credit_Score WHEN 'Poor' THEN 0 WHEN 'Standard' THEN 1 WHEN 'Good' THEN 2 END AS INTEGER) AS label FROM credit_records
