-- Balanced class weights.
WITH c AS (SELECT CAST(CASE Credit_Score WHEN 'Poor' THEN 0 WHEN 'Standard' THEN 1 WHEN 'Good' THEN 2 END AS INTEGER) AS label, Credit_Score, count(*) AS rows FROM credit_records GROUP BY ALL)
SELECT label, Credit_Score, rows, (SELECT sum(rows) FROM c)::DOUBLE / ((SELECT count(*) FROM c) * rows) AS weight FROM c
