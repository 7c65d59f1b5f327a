-- The five first records in delivery order, as delivered.
SELECT * FROM credit_records ORDER BY row_id LIMIT 5
