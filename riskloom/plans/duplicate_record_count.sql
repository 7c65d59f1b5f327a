-- Rows identical to an earlier row, with and without the record identifiers.
SELECT (SELECT count(*) FROM credit_records) AS rows,
  (SELECT count(*) FROM credit_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_records)) AS duplicate_rows,
  (SELECT count(*) FROM credit_records) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_id, ID) FROM credit_records)) AS duplicate_rows_without_ids
