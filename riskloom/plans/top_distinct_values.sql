-- The ten largest distinct interest rates, NULL last.
SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST) AS INTEGER) AS rank, value
FROM (SELECT DISTINCT CASE WHEN regexp_full_match(Interest_Rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Interest_Rate AS DOUBLE) END AS value FROM credit_records)
ORDER BY value DESC NULLS LAST LIMIT 10
