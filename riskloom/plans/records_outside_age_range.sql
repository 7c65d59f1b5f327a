-- Records whose parsed age lies outside 18 to 100.
SELECT row_id, Customer_ID, Age AS Age_text, CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Age AS DOUBLE) END AS Age
FROM credit_records WHERE CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Age AS DOUBLE) END < 18 OR CASE WHEN regexp_full_match(Age, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(Age AS DOUBLE) END > 100
