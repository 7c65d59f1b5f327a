-- Cleaned occupation one-hot encoded without the first category.
SELECT row_id,
  CAST(occ = 'Architect' AS INTEGER) AS Occ_Architect,
  CAST(occ = 'Developer' AS INTEGER) AS Occ_Developer,
  CAST(occ = 'Doctor' AS INTEGER) AS Occ_Doctor,
  CAST(occ = 'Engineer' AS INTEGER) AS Occ_Engineer,
  CAST(occ = 'Entrepreneur' AS INTEGER) AS Occ_Entrepreneur,
  CAST(occ = 'Journalist' AS INTEGER) AS Occ_Journalist,
  CAST(occ = 'Lawyer' AS INTEGER) AS Occ_Lawyer,
  CAST(occ = 'Manager' AS INTEGER) AS Occ_Manager,
  CAST(occ = 'Mechanic' AS INTEGER) AS Occ_Mechanic,
  CAST(occ = 'Media_Manager' AS INTEGER) AS Occ_Media_Manager,
  CAST(occ = 'Musician' AS INTEGER) AS Occ_Musician,
  CAST(occ = 'Scientist' AS INTEGER) AS Occ_Scientist,
  CAST(occ = 'Teacher' AS INTEGER) AS Occ_Teacher,
  CAST(occ = 'Unknown' AS INTEGER) AS Occ_Unknown,
  CAST(occ = 'Writer' AS INTEGER) AS Occ_Writer
FROM (SELECT row_id, CASE WHEN CASE WHEN Occupation IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN') THEN NULL ELSE Occupation END IS NULL OR Occupation = '_______' THEN 'Unknown' ELSE Occupation END AS occ FROM credit_records)
