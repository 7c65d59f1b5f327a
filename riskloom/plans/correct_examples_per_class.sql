-- Correct holdout predictions per run, family and class, with the first three.
WITH preds AS (SELECT DISTINCT ON (prediction_id) * FROM model_predictions ORDER BY prediction_id),
truth AS (SELECT DISTINCT ON (row_id) row_id, CASE Credit_Score WHEN 'Poor' THEN 0 WHEN 'Standard' THEN 1 WHEN 'Good' THEN 2 END AS true_class FROM credit_records ORDER BY row_id),
lp AS (
  SELECT p.*, t.true_class, CASE WHEN p.fold IS NULL THEN 'test' ELSE 'cv' END AS split
  FROM preds p LEFT JOIN truth t ON p.row_id = t.row_id
),
t AS (SELECT * FROM lp WHERE split = 'test' AND true_class IS NOT NULL)
SELECT run_id, model_family, CAST(true_class AS INTEGER) AS true_class,
  count(*) FILTER (WHERE class_index = true_class) AS correct_count,
  coalesce(list_sort(list(row_id ORDER BY row_id) FILTER (WHERE class_index = true_class))[1:3], []::BIGINT[]) AS example_row_ids
FROM t GROUP BY run_id, model_family, true_class
