-- Truly Poor records predicted Standard or Good, per run, family and split.
WITH preds AS (SELECT DISTINCT ON (prediction_id) * FROM model_predictions ORDER BY prediction_id),
truth AS (SELECT DISTINCT ON (row_id) row_id, CASE Credit_Score WHEN 'Poor' THEN 0 WHEN 'Standard' THEN 1 WHEN 'Good' THEN 2 END AS true_class FROM credit_records ORDER BY row_id),
lp AS (
  SELECT p.*, t.true_class, CASE WHEN p.fold IS NULL THEN 'test' ELSE 'cv' END AS split
  FROM preds p LEFT JOIN truth t ON p.row_id = t.row_id
)
SELECT run_id, model_family, split,
  count(*) FILTER (WHERE true_class = 0) AS poor_total,
  count(*) FILTER (WHERE true_class = 0 AND class_index = 1) AS as_standard,
  count(*) FILTER (WHERE true_class = 0 AND class_index = 2) AS as_good,
  CASE WHEN count(*) FILTER (WHERE true_class = 0) = 0 THEN NULL ELSE
    (count(*) FILTER (WHERE true_class = 0 AND class_index IN (1, 2)))::DOUBLE / count(*) FILTER (WHERE true_class = 0) END AS miss_rate
FROM lp GROUP BY run_id, model_family, split
