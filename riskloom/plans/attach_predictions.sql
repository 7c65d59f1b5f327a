-- Each stored prediction beside the record's true class.
WITH preds AS (SELECT DISTINCT ON (prediction_id) * FROM model_predictions ORDER BY prediction_id),
truth AS (SELECT DISTINCT ON (row_id) row_id, CASE Credit_Score WHEN 'Poor' THEN 0 WHEN 'Standard' THEN 1 WHEN 'Good' THEN 2 END AS true_class FROM credit_records ORDER BY row_id),
lp AS (
  SELECT p.*, t.true_class, CASE WHEN p.fold IS NULL THEN 'test' ELSE 'cv' END AS split
  FROM preds p LEFT JOIN truth t ON p.row_id = t.row_id
)
SELECT prediction_id, run_id, model_family, fold, row_id, CAST(true_class AS INTEGER) AS True_Class,
  class_index AS Predicted_Class, true_class = class_index AS Is_Correct
FROM lp
