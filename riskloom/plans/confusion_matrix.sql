-- True against predicted class per run, family and split, zero cells included.
WITH preds AS (SELECT DISTINCT ON (prediction_id) * FROM model_predictions ORDER BY prediction_id),
truth AS (SELECT DISTINCT ON (row_id) row_id, CASE Credit_Score WHEN 'Poor' THEN 0 WHEN 'Standard' THEN 1 WHEN 'Good' THEN 2 END AS true_class FROM credit_records ORDER BY row_id),
lp AS (
  SELECT p.*, t.true_class, CASE WHEN p.fold IS NULL THEN 'test' ELSE 'cv' END AS split
  FROM preds p LEFT JOIN truth t ON p.row_id = t.row_id
),
m AS (SELECT * FROM lp WHERE true_class IS NOT NULL),
g AS (SELECT DISTINCT run_id, model_family, split FROM m),
cells AS (SELECT t, p FROM range(3) a(t), range(3) b(p))
SELECT g.run_id, g.model_family, g.split, CAST(cells.t AS INTEGER) AS true_class, CAST(cells.p AS INTEGER) AS predicted_class,
  (SELECT count(*) FROM m WHERE m.run_id = g.run_id AND m.model_family = g.model_family AND m.split = g.split
     AND m.true_class = cells.t AND m.class_index = cells.p) AS count
FROM g, cells
