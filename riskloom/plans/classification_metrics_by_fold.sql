-- Five metrics per run, family and fold (NULL fold is the holdout).
WITH preds AS (SELECT DISTINCT ON (prediction_id) * FROM model_predictions ORDER BY prediction_id),
truth AS (SELECT DISTINCT ON (row_id) row_id, CASE Credit_Score WHEN 'Poor' THEN 0 WHEN 'Standard' THEN 1 WHEN 'Good' THEN 2 END AS true_class FROM credit_records ORDER BY row_id),
lp AS (
  SELECT p.*, t.true_class, CASE WHEN p.fold IS NULL THEN 'test' ELSE 'cv' END AS split
  FROM preds p LEFT JOIN truth t ON p.row_id = t.row_id
),
m AS (SELECT *, concat_ws('|', run_id, model_family, coalesce(CAST(fold AS VARCHAR), 'H')) AS gid FROM lp WHERE true_class IS NOT NULL),
g AS (SELECT DISTINCT gid, run_id, model_family, fold FROM m),
pc AS (
  SELECT g.*, c.k,
    (SELECT count(*) FROM m WHERE m.gid = g.gid AND m.true_class = c.k AND m.class_index = c.k) AS tp,
    (SELECT count(*) FROM m WHERE m.gid = g.gid AND m.true_class = c.k) AS support,
    (SELECT count(*) FROM m WHERE m.gid = g.gid AND m.class_index = c.k) AS predicted
  FROM g, (SELECT range AS k FROM range(3)) c
),
pm AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
    support + predicted > 0 AS occurs
  FROM pc
),
pf AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pm)
SELECT run_id, model_family, fold,
  sum(tp)::DOUBLE / sum(support) AS accuracy,
  avg(precision) FILTER (WHERE occurs) AS precision_macro,
  avg(recall) FILTER (WHERE occurs) AS recall_macro,
  avg(f1) FILTER (WHERE occurs) AS f1_macro,
  sum(tp)::DOUBLE / sum(support) AS f1_micro
FROM pf GROUP BY run_id, model_family, fold
