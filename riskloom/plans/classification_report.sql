-- Per-class precision, recall, F1 and support with accuracy and averages.
WITH preds AS (SELECT DISTINCT ON (prediction_id) * FROM model_predictions ORDER BY prediction_id),
truth AS (SELECT DISTINCT ON (row_id) row_id, CASE Credit_Score WHEN 'Poor' THEN 0 WHEN 'Standard' THEN 1 WHEN 'Good' THEN 2 END AS true_class FROM credit_records ORDER BY row_id),
lp AS (
  SELECT p.*, t.true_class, CASE WHEN p.fold IS NULL THEN 'test' ELSE 'cv' END AS split
  FROM preds p LEFT JOIN truth t ON p.row_id = t.row_id
),
m AS (SELECT *, concat_ws('|', run_id, model_family, split) AS gid FROM lp WHERE true_class IS NOT NULL),
g AS (SELECT DISTINCT gid, run_id, model_family, split FROM m),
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
pf AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pm),
tot AS (SELECT gid, sum(support) AS n, sum(tp) AS correct FROM pf GROUP BY gid)
SELECT run_id, model_family, split, CASE k WHEN 0 THEN 'Poor' WHEN 1 THEN 'Standard' ELSE 'Good' END AS row_label,
  precision, recall, f1, support FROM pf WHERE occurs
UNION ALL
SELECT g.run_id, g.model_family, g.split, 'accuracy', NULL, NULL, tot.correct::DOUBLE / tot.n, tot.n FROM g JOIN tot USING (gid)
UNION ALL
SELECT run_id, model_family, split, 'macro avg', avg(precision) FILTER (WHERE occurs), avg(recall) FILTER (WHERE occurs),
  avg(f1) FILTER (WHERE occurs), sum(support) FROM pf GROUP BY run_id, model_family, split
UNION ALL
SELECT run_id, model_family, split, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), sum(support) FROM pf GROUP BY run_id, model_family, split
