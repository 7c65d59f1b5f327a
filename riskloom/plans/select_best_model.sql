-- Best family per run by cross-validated macro-F1.
WITH s AS (
WITH mbf AS (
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
),
long AS (
  SELECT run_id, model_family, fold, 'Accuracy' AS Metric, accuracy AS v FROM mbf
  UNION ALL SELECT run_id, model_family, fold, 'Precision (Macro)', precision_macro FROM mbf
  UNION ALL SELECT run_id, model_family, fold, 'Recall (Macro)', recall_macro FROM mbf
  UNION ALL SELECT run_id, model_family, fold, 'F1 Macro', f1_macro FROM mbf
  UNION ALL SELECT run_id, model_family, fold, 'F1 Micro', f1_micro FROM mbf
)
SELECT run_id, model_family, Metric, avg(v) FILTER (WHERE fold IS NOT NULL) AS cv_mean,
  stddev_pop(v) FILTER (WHERE fold IS NOT NULL) AS cv_std, max(v) FILTER (WHERE fold IS NULL) AS test
FROM long GROUP BY run_id, model_family, Metric
),
runs AS (SELECT DISTINCT run_id FROM model_predictions),
fam AS (SELECT * FROM (VALUES ('rfc', 0), ('xgb', 1), ('lgbm', 2)) f(model_family, priority)),
sc AS (
  SELECT r.run_id, f.model_family, f.priority, coalesce(s.cv_mean, -1.0) AS score
  FROM runs r CROSS JOIN fam f LEFT JOIN s ON s.run_id = r.run_id AND s.model_family = f.model_family AND s.Metric = 'F1 Macro'
),
best AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY score DESC, priority) AS rk FROM sc),
cand AS (SELECT run_id, model_family, min(candidate_id) AS cid FROM model_predictions GROUP BY ALL)
SELECT b.run_id, b.model_family AS best_family, b.score AS best_score, c.cid AS best_candidate_id,
  CAST(g.n_estimators AS INTEGER) AS n_estimators, CAST(g.max_depth AS INTEGER) AS max_depth
FROM best b LEFT JOIN cand c ON c.run_id = b.run_id AND c.model_family = b.model_family
LEFT JOIN tuning_grid g ON g.candidate_id = c.cid
WHERE b.rk = 1
