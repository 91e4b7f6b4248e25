"""DuckDB SQL stating what the score-evaluation queries return."""

# Current, complete score of each (model, MR version).
EVAL_ROWS = """eval AS (
  SELECT model, row_id, model_version, label, probability FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY model, row_id ORDER BY scored_at DESC, score_id DESC) AS pos
    FROM score_log) WHERE pos = 1 AND label IS NOT NULL AND probability IS NOT NULL)"""

COUNTS = """counts AS (
  SELECT model, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE label = 0 AND probability < 0.6) AS tn,
         COUNT(*) FILTER (WHERE label = 0 AND probability >= 0.6) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND probability < 0.6) AS fn,
         COUNT(*) FILTER (WHERE label = 1 AND probability >= 0.6) AS tp
  FROM eval GROUP BY model)"""

METRICS = """metrics AS (
  SELECT model, n,
    CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM counts)"""

# Exact AUC from per-score counts: ties count one half.
AUC = """per_score AS (
  SELECT model, probability, COUNT(*) FILTER (WHERE label = 1) AS pos,
         COUNT(*) FILTER (WHERE label = 0) AS neg FROM eval GROUP BY model, probability),
below AS (
  SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY model ORDER BY probability
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM per_score),
auc AS (
  SELECT model, SUM(pos) AS positives, SUM(neg) AS negatives,
         CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
              THEN CAST(SUM(pos * (2 * neg_below + neg)) AS DOUBLE)
                   / (2.0 * CAST(SUM(pos) AS DOUBLE) * CAST(SUM(neg) AS DOUBLE)) END AS auc
  FROM below GROUP BY model)"""

REGISTRY_ORDER = """ordinals AS (
  SELECT model, CAST(COALESCE(
    CASE model WHEN 'gbdt' THEN 1 WHEN 'logistic' THEN 2 WHEN 'svm' THEN 3 WHEN 'knn' THEN 4
               WHEN 'random_forest' THEN 5 WHEN 'mlp' THEN 6 END,
    6 + DENSE_RANK() OVER (PARTITION BY model IN ('gbdt','logistic','svm','knn','random_forest','mlp')
                           ORDER BY model)) AS INTEGER) AS ordinal
  FROM (SELECT DISTINCT model FROM eval))"""

COMPARISON = f"""{EVAL_ROWS}, {COUNTS}, {METRICS}, {AUC}, {REGISTRY_ORDER},
comparison AS (
  SELECT m.model, o.ordinal, m.accuracy, m.precision, m.recall, m.f1, a.auc
  FROM metrics m JOIN auc a USING (model) JOIN ordinals o USING (model))"""

SCORE_LOG_INGEST_SQL = """
SELECT model, row_id, model_version, label, probability, scored_at, scores FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model, row_id ORDER BY scored_at DESC, score_id DESC) AS pos,
         COUNT(DISTINCT score_id) OVER (PARTITION BY model, row_id) AS scores
  FROM score_log) WHERE pos = 1"""

THRESHOLD_DECISION_SQL = """
SELECT score_id, model, row_id, probability,
       CAST(CASE WHEN probability >= 0.6 THEN 1 WHEN probability IS NOT NULL THEN 0 END AS INTEGER) AS decision
FROM (SELECT DISTINCT ON (score_id) * FROM score_log)"""

FORCE_REJECT_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM score_log),
     mr AS (SELECT DISTINCT ON (row_id) row_id, involves_payment, ci_build_passed FROM merge_requests),
     d AS (SELECT s.score_id,
             CAST(CASE WHEN probability >= 0.6 THEN 1 WHEN probability IS NOT NULL THEN 0 END AS INTEGER) AS decision,
             COALESCE(involves_payment = 1 OR ci_build_passed = 0, false) AS force
           FROM s LEFT JOIN mr USING (row_id))
SELECT score_id, decision, CAST(CASE WHEN force THEN 0 ELSE decision END AS INTEGER) AS final,
       force AND COALESCE(decision = 1, false) AS forced
FROM d"""

CONFUSION_MATRIX_SQL = f"""WITH {EVAL_ROWS}, {COUNTS}
SELECT model, 0 AS actual, 0 AS predicted, tn AS rows, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS row_share FROM counts
UNION ALL SELECT model, 0, 1, fp, CASE WHEN tn + fp > 0 THEN fp / (tn + fp) END FROM counts
UNION ALL SELECT model, 1, 0, fn, CASE WHEN fn + tp > 0 THEN fn / (fn + tp) END FROM counts
UNION ALL SELECT model, 1, 1, tp, CASE WHEN fn + tp > 0 THEN tp / (fn + tp) END FROM counts"""

CLASSIFICATION_METRICS_SQL = f"""WITH {EVAL_ROWS}, {COUNTS}, {METRICS}
SELECT model, n, accuracy, precision, recall, f1 FROM metrics"""

PROBABILITY_HISTOGRAM_SQL = f"""WITH {EVAL_ROWS},
g AS (SELECT model, label, probability AS p, CAST(floor(probability * 20) AS BIGINT) AS b
      FROM eval WHERE probability >= 0 AND probability <= 1),
binned AS (SELECT model, label, LEAST(CASE WHEN p < b * 0.05::DOUBLE THEN b - 1
                                           WHEN p >= (b + 1) * 0.05::DOUBLE THEN b + 1 ELSE b END, 19) AS bin
           FROM g)
SELECT model, label, CAST(bin AS INTEGER) AS bin, COUNT(*) AS rows FROM binned GROUP BY ALL"""

CALIBRATION_TABLE_SQL = f"""WITH {EVAL_ROWS}
SELECT model, CAST(LEAST(floor(probability * 10), 9) AS INTEGER) AS bin, COUNT(*) AS rows,
       CAST(SUM(CAST(probability AS DECIMAL(30, 12))) AS DOUBLE) / COUNT(*) AS mean_probability,
       AVG(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM eval WHERE probability >= 0 AND probability <= 1 GROUP BY ALL"""

THRESHOLD_SWEEP_SQL = f"""WITH {EVAL_ROWS},
t AS (SELECT k * 0.05::DOUBLE AS threshold FROM range(1, 20) r(k)),
c AS (SELECT model, threshold,
        COUNT(*) FILTER (WHERE label = 1 AND probability >= threshold) AS tp,
        COUNT(*) FILTER (WHERE label = 0 AND probability >= threshold) AS fp,
        COUNT(*) FILTER (WHERE label = 1 AND probability < threshold) AS fn,
        COUNT(*) FILTER (WHERE label = 0 AND probability < threshold) AS tn
      FROM eval, t GROUP BY model, threshold)
SELECT model, threshold, tp, fp, fn, tn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c"""

ROC_AUC_SQL = f"""WITH {EVAL_ROWS}, {AUC}
SELECT model, CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives, auc FROM auc"""

ROC_CURVE_SQL = f"""WITH {EVAL_ROWS},
per AS (SELECT model, probability, COUNT(*) FILTER (WHERE label = 1) AS pos,
               COUNT(*) FILTER (WHERE label = 0) AS neg FROM eval GROUP BY model, probability),
cum AS (SELECT *, SUM(pos) OVER w AS tp, SUM(neg) OVER w AS fp,
               LEAD(pos) OVER (PARTITION BY model ORDER BY probability DESC) AS next_pos,
               LEAD(neg) OVER (PARTITION BY model ORDER BY probability DESC) AS next_neg,
               ROW_NUMBER() OVER (PARTITION BY model ORDER BY probability DESC) AS idx
        FROM per WINDOW w AS (PARTITION BY model ORDER BY probability DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
kept AS (SELECT * FROM cum WHERE idx = 1 OR next_pos IS NULL OR pos <> next_pos OR neg <> next_neg),
totals AS (SELECT model, SUM(pos) AS P, SUM(neg) AS N FROM per GROUP BY model),
points AS (
  SELECT model, CAST(ROW_NUMBER() OVER (PARTITION BY model ORDER BY probability DESC) AS INTEGER) AS point,
         probability AS threshold, fp, tp FROM kept
  UNION ALL SELECT model, 0, NULL, 0, 0 FROM totals)
SELECT p.model, p.point, p.threshold, CASE WHEN N > 0 THEN fp / N END AS fpr,
       CASE WHEN P > 0 THEN tp / P END AS tpr
FROM points p JOIN totals USING (model)"""

MODEL_COMPARISON_SQL = f"""WITH {COMPARISON}
SELECT model, ordinal, accuracy, precision, recall, f1, auc FROM comparison"""

METRIC_REPORT_SQL = f"""WITH {COMPARISON},
long AS (SELECT model, 'accuracy' AS metric, accuracy AS value FROM comparison
         UNION ALL SELECT model, 'precision', precision FROM comparison
         UNION ALL SELECT model, 'recall', recall FROM comparison
         UNION ALL SELECT model, 'f1', f1 FROM comparison
         UNION ALL SELECT model, 'auc', auc FROM comparison)
SELECT model, metric, value, value >= 0.8 AS meets_bar FROM long"""

BEST_MODEL_SELECTION_SQL = f"""WITH {COMPARISON},
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY auc DESC, ordinal) AS pos FROM comparison WHERE auc IS NOT NULL)
SELECT MAX(model) FILTER (WHERE pos = 1) AS model, MAX(auc) FILTER (WHERE pos = 1) AS auc,
       MAX(model) FILTER (WHERE pos = 2) AS runner_up,
       MAX(auc) FILTER (WHERE pos = 1) - MAX(auc) FILTER (WHERE pos = 2) AS gap
FROM ranked"""

MODEL_VERSION_COMPARISON_SQL = f"""WITH {EVAL_ROWS},
c AS (SELECT model, model_version, COUNT(*) AS n,
        COUNT(*) FILTER (WHERE label = 1 AND probability >= 0.6) AS tp,
        COUNT(*) FILTER (WHERE label = 0 AND probability >= 0.6) AS fp,
        COUNT(*) FILTER (WHERE label = 1 AND probability < 0.6) AS fn
      FROM eval GROUP BY ALL),
per AS (SELECT model, model_version, probability, COUNT(*) FILTER (WHERE label = 1) AS pos,
               COUNT(*) FILTER (WHERE label = 0) AS neg FROM eval GROUP BY ALL),
below AS (SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY model, model_version ORDER BY probability
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM per),
a AS (SELECT model, model_version,
        CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
             THEN CAST(SUM(pos * (2 * neg_below + neg)) AS DOUBLE)
                  / (2.0 * CAST(SUM(pos) AS DOUBLE) * CAST(SUM(neg) AS DOUBLE)) END AS auc
      FROM below GROUP BY ALL)
SELECT model, model_version, n,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1, auc
FROM c JOIN a USING (model, model_version)"""

METRICS_BY_REPO_SQL = f"""WITH {EVAL_ROWS},
mr AS (SELECT DISTINCT ON (row_id) row_id, repo FROM merge_requests),
c AS (SELECT model, repo, COUNT(*) AS n,
        COUNT(*) FILTER (WHERE label = 1 AND probability >= 0.6) AS tp,
        COUNT(*) FILTER (WHERE label = 0 AND probability >= 0.6) AS fp,
        COUNT(*) FILTER (WHERE label = 1 AND probability < 0.6) AS fn,
        COUNT(*) FILTER (WHERE label = 0 AND probability < 0.6) AS tn
      FROM eval JOIN mr USING (row_id) GROUP BY ALL)
SELECT model, repo, n, (tp + tn) / n AS accuracy,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c"""

SCORE_DRIFT_DAILY_SQL = """
SELECT model, CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS scores,
       AVG(probability) AS mean_probability,
       AVG(CASE WHEN probability >= 0.6 THEN 1.0 ELSE 0.0 END) AS merge_share
FROM (SELECT DISTINCT ON (score_id) * FROM score_log) WHERE probability IS NOT NULL GROUP BY ALL"""
