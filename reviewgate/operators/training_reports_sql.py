"""DuckDB SQL stating what the training-log and parameter reports return."""

CURRENT_ROUNDS = """cur AS (
  SELECT run_id, round, model, train_auc, valid_auc, logged FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, round
                                 ORDER BY logged_at DESC, valid_auc DESC NULLS LAST) AS pos,
           COUNT(*) OVER (PARTITION BY run_id, round) AS logged
    FROM training_log) WHERE pos = 1)"""

EARLY_STOPPING_SQL = f"""WITH {CURRENT_ROUNDS},
s AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY round) AS p,
             MAX(valid_auc) OVER (PARTITION BY run_id ORDER BY round
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM cur WHERE valid_auc IS NOT NULL),
b AS (SELECT *, MAX(CASE WHEN prev_max IS NULL OR valid_auc > prev_max THEN p END)
                  OVER (PARTITION BY run_id ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_p
      FROM s),
stop AS (SELECT run_id, COALESCE(MIN(CASE WHEN p - best_p >= 50 THEN p END), MAX(p)) AS stop_p
         FROM b GROUP BY run_id),
at_stop AS (SELECT b.run_id, b.round AS stop_round, b.best_p FROM b JOIN stop ON b.run_id = stop.run_id
            AND b.p = stop.stop_p),
runs AS (SELECT run_id, MAX(model) AS model FROM cur GROUP BY run_id)
SELECT runs.run_id, runs.model, at_stop.stop_round, best.round AS best_round,
       best.valid_auc AS best_valid_auc, best.train_auc AS train_auc_at_best
FROM runs LEFT JOIN at_stop USING (run_id)
LEFT JOIN b best ON best.run_id = at_stop.run_id AND best.p = at_stop.best_p"""

TRAINING_CURVE_SUMMARY_SQL = f"""WITH {CURRENT_ROUNDS},
fin AS (SELECT run_id, valid_auc, train_auc FROM (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY round DESC) AS pos
          FROM cur WHERE valid_auc IS NOT NULL) WHERE pos = 1)
SELECT c.run_id, MAX(model) AS model, COUNT(*) AS rounds, COUNT(*) FILTER (WHERE logged > 1) AS restarts,
       MAX(round) AS last_round, ANY_VALUE(fin.valid_auc) AS final_valid_auc, MAX(c.valid_auc) AS peak_valid_auc,
       ANY_VALUE(fin.train_auc - fin.valid_auc) AS final_gap
FROM cur c LEFT JOIN fin USING (run_id) GROUP BY c.run_id"""

DESCRIBE_FEATURES_SQL = """
SELECT f.feature, c.ordinal, c.feature_group, COALESCE(c.description, f.feature) AS description
FROM (SELECT DISTINCT feature FROM model_params) f LEFT JOIN feature_catalogue c USING (feature)"""

_TOP = """ranked AS (
  SELECT p.*, COALESCE(c.description, p.feature) AS description,
         ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY {value} DESC, c.ordinal ASC NULLS LAST, p.feature) AS rank
  FROM per p LEFT JOIN feature_catalogue c USING (feature))"""

GAIN_IMPORTANCE_SQL = f"""WITH per AS (SELECT run_id, feature, value AS importance FROM model_params WHERE kind = 'gain'),
{_TOP.format(value='importance')}
SELECT run_id, CAST(rank AS INTEGER) AS rank, feature, importance, description FROM ranked WHERE rank <= 15"""

IMPURITY_IMPORTANCE_SQL = f"""WITH per AS (SELECT run_id, feature, value AS importance FROM model_params
                                     WHERE kind = 'impurity'),
{_TOP.format(value='importance')}
SELECT run_id, CAST(rank AS INTEGER) AS rank, feature, importance, description FROM ranked WHERE rank <= 15"""

COEFFICIENT_IMPORTANCE_SQL = f"""WITH per AS (SELECT run_id, feature, value AS coefficient, abs(value) AS abs_coefficient
                                        FROM model_params WHERE kind = 'coefficient'),
{_TOP.format(value='abs_coefficient')}
SELECT run_id, CAST(rank AS INTEGER) AS rank, feature, coefficient, abs_coefficient, description
FROM ranked WHERE rank <= 15"""

WEIGHT_IMPORTANCE_SQL = f"""WITH per AS (SELECT run_id, feature, AVG(abs(value)) AS importance FROM model_params
                                   WHERE kind = 'layer1_weight' GROUP BY run_id, feature),
{_TOP.format(value='importance')}
SELECT run_id, CAST(rank AS INTEGER) AS rank, feature, importance, description FROM ranked WHERE rank <= 15"""


COMPARE_RUNS_SQL = """
WITH runs AS (SELECT job_id, row_number() OVER (ORDER BY min(reported_at) DESC, job_id DESC) AS k FROM run_status GROUP BY job_id),
jobs AS (SELECT max(job_id) FILTER (WHERE k = 2) AS old_job, max(job_id) FILTER (WHERE k = 1) AS new_job FROM runs),
latest AS (SELECT DISTINCT ON (job_id, model) * FROM run_status ORDER BY job_id, model, reported_at DESC, status_id DESC),
measured AS (SELECT job_id, model, CASE WHEN status = 'ok' THEN auc END AS auc,
                    CASE WHEN status = 'ok' THEN CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END END AS f1
             FROM latest),
sides AS (SELECT m.model, j.old_job, j.new_job, max(m.auc) FILTER (WHERE m.job_id = j.old_job) AS old_auc,
                 max(m.auc) FILTER (WHERE m.job_id = j.new_job) AS new_auc, max(m.f1) FILTER (WHERE m.job_id = j.old_job) AS old_f1,
                 max(m.f1) FILTER (WHERE m.job_id = j.new_job) AS new_f1
          FROM measured m JOIN jobs j ON m.job_id IN (j.old_job, j.new_job) GROUP BY ALL)
SELECT model, old_job, new_job, old_auc, new_auc, new_auc - old_auc AS auc_change, old_f1, new_f1, new_f1 - old_f1 AS f1_change,
       coalesce(new_auc >= coalesce(old_auc, new_auc) AND new_f1 >= coalesce(old_f1, new_f1), false) AS may_replace
FROM sides"""
