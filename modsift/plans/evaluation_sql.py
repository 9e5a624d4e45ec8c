"""DuckDB restatements of the classifier evaluation queries (see ``modsift.plans.evaluation``)."""

from modsift.plans.feedback_sql import EVENTS_CTE

SCORED_CTE = f"""{EVENTS_CTE},
export AS (
  SELECT id, message_id, label FROM records
  WHERE label_source = 'moderator_confirmed' AND review_status = 'confirmed' AND label IS NOT NULL
),
truth AS (SELECT message_id, arg_max(label, id) AS y_true FROM export GROUP BY message_id),
latest AS (
  SELECT model_version, message_id, probability AS p FROM classifier_scores WHERE probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY model_version, message_id ORDER BY scored_at DESC, probability DESC) = 1
),
scored AS (
  SELECT l.model_version, l.message_id, CAST(t.y_true AS INTEGER) AS y_true, l.p
  FROM latest l JOIN truth t USING (message_id)
)"""

SWEEP_CTE = f"""{SCORED_CTE},
th AS (SELECT * FROM (VALUES (0.50), (0.60), (0.70), (0.80), (0.90), (0.95)) v(t)),
counts AS (
  SELECT s.model_version, CAST(th.t AS DOUBLE) AS threshold,
    count(*) FILTER (WHERE p < th.t AND y_true = 0) AS tn, count(*) FILTER (WHERE p >= th.t AND y_true = 0) AS fp,
    count(*) FILTER (WHERE p < th.t AND y_true = 1) AS fn, count(*) FILTER (WHERE p >= th.t AND y_true = 1) AS tp,
    count(*) FILTER (WHERE p >= th.t) AS auto_delete_candidates,
    count(*) FILTER (WHERE 0.75 < th.t AND p >= 0.75 AND p < th.t) AS review_candidates
  FROM scored s CROSS JOIN th GROUP BY s.model_version, th.t
),
rates AS (
  SELECT *,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM counts
),
sweep AS (
  SELECT model_version, threshold,
    CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
    precision, recall,
    CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
    CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS false_positive_rate,
    CASE WHEN fn + tp = 0 THEN 0.0 ELSE fn / (fn + tp) END AS false_negative_rate,
    tn, fp, fn, tp, auto_delete_candidates, review_candidates
  FROM rates
),
best AS (
  SELECT * FROM (
    SELECT *, bool_or(threshold >= 0.90) OVER (PARTITION BY model_version) AS has_high FROM sweep)
  WHERE threshold >= 0.90 OR NOT has_high
  QUALIFY row_number() OVER (PARTITION BY model_version
    ORDER BY false_positive_rate, precision DESC, recall DESC, f1 DESC, threshold) = 1
)"""

EVALUATION_SET_SQL = f"WITH {SCORED_CTE} SELECT * FROM scored"

CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_CTE}
SELECT model_version, count(*) FILTER (WHERE p < 0.5 AND y_true = 0) AS tn,
  count(*) FILTER (WHERE p >= 0.5 AND y_true = 0) AS fp, count(*) FILTER (WHERE p < 0.5 AND y_true = 1) AS fn,
  count(*) FILTER (WHERE p >= 0.5 AND y_true = 1) AS tp
FROM scored GROUP BY model_version
"""

THRESHOLD_SWEEP_SQL = f"WITH {SWEEP_CTE} SELECT * FROM sweep"

AVERAGE_PRECISION_SQL = f"""
WITH {SCORED_CTE},
steps AS (
  SELECT s.model_version, s.p,
    (SELECT count(*) FROM scored x WHERE x.model_version = s.model_version AND x.p >= s.p AND x.y_true = 1) AS tp,
    (SELECT count(*) FROM scored x WHERE x.model_version = s.model_version AND x.p >= s.p) AS predicted,
    count(*) FILTER (WHERE s.y_true = 1) AS pos_here
  FROM scored s GROUP BY s.model_version, s.p
),
totals AS (SELECT model_version, count(*) FILTER (WHERE y_true = 1) AS P, count(*) FILTER (WHERE y_true = 0) AS N
           FROM scored GROUP BY model_version)
SELECT t.model_version,
  CASE WHEN t.P > 0 AND t.N > 0 THEN sum(st.pos_here / t.P * st.tp / st.predicted) END AS average_precision
FROM totals t JOIN steps st USING (model_version) GROUP BY t.model_version, t.P, t.N
"""

ROC_AUC_SQL = f"""
WITH {SCORED_CTE},
pairs AS (
  SELECT a.model_version,
    sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS wins, count(*) AS n
  FROM scored a JOIN scored b ON a.model_version = b.model_version AND a.y_true = 1 AND b.y_true = 0
  GROUP BY a.model_version
),
versions AS (SELECT DISTINCT model_version FROM scored)
SELECT v.model_version, CASE WHEN p.n > 0 THEN p.wins / p.n END AS roc_auc
FROM versions v LEFT JOIN pairs p USING (model_version)
"""

RECOMMEND_THRESHOLD_SQL = f"""
WITH {SWEEP_CTE}
SELECT model_version, threshold AS auto_delete, 0.75::DOUBLE AS mod_review, 0.55::DOUBLE AS log_only FROM best
"""

SELECT_MODEL_VERSION_SQL = f"""
WITH {SWEEP_CTE}
SELECT model_version, threshold, false_positive_rate, precision, recall, f1 FROM best
ORDER BY false_positive_rate, precision DESC, recall DESC, f1 DESC, model_version LIMIT 1
"""
