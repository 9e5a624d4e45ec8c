"""DuckDB restatements of the detection queries (see ``modsift.plans.detection``)."""

from modsift.plans.sql_parts import GUILD_CONFIG_CTE, MESSAGES, SETTINGS_CTE, blank, level, screened_cte, strip
from modsift.plans.templates_sql import TEMPLATE_MATCH_SQL


def _decision(s: str, p: str, r: str) -> str:
    def row(a, why, band):
        return f"{{'action': '{a}', 'reason': '{why}', 'band': '{band}'}}"

    return f"""CASE
      WHEN {s} >= crit AND c_adc THEN {row('delete', 'critical_rule_score_auto_delete', 'critical')}
      WHEN {s} >= crit THEN {row('review', 'critical_rule_score_review', 'critical')}
      WHEN {s} >= hi AND c_adh THEN {row('delete', 'high_rule_score_auto_delete', 'high')}
      WHEN {s} >= hi THEN {row('review', 'high_rule_score_review', 'high')}
      WHEN {p} >= 0.90 THEN {row('delete', 'classifier_auto_delete_threshold', 'high')}
      WHEN {p} >= c_mod THEN {row('review', 'classifier_mod_review_threshold', 'medium')}
      WHEN {p} >= 0.55 THEN {row('log', 'classifier_log_only_threshold', 'low')}
      WHEN {s} >= 3 THEN {row('review', 'medium_rule_score_review', 'medium')}
      WHEN {r} > 0 THEN {row('review', 'user_report_review_priority', 'low')}
      ELSE {row('allow', 'low_rule_score', 'low')} END"""


REPORTS_CTE = f"""
msgs AS ({MESSAGES}),
report_checks AS (
  SELECT r.*, mm.message_id AS found_id, mm.guild_id AS msg_guild, mm.channel_id AS msg_channel,
    mm.content AS msg_text,
    CASE WHEN r.guild_id IS NULL THEN 'no_guild'
         WHEN mm.message_id IS NULL THEN 'message_missing'
         WHEN mm.guild_id IS NULL OR mm.guild_id <> r.guild_id THEN 'other_guild'
         WHEN {blank('mm.content')} THEN 'no_text' END AS reject_reason
  FROM report_stream r LEFT JOIN msgs mm ON mm.message_id = r.message_id
),
report_counts AS (
  SELECT message_id, count(*) AS report_count FROM report_checks WHERE reject_reason IS NULL GROUP BY message_id
)"""

PROBABILITY_CTE = """
latest_probability AS (
  SELECT message_id, probability FROM classifier_scores WHERE probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY scored_at DESC, probability DESC) = 1
)"""

# Detection trace columns; `tier` = 'none' | 'classifier'; `reports` adds report counts.
COLUMNS = """message_id, guild_id, eligible, triggered, screen_reasons, score, level, score_reasons,
  embedding_called, embedding_similarity, embedding_category, embedding_skip_reason,
  classifier_called, classifier_probability, classifier_skip_reason, action, reason, band"""


def detect_sql(classifier: bool = False, reports: bool = False) -> str:
    extra = [SETTINGS_CTE, GUILD_CONFIG_CTE, screened_cte()]
    if reports:
        extra.append(REPORTS_CTE)
    if classifier:
        extra.append(PROBABILITY_CTE)
    rc = "coalesce(rc.report_count, 0)" if reports else "0"
    rc_join = "LEFT JOIN report_counts rc ON rc.message_id = c.message_id" if reports else ""
    p_col = "lp.probability" if classifier else "CAST(NULL AS DOUBLE)"
    p_join = "LEFT JOIN latest_probability lp ON lp.message_id = c.message_id" if classifier else ""
    if classifier:
        cls = """
    state = 'scored' AND score < hi AND lvl = 'medium' AS classifier_called,
    CASE WHEN state = 'scored' AND score < hi AND lvl = 'medium' THEN prob END AS classifier_probability,
    CASE WHEN state <> 'scored' THEN skip WHEN score >= hi THEN lvl || '_rule_score' END AS classifier_skip_reason"""
    else:
        cls = """
    false AS classifier_called, CAST(NULL AS DOUBLE) AS classifier_probability,
    CASE WHEN state <> 'scored' THEN skip WHEN score >= hi THEN lvl || '_rule_score'
         ELSE 'classifier_unavailable' END AS classifier_skip_reason"""
    return f"""
WITH {', '.join(extra)},
cfgd AS (
  SELECT s.*,
    CASE WHEN gc.guild_id IS NULL THEN d.trusted_role_ids ELSE gc.trusted_role_ids END AS c_roles,
    CASE WHEN gc.guild_id IS NULL THEN d.auto_delete_critical ELSE gc.auto_delete_critical END AS c_adc,
    CASE WHEN gc.guild_id IS NULL THEN d.auto_delete_high ELSE gc.auto_delete_high END AS c_adh,
    CASE WHEN gc.guild_id IS NULL THEN d.mod_review_threshold ELSE gc.mod_review_threshold END AS c_mod,
    coalesce(CASE WHEN gc.guild_id IS NULL THEN d.critical_rule_score_threshold
                  ELSE gc.critical_rule_score_threshold END, 16) AS crit,
    coalesce(CASE WHEN gc.guild_id IS NULL THEN d.high_rule_score_threshold
                  ELSE gc.high_rule_score_threshold END, 8) AS hi
  FROM scored s CROSS JOIN default_config d LEFT JOIN guild_config gc ON gc.guild_id = s.guild_id
),
st AS (
  SELECT c.*, {rc} AS report_count, {p_col} AS prob,
    CASE WHEN NOT eligible THEN 'ineligible'
         WHEN len(list_intersect(author_role_ids, c_roles)) > 0 THEN 'trusted'
         WHEN len(signals) = 0 THEN 'untriggered' ELSE 'scored' END AS state
  FROM cfgd c {rc_join} {p_join}
),
st2 AS (
  SELECT *,
    CASE WHEN state = 'scored' THEN rule_score_value END AS score,
    CASE WHEN state = 'scored' THEN {level('rule_score_value')} END AS lvl,
    CASE state WHEN 'ineligible' THEN 'ineligible_message' WHEN 'trusted' THEN 'whitelisted_role'
               WHEN 'untriggered' THEN 'screening_not_triggered' END AS skip
  FROM st
),
st3 AS (
  SELECT *,
    state = 'scored' AS triggered,
    CASE state WHEN 'trusted' THEN ['whitelisted_role'] WHEN 'scored' THEN signals ELSE []::VARCHAR[] END
      AS screen_reasons,
    CASE WHEN state = 'scored' THEN rule_reasons END AS score_reasons,
    lvl AS level,
    false AS embedding_called, CAST(NULL AS DOUBLE) AS embedding_similarity,
    CAST(NULL AS VARCHAR) AS embedding_category,
    CASE WHEN state <> 'scored' THEN skip WHEN score >= hi THEN lvl || '_rule_score'
         ELSE 'embedding_similarity_disabled' END AS embedding_skip_reason,{cls}
  FROM st2
),
detections AS (
  SELECT *, {_decision('coalesce(score, 0)', 'classifier_probability', 'report_count')} AS dec FROM st3
)"""


def _select(extra: str = "") -> str:
    return f"SELECT {COLUMNS.replace('action, reason, band', 'dec.action AS action, dec.reason AS reason, dec.band AS band')}{extra} FROM detections"


DETECT_MESSAGES_SQL = detect_sql() + _select()
DETECT_WITH_REPORTS_SQL = detect_sql(reports=True) + _select(", report_count")
DETECT_WITH_CLASSIFIER_SQL = detect_sql(classifier=True) + _select()

DECIDE_ACTION_SQL = detect_sql(classifier=True, reports=True) + f"""
, decided AS (
  SELECT message_id,
    {_decision('CASE WHEN eligible AND len(signals) > 0 THEN rule_score_value ELSE 0 END', 'prob', 'report_count')}
      AS d
  FROM detections
)
SELECT message_id, d.action AS action, d.reason AS reason, d.band AS band FROM decided
"""

TRUSTED_ROLE_BYPASS_SQL = detect_sql() + """
SELECT message_id, len(list_intersect(author_role_ids, c_roles)) > 0 AS bypassed,
  list_sort(list_intersect(author_role_ids, c_roles)) AS matched_roles
FROM detections WHERE eligible
"""

ACTED_CTE = """,
latest_attempt AS (
  SELECT message_id, outcome FROM delete_attempts
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY attempted_at DESC,
    CASE outcome WHEN 'failed' THEN 3 WHEN 'forbidden' THEN 2 WHEN 'not_found' THEN 1 WHEN 'deleted' THEN 0
                 ELSE -1 END DESC) = 1
),
cfg_flags AS (
  SELECT dd.message_id,
    CASE WHEN gc.guild_id IS NULL THEN d.delete_enabled ELSE gc.delete_enabled END AS c_delete,
    CASE WHEN gc.guild_id IS NULL THEN d.notify_log_actions ELSE gc.notify_log_actions END AS c_notify,
    CASE WHEN gc.guild_id IS NULL THEN d.mod_review_channel_id ELSE gc.mod_review_channel_id END AS c_channel
  FROM detections dd CROSS JOIN default_config d LEFT JOIN guild_config gc ON gc.guild_id = dd.guild_id
),
acted AS (
  SELECT dd.*, f.c_delete, f.c_notify, f.c_channel,
    CASE WHEN dd.dec.action <> 'delete' THEN dd.dec.action
         WHEN NOT f.c_delete THEN 'delete_skipped'
         WHEN la.outcome IS NULL OR la.outcome IN ('deleted', 'not_found') THEN 'deleted'
         ELSE 'delete_failed' END AS action_taken
  FROM detections dd JOIN cfg_flags f USING (message_id) LEFT JOIN latest_attempt la USING (message_id)
  WHERE dd.dec.action <> 'allow'
)"""

ACTION_TAKEN_SQL = detect_sql() + ACTED_CTE + """
SELECT message_id, dec.action AS action, action_taken FROM acted
"""

PENDING_CANDIDATES_SQL = detect_sql() + ACTED_CTE + f"""
SELECT message_id, guild_id, channel_id, 'pending_candidate' AS kind, content AS text, dec.reason AS reason,
  action_taken
FROM acted
WHERE dec.band IN ('critical', 'high', 'medium') AND guild_id IS NOT NULL AND NOT {blank('content')}
"""


def _humanize(x: str) -> str:
    t = f"replace(replace({x}, '_', ' '), ':', ': ')"
    # Title case: a letter after a non-letter upper-cased, other letters lower-cased.
    t = (f"array_to_string(list_transform(regexp_extract_all({t}, '[A-Za-z]+|[^A-Za-z]+'), "
         f"lambda w: CASE WHEN regexp_matches(w, '^[A-Za-z]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')")
    for a, b in [("Dm", "DM"), ("Id", "ID"), ("Ml", "ML"), ("Url", "URL")]:
        t = f"replace({t}, '{a}', '{b}')"
    return t


ALERT_FEED_SQL = detect_sql() + ACTED_CTE + f""",
alerts AS (
  SELECT *, {strip("coalesce(content, '')")} AS trimmed FROM acted
  WHERE c_channel IS NOT NULL AND (dec.action IN ('delete', 'review') OR (dec.action = 'log' AND c_notify))
)
SELECT message_id, c_channel AS alert_channel_id, action_taken,
  '**Scam Bot** ' || CASE action_taken
      WHEN 'reported' THEN 'has received a user report'
      WHEN 'deleted' THEN 'has blocked a message'
      WHEN 'delete_failed' THEN 'attempted to block a message'
      WHEN 'delete_skipped' THEN 'flagged a message (delete skipped)'
      ELSE CASE dec.action WHEN 'review' THEN 'has flagged a message for review'
                           WHEN 'log' THEN 'has logged a message' ELSE 'has flagged a message' END
    END || ' in <#' || channel_id || '>' AS header,
  CASE WHEN score_reasons IS NULL OR len(score_reasons) = 0 THEN 'none'
       ELSE array_to_string(list_transform(score_reasons[1:4], lambda x: {_humanize('x')})
                            || CASE WHEN len(score_reasons) > 4 THEN ['+' || (len(score_reasons) - 4) || ' more']
                                    ELSE []::VARCHAR[] END, ', ') END AS key_signals,
  CASE WHEN trimmed = '' THEN '[empty message]'
       WHEN length(trimmed) > 1800 THEN substring(trimmed, 1, 1797) || '...' ELSE trimmed END AS preview
FROM alerts
"""


def _opt_float(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN 'none' ELSE printf('%.3f', {x}) END"


DETECTION_SUMMARY_SQL = detect_sql() + f""",
prev AS (
  SELECT *, {strip("replace(coalesce(content, ''), '`', '''')")} AS p0 FROM detections WHERE dec.action <> 'allow'
)
SELECT message_id, concat_ws(chr(10),
  '**Scam detection event**',
  'Action: ' || dec.action,
  'Reason: ' || dec.reason,
  'Author: ' || author_id,
  'Channel: ' || coalesce(CAST(channel_id AS VARCHAR), 'none'),
  'Final score: ' || coalesce(score, 0),
  'Rule level: ' || coalesce(level, 'none'),
  'Screening reasons: ' || CASE WHEN len(screen_reasons) = 0 THEN 'none' ELSE array_to_string(screen_reasons, ', ') END,
  'Embedding called: ' || CASE WHEN embedding_called THEN 'True' ELSE 'False' END,
  'Embedding similarity: ' || {_opt_float('embedding_similarity')},
  'Embedding match category: ' || coalesce(embedding_category, 'none'),
  'Embedding skip reason: ' || coalesce(embedding_skip_reason, 'none'),
  'Classifier called: ' || CASE WHEN classifier_called THEN 'True' ELSE 'False' END,
  'Classifier skip reason: ' || coalesce(classifier_skip_reason, 'none'),
  'Classifier probability: ' || {_opt_float('classifier_probability')},
  'Message: `' || CASE WHEN length(p0) > 300 THEN substring(p0, 1, 297) || '...' ELSE p0 END || '`'
) AS summary
FROM prev
"""

SIGNAL_FREQUENCY_SQL = f"""
WITH {screened_cte()},
trig AS (SELECT message_id, guild_id, rule_reasons FROM scored WHERE eligible AND len(signals) > 0),
per_guild AS (SELECT guild_id, count(*) AS n FROM trig GROUP BY guild_id),
reason_hits AS (
  SELECT guild_id, reason, count(DISTINCT message_id) AS messages
  FROM trig, unnest(rule_reasons) u(reason) GROUP BY guild_id, reason
)
SELECT h.guild_id, h.reason, h.messages, h.messages / p.n AS share
FROM reason_hits h JOIN per_guild p USING (guild_id)
"""

GUILD_ACTION_SUMMARY_SQL = detect_sql() + """
SELECT guild_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, dec.action AS action, dec.band AS band,
  count(*) AS messages, avg(score) AS mean_score
FROM detections WHERE guild_id IS NOT NULL
GROUP BY ALL
"""

REPORT_INTAKE_SQL = "WITH " + REPORTS_CTE + """
SELECT report_id, message_id, reject_reason IS NULL AS accepted, reject_reason,
  CASE WHEN reject_reason IS NULL THEN 'user_report' END AS kind,
  CASE WHEN reject_reason IS NULL THEN msg_guild END AS guild_id,
  CASE WHEN reject_reason IS NULL THEN reporter_id END AS actor_id,
  CASE WHEN reject_reason IS NULL THEN msg_text END AS text,
  CASE WHEN reject_reason IS NULL THEN 'user_report' END AS reason
FROM report_checks
"""



def _templates_detect_sql(all_tiers: bool = False) -> str:
    """Detection with the template tier: the literal template match joined in for gated messages.

    With ``all_tiers`` the classifier tier then runs on the boosted score and level, and accepted
    reports feed the decision.
    """
    base = detect_sql(classifier=all_tiers, reports=all_tiers)
    return base + f""",
tm AS ({TEMPLATE_MATCH_SQL}),
tiered AS (
  SELECT dd.* EXCLUDE (dec, embedding_called, embedding_similarity, embedding_category, embedding_skip_reason,
                       classifier_skip_reason, score, level, score_reasons),
    dd.state = 'scored' AND dd.score < dd.hi AS gated,
    dd.score AS score0, dd.level AS level0, dd.score_reasons AS reasons0, dd.embedding_skip_reason AS eskip0,
    tm.max_similarity AS sim, tm.matched_category AS cat
  FROM detections dd LEFT JOIN tm USING (message_id)
),
boosted AS (
  SELECT *,
    CASE WHEN gated THEN score0 + CASE WHEN round(sim, 6) >= 0.24 THEN 5 WHEN round(sim, 6) >= 0.18 THEN 3 ELSE 0 END
         ELSE score0 END AS score,
    CASE WHEN gated THEN (reasons0 || CASE WHEN round(sim, 6) >= 0.24
           THEN ['similar_to_known_scam_template', 'highly_similar_to_known_scam_template']
           WHEN round(sim, 6) >= 0.18 THEN ['similar_to_known_scam_template'] ELSE []::VARCHAR[] END)
         ELSE reasons0 END AS score_reasons
  FROM tiered
),
leveled AS (
  SELECT *, CASE WHEN state = 'scored' THEN {level('score')} END AS level,
    gated AS embedding_called,
    CASE WHEN gated THEN coalesce(sim, 0.0) END AS embedding_similarity,
    CASE WHEN gated THEN cat END AS embedding_category,
    CASE WHEN gated THEN NULL ELSE eskip0 END AS embedding_skip_reason
  FROM boosted
),
{classifier_ctes(all_tiers)}
SELECT {COLUMNS.replace('action, reason, band', 'dec.action AS action, dec.reason AS reason, dec.band AS band')}
  {', report_count' if all_tiers else ''}
FROM final
"""


def classifier_ctes(all_tiers: bool) -> str:
    if not all_tiers:
        return f"""final AS (
  SELECT *,
    CASE WHEN state <> 'scored' THEN skip WHEN score >= hi THEN level || '_rule_score'
         ELSE 'classifier_unavailable' END AS classifier_skip_reason,
    {_decision('coalesce(score, 0)', 'classifier_probability', 'report_count')} AS dec
  FROM leveled
)"""
    return f"""gated_cls AS (
  SELECT * EXCLUDE (classifier_called, classifier_probability),
    state = 'scored' AND score < hi AND level = 'medium' AS classifier_called,
    CASE WHEN state = 'scored' AND score < hi AND level = 'medium' THEN prob END AS classifier_probability,
    CASE WHEN state <> 'scored' THEN skip WHEN score >= hi THEN level || '_rule_score' END
      AS classifier_skip_reason
  FROM leveled
),
final AS (
  SELECT *, {_decision('coalesce(score, 0)', 'classifier_probability', 'report_count')} AS dec FROM gated_cls
)"""


DETECT_WITH_TEMPLATES_SQL = _templates_detect_sql()
DETECT_ALL_TIERS_SQL = _templates_detect_sql(all_tiers=True)
