"""DuckDB restatements of the feedback queries (see ``modsift.plans.feedback``).

The record fold is written as a direct reading of the rules: for each
record, correlated subqueries look up the last confirm/ignore after it and
the reports whose newest earlier record it is.
"""

from modsift.plans.sql_parts import blank

EVENTS_CTE = f"""
ev AS (SELECT DISTINCT * FROM feedback_events),
checked AS (
  SELECT ev.*,
    CASE WHEN kind IS NULL OR kind NOT IN ('pending_candidate', 'user_report', 'confirm', 'ignore', 'confirmed_label')
           THEN 'unknown_kind'
         WHEN kind IN ('confirm', 'confirmed_label') AND (label IS NULL OR label NOT IN (0, 1)) THEN 'bad_label'
         WHEN kind IN ('pending_candidate', 'confirmed_label', 'user_report') AND {blank('text')} THEN 'blank_text'
    END AS reject_reason
  FROM ev
),
acc AS (SELECT * FROM checked WHERE reject_reason IS NULL),
creators AS (
  SELECT a.* FROM acc a
  WHERE a.kind IN ('pending_candidate', 'confirmed_label')
     OR (a.kind = 'user_report' AND NOT EXISTS (
           SELECT 1 FROM acc b WHERE b.message_id = a.message_id AND b.seq < a.seq
             AND b.kind IN ('pending_candidate', 'confirmed_label', 'user_report')))
),
later_reports AS (
  SELECT q.seq, q.event_ts,
    (SELECT max(c.seq) FROM creators c WHERE c.message_id = q.message_id AND c.seq < q.seq) AS target
  FROM acc q WHERE q.kind = 'user_report' AND q.seq NOT IN (SELECT seq FROM creators)
),
attached AS (
  SELECT target AS id, count(*) AS n, max(seq) AS last_seq, arg_max(event_ts, seq) AS last_ts
  FROM later_reports WHERE target IS NOT NULL GROUP BY target
),
rec AS (
  SELECT c.*,
    (SELECT {{'seq': e.seq, 'kind': e.kind, 'actor': e.actor_id, 'ts': e.event_ts}} FROM acc e
      WHERE e.message_id = c.message_id AND e.seq > c.seq AND e.kind IN ('confirm', 'ignore')
      ORDER BY e.seq DESC LIMIT 1) AS ci,
    (SELECT e.label FROM acc e WHERE e.message_id = c.message_id AND e.seq > c.seq AND e.kind = 'confirm'
      ORDER BY e.seq DESC LIMIT 1) AS confirmed_label,
    EXISTS (SELECT 1 FROM acc e WHERE e.message_id = c.message_id AND e.seq > c.seq AND e.kind = 'confirm')
      AS any_confirm,
    (SELECT e.reason FROM acc e WHERE e.message_id = c.message_id AND e.seq > c.seq
      AND e.kind IN ('confirm', 'ignore') AND e.reason IS NOT NULL ORDER BY e.seq DESC LIMIT 1) AS new_reason,
    att.n AS n_reports, att.last_seq AS rep_seq, att.last_ts AS rep_ts
  FROM creators c LEFT JOIN attached att ON att.id = c.seq
),
records AS (
  SELECT seq AS id, message_id, guild_id, channel_id,
    CAST(CASE WHEN ci IS NOT NULL THEN ci.actor WHEN kind = 'pending_candidate' THEN NULL ELSE actor_id END AS BIGINT)
      AS moderator_id,
    text,
    CAST(CASE WHEN any_confirm THEN confirmed_label WHEN kind = 'confirmed_label' THEN label END AS INTEGER) AS label,
    coalesce(new_reason, reason) AS reason,
    CASE WHEN any_confirm THEN 'moderator_confirmed'
         ELSE CASE kind WHEN 'pending_candidate' THEN 'bot_flag' WHEN 'confirmed_label' THEN 'moderator_confirmed'
                        ELSE 'user_report' END END AS label_source,
    CASE WHEN ci IS NOT NULL THEN CASE ci.kind WHEN 'confirm' THEN 'confirmed' ELSE 'ignored' END
         WHEN kind = 'confirmed_label' THEN 'confirmed' ELSE 'pending' END AS review_status,
    CASE WHEN rep_seq IS NOT NULL AND (ci IS NULL OR rep_seq > ci.seq) THEN true
         WHEN ci IS NOT NULL THEN false ELSE kind <> 'confirmed_label' END AS needs_review,
    CASE kind WHEN 'pending_candidate' THEN action_taken WHEN 'user_report' THEN 'reported' END AS action_taken,
    CAST((CASE WHEN kind = 'user_report' THEN 1 ELSE 0 END) + coalesce(n_reports, 0) AS INTEGER) AS report_count,
    CAST((CASE WHEN kind = 'confirmed_label' THEN 0 ELSE 1 END) + coalesce(n_reports, 0) AS INTEGER)
      AS review_priority,
    event_ts AS created_at,
    CASE WHEN rep_seq IS NOT NULL AND (ci IS NULL OR rep_seq > ci.seq) THEN rep_ts
         WHEN ci IS NOT NULL THEN ci.ts ELSE event_ts END AS updated_at
  FROM rec
)"""

FEEDBACK_REJECTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT seq, kind, message_id, reject_reason FROM checked WHERE reject_reason IS NOT NULL
"""

FEEDBACK_RECORDS_SQL = f"""
WITH {EVENTS_CTE}
SELECT * FROM records
"""

FEEDBACK_TRAINING_EXPORT_SQL = f"""
WITH {EVENTS_CTE}
SELECT id, text, label FROM records
WHERE label_source = 'moderator_confirmed' AND review_status = 'confirmed' AND label IS NOT NULL
"""

REVIEW_QUEUE_SQL = f"""
WITH {EVENTS_CTE}
SELECT row_number() OVER (ORDER BY review_priority DESC, report_count DESC, created_at ASC, id ASC) AS rank,
  id, message_id, guild_id, review_status, review_priority, report_count, created_at
FROM records WHERE needs_review
"""

LEGACY_FEEDBACK_UPGRADE_SQL = """
WITH parsed AS (
  SELECT *,
    CASE WHEN created_at LIKE '%T%' THEN CAST(strptime(created_at, '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMPTZ)
         ELSE CAST(strptime(created_at || '+0000', '%Y-%m-%d %H:%M:%S.%f%z') AS TIMESTAMPTZ) END AS ts
  FROM legacy_feedback
)
SELECT id, message_id, guild_id, channel_id, moderator_id, text, label, reason, source AS label_source,
  'confirmed' AS review_status, false AS needs_review, CAST(NULL AS VARCHAR) AS action_taken,
  0 AS report_count, 0 AS review_priority, ts AS created_at, ts AS updated_at
FROM parsed
"""
