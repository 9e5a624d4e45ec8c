"""DuckDB restatements of the per-message queries (see ``modsift.plans.messages``)."""

from modsift.plans.sql_parts import MESSAGES, WS, level, normalize, phone, screened_cte

NORMALIZE_MESSAGE_TEXT_SQL = f"""
SELECT message_id, {normalize('content')} AS normalized FROM ({MESSAGES})
"""

MESSAGE_ELIGIBILITY_SQL = f"""
WITH {screened_cte()}
SELECT message_id, eligible, ineligible_reason FROM scored
"""

MESSAGE_FEATURES_SQL = f"""
WITH m AS ({MESSAGES})
SELECT m.message_id,
  (epoch_us(m.created_at) - epoch_us(m.author_created_at)) / 1e6 AS account_age_seconds,
  (epoch_us(m.created_at) - epoch_us(mem.joined_at)) / 1e6 AS member_join_age_seconds,
  CAST(length(coalesce(m.content, '')) AS INTEGER) AS message_length,
  CAST(len(list_filter(regexp_split_to_array(coalesce(m.content, ''), '{WS}+'), lambda x: x <> '')) AS INTEGER)
    AS word_count,
  contains(lower(coalesce(m.content, '')), 'http://') OR contains(lower(coalesce(m.content, '')), 'https://')
    AS has_link,
  coalesce(m.mentions_everyone, false) OR coalesce(len(m.mention_ids), 0) > 0 AS has_mention,
  CAST(CASE WHEN mem.user_id IS NOT NULL THEN greatest(len(mem.role_ids) - 1, 0) END AS INTEGER) AS num_roles,
  CASE WHEN mem.user_id IS NOT NULL THEN mem.role_ids ELSE []::BIGINT[] END AS author_role_ids
FROM m LEFT JOIN guild_members mem ON mem.guild_id = m.guild_id AND mem.user_id = m.author_id
"""

PHRASE_HITS_SQL = f"""
WITH n AS (SELECT message_id, {normalize('content')} AS nz FROM ({MESSAGES}))
SELECT n.message_id, l.category, list_sort(list(DISTINCT l.phrase)) AS matched_phrases
FROM n JOIN phrase_lexicon l ON contains(n.nz, l.phrase)
WHERE n.nz <> ''
GROUP BY n.message_id, l.category
"""

PHONE_CONTACT_SQL = f"""
WITH n AS (SELECT message_id, content, {normalize('content')} AS nz FROM ({MESSAGES}))
SELECT message_id, {phone('content', 'nz')} AS phone_contact FROM n
"""

MESSAGE_SIGNALS_SQL = f"""
WITH {screened_cte()}
SELECT message_id, signals AS reasons FROM scored
"""

CHEAP_SCREEN_SQL = f"""
WITH {screened_cte()}
SELECT message_id, len(signals) > 0 AS triggered, signals AS reasons FROM scored WHERE eligible
"""

RULE_SCORE_SQL = f"""
WITH {screened_cte()}
SELECT message_id, rule_score_value AS score, {level('rule_score_value')} AS level, rule_reasons AS reasons
FROM scored WHERE eligible AND len(signals) > 0
"""

INGEST_CHAT_MESSAGES_SQL = f"""
SELECT message_id, guild_id, channel_id, author_id, author_is_bot, content, mentions_everyone, created_at,
  received_at, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date
FROM ({MESSAGES})
WHERE message_id IS NOT NULL AND channel_id IS NOT NULL AND author_id IS NOT NULL AND created_at IS NOT NULL
"""
