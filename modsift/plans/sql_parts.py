"""Shared fragments of the DuckDB restatements (RE2 regular expressions, no look-arounds).

Python-style Unicode classes are spelled out: whitespace as ``str.isspace``
sees it, word characters as letters, numbers and underscore.
"""

from __future__ import annotations

WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NOT_WORD = r"[^\pL\pN_]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def blank(expr: str) -> str:
    return f"({expr} IS NULL OR {strip(expr)} = '')"


def normalize(expr: str) -> str:
    apostrophes = "'" + "''" * 5 + "'"
    t = f"translate(translate(coalesce({expr}, ''), '‘’‛′`', {apostrophes}), '“”„″', '\"\"\"\"')"
    t = f"lower({t})"
    t = f"regexp_replace({t}, '(@everyone|@here)({NOT_WORD}|$)', ' \\1 \\2', 'g')"
    t = f"regexp_replace({t}, '[-‐-―]+', ' ', 'g')"
    mac = f"'(^|{NOT_WORD})mac{WS}+book({NOT_WORD}|$)', '\\1macbook\\2', 'g'"
    t = f"regexp_replace(regexp_replace({t}, {mac}), {mac})"
    t = f"replace({t}, '''', '')"
    t = f"regexp_replace({t}, '[^a-z0-9@%]+', ' ', 'g')"
    return f"trim({t})"


def phone(raw: str, norm: str) -> str:
    r = f"coalesce({raw}, '')"
    run = r"\+?\p{Nd}[\p{Nd}" + WS[1:-1] + r"().-]{7,}\p{Nd}"
    return f"(contains(lower({r}), '[phone]') OR contains({norm}, 'whatsapp') OR regexp_matches({r}, '{run}'))"


MESSAGES = "SELECT DISTINCT ON (message_id) * FROM chat_messages ORDER BY message_id"

# Default configuration from the raw settings (one row).
SETTINGS_CTE = f"""
settings_raw AS (
  SELECT k.setting_key, s.setting_value AS v
  FROM (VALUES ('MOD_REVIEW_CHANNEL_ID'), ('BOT_DELETE_ENABLED'), ('BOT_NOTIFY_LOG_ACTIONS'),
               ('WHITELISTED_ROLE_IDS'), ('COMMAND_SYNC_GUILD_ID'), ('EMBEDDING_SIMILARITY_ENABLED'),
               ('SCAM_TEMPLATE_PATH'), ('AUTO_DELETE_CRITICAL'), ('AUTO_DELETE_HIGH'),
               ('CRITICAL_RULE_SCORE_THRESHOLD'), ('HIGH_RULE_SCORE_THRESHOLD'), ('MOD_REVIEW_THRESHOLD'),
               ('FEEDBACK_DB_PATH')) k(setting_key)
  LEFT JOIN bot_settings s USING (setting_key)
),
settings_typed AS (
  SELECT setting_key,
    CASE WHEN setting_key IN ('BOT_DELETE_ENABLED','BOT_NOTIFY_LOG_ACTIONS','EMBEDDING_SIMILARITY_ENABLED',
                              'AUTO_DELETE_CRITICAL','AUTO_DELETE_HIGH') THEN
      CASE WHEN v IS NULL OR {strip('v')} = '' THEN
             setting_key IN ('BOT_DELETE_ENABLED','BOT_NOTIFY_LOG_ACTIONS','AUTO_DELETE_CRITICAL')
           ELSE lower({strip('v')}) IN ('1','true','yes','y','on') END
    END AS bool_value,
    CASE WHEN setting_key IN ('MOD_REVIEW_CHANNEL_ID','COMMAND_SYNC_GUILD_ID','CRITICAL_RULE_SCORE_THRESHOLD',
                              'HIGH_RULE_SCORE_THRESHOLD')
          AND regexp_full_match({strip('v')}, '[+-]?[0-9]+') THEN CAST({strip('v')} AS BIGINT) END AS int_value,
    CASE WHEN setting_key = 'MOD_REVIEW_THRESHOLD' THEN
      CASE WHEN v IS NULL THEN 0.75 ELSE TRY_CAST({strip('v')} AS DOUBLE) END END AS double_value,
    CASE WHEN setting_key = 'WHITELISTED_ROLE_IDS' THEN
      list_sort(list_distinct(list_transform(
        list_filter(list_transform(string_split(coalesce(v, ''), ','), lambda x: {strip('x')}),
                    lambda x: x <> '' AND regexp_full_match(x, '[+-]?[0-9]+')),
        lambda x: CAST(x AS BIGINT)))) END AS ids_value,
    CASE WHEN setting_key IN ('SCAM_TEMPLATE_PATH','FEEDBACK_DB_PATH') THEN v END AS text_value,
    CASE
      WHEN setting_key IN ('MOD_REVIEW_CHANNEL_ID','COMMAND_SYNC_GUILD_ID','CRITICAL_RULE_SCORE_THRESHOLD',
                           'HIGH_RULE_SCORE_THRESHOLD')
        THEN v IS NULL OR {strip('v')} = '' OR regexp_full_match({strip('v')}, '[+-]?[0-9]+')
      WHEN setting_key = 'WHITELISTED_ROLE_IDS'
        THEN len(list_filter(list_transform(string_split(coalesce(v, ''), ','), lambda x: {strip('x')}),
                             lambda x: x <> '' AND NOT regexp_full_match(x, '[+-]?[0-9]+'))) = 0
      WHEN setting_key = 'MOD_REVIEW_THRESHOLD' THEN v IS NULL OR TRY_CAST({strip('v')} AS DOUBLE) IS NOT NULL
      ELSE true END AS valid
  FROM settings_raw
),
default_config AS (
  SELECT
    max(int_value) FILTER (WHERE setting_key = 'MOD_REVIEW_CHANNEL_ID') AS mod_review_channel_id,
    bool_or(bool_value) FILTER (WHERE setting_key = 'BOT_DELETE_ENABLED') AS delete_enabled,
    bool_or(bool_value) FILTER (WHERE setting_key = 'BOT_NOTIFY_LOG_ACTIONS') AS notify_log_actions,
    coalesce(first(ids_value) FILTER (WHERE setting_key = 'WHITELISTED_ROLE_IDS'), []::BIGINT[]) AS trusted_role_ids,
    bool_or(bool_value) FILTER (WHERE setting_key = 'AUTO_DELETE_CRITICAL') AS auto_delete_critical,
    bool_or(bool_value) FILTER (WHERE setting_key = 'AUTO_DELETE_HIGH') AS auto_delete_high,
    CAST(max(int_value) FILTER (WHERE setting_key = 'CRITICAL_RULE_SCORE_THRESHOLD') AS INTEGER)
      AS critical_rule_score_threshold,
    CAST(max(int_value) FILTER (WHERE setting_key = 'HIGH_RULE_SCORE_THRESHOLD') AS INTEGER)
      AS high_rule_score_threshold,
    coalesce(max(double_value) FILTER (WHERE setting_key = 'MOD_REVIEW_THRESHOLD'), 0.75) AS mod_review_threshold
  FROM settings_typed
)"""

# Current configuration per guild from the command log (needs SETTINGS_CTE).
GUILD_CONFIG_CTE = """
cmds AS (SELECT DISTINCT * FROM guild_commands WHERE command <> 'status'),
cfg_fields AS (
  SELECT guild_id, max(seq) AS last_seq,
    bool_or(command = 'setup') AS has_setup,
    arg_max({'ch': option_channel_id}, seq) FILTER (WHERE command = 'setup') AS setup_row,
    arg_max(option_mode, seq) FILTER (WHERE command = 'mode' AND option_mode IN ('protect', 'monitor')) AS mode
  FROM cmds GROUP BY guild_id
),
role_ops AS (
  SELECT guild_id, option_role_id AS role_id, arg_max(command, seq) AS op
  FROM cmds WHERE command IN ('trust', 'untrust') AND option_role_id IS NOT NULL
  GROUP BY guild_id, option_role_id
),
role_sets AS (
  SELECT guild_id,
    list(role_id) FILTER (WHERE op = 'trust') AS trusted,
    list(role_id) FILTER (WHERE op = 'untrust') AS untrusted
  FROM role_ops GROUP BY guild_id
),
guild_config AS (
  SELECT f.guild_id,
    CASE WHEN f.has_setup THEN f.setup_row.ch ELSE d.mod_review_channel_id END AS mod_review_channel_id,
    CASE WHEN f.mode IS NULL THEN d.delete_enabled ELSE f.mode = 'protect' END AS delete_enabled,
    d.notify_log_actions,
    list_sort(list_distinct(list_concat(
      list_filter(d.trusted_role_ids, lambda r: NOT list_contains(coalesce(rs.untrusted, []::BIGINT[]), r)),
      coalesce(rs.trusted, []::BIGINT[])))) AS trusted_role_ids,
    d.auto_delete_critical, d.auto_delete_high, d.critical_rule_score_threshold, d.high_rule_score_threshold,
    d.mod_review_threshold, f.last_seq
  FROM cfg_fields f CROSS JOIN default_config d LEFT JOIN role_sets rs USING (guild_id)
)"""


def screened_cte(service_author_id: int | None = None) -> str:
    """Messages with features, eligibility, signal flags, screen reasons, rule score (needs nothing else)."""
    own = f"n.author_id = {service_author_id}" if service_author_id is not None else "false"
    sig = [
        ("has_link", "link"), ("mass_mention", "mass"), ("has_mention", "mention AND NOT mass"),
        ("high_value_item", "item"), ("giveaway_language", "give"), ("free_offer", "free"),
        ("dm_request", "dm"), ("urgency_phrase", "urgent"),
        ("friend_request_or_external_contact", "contains(nz, 'friend request') OR contains(nz, 'whatsapp') OR phone"),
        ("whatsapp_or_phone_contact", "phone"), ("emotional_need_framing", "emotional"),
        ("recently_upgraded_framing", "upgraded"), ("condition_framing", "cond"),
        ("high_value_giveaway_dm_pattern", "item AND give AND dm"),
        ("mass_mention_giveaway_pattern", "mass AND give"), ("free_high_value_item_pattern", "item AND free"),
    ]
    sig_list = ", ".join(f"CASE WHEN {c} THEN '{n}' END" for n, c in sig)
    return f"""
m AS ({MESSAGES}),
n AS (
  SELECT m.*, {normalize('m.content')} AS nz,
    mem.user_id IS NOT NULL AS has_member, mem.joined_at, mem.role_ids
  FROM m LEFT JOIN guild_members mem ON mem.guild_id = m.guild_id AND mem.user_id = m.author_id
),
hits AS (
  SELECT n.message_id, l.category, l.phrase, l.phrase_id
  FROM n JOIN phrase_lexicon l ON contains(n.nz, l.phrase) WHERE n.nz <> ''
),
cats AS (
  SELECT message_id,
    bool_or(category = 'high_value_item') AS item, bool_or(category = 'giveaway_language') AS give,
    bool_or(category = 'free_offer') AS free, bool_or(category = 'dm_request') AS dm,
    bool_or(category = 'urgency_phrase') AS urgent, bool_or(category = 'emotional_need_framing') AS emotional,
    bool_or(category = 'recently_upgraded_framing') AS upgraded, bool_or(category = 'condition_framing') AS cond,
  FROM hits GROUP BY message_id
),
kw_first AS (
  SELECT message_id, phrase, min(phrase_id) AS pid FROM hits WHERE category = 'keyword' GROUP BY message_id, phrase
),
kw AS (SELECT message_id, list('keyword:' || phrase ORDER BY pid) AS kws FROM kw_first GROUP BY message_id),
f AS (
  SELECT n.*,
    coalesce(c.item, false) AS item, coalesce(c.give, false) AS give, coalesce(c.free, false) AS free,
    coalesce(c.dm, false) AS dm, coalesce(c.urgent, false) AS urgent, coalesce(c.emotional, false) AS emotional,
    coalesce(c.upgraded, false) AS upgraded, coalesce(c.cond, false) AS cond,
    coalesce(kw.kws, []::VARCHAR[]) AS kws,
    contains(lower(coalesce(n.content, '')), 'http://') OR contains(lower(coalesce(n.content, '')), 'https://') AS link,
    coalesce(n.mentions_everyone, false) OR coalesce(len(n.mention_ids), 0) > 0 AS mention,
    contains(n.nz, '@everyone') OR contains(n.nz, '@here') AS mass,
    {phone('n.content', 'n.nz')} AS phone,
    CASE WHEN {own} THEN 'own_message' WHEN coalesce(n.author_is_bot, false) THEN 'bot_author'
         WHEN n.guild_id IS NULL THEN 'no_guild' WHEN n.nz = '' THEN 'empty_text' END AS ineligible_reason,
    (epoch_us(n.created_at) - epoch_us(n.joined_at)) / 1e6 AS join_age,
    CASE WHEN n.has_member THEN greatest(len(n.role_ids) - 1, 0) END AS num_roles,
    CASE WHEN n.has_member THEN n.role_ids ELSE []::BIGINT[] END AS author_role_ids
  FROM n LEFT JOIN cats c USING (message_id) LEFT JOIN kw USING (message_id)
),
g AS (
  SELECT f.*, ineligible_reason IS NULL AS eligible,
    kws || list_filter([{sig_list}], lambda x: x IS NOT NULL) AS sig,
    (kws <> [] OR give OR free OR dm OR (item AND give AND dm) OR (mass AND give) OR (item AND free)) AS sus,
    item AND (give OR free) AS offered
  FROM f
),
s AS (
  SELECT g.*,
    CASE WHEN eligible THEN sig ELSE []::VARCHAR[] END AS signals,
    sus AND coalesce(join_age < 3600, false) AS new_member,
    sus AND coalesce(num_roles = 0, false) AS no_roles
  FROM g
),
scored AS (
  SELECT s.*,
    CAST(2 * len(kws) + link::INT + 3 * mass::INT + (mention AND NOT mass)::INT + item::INT + give::INT
      + free::INT + dm::INT + urgent::INT
      + (contains(nz, 'friend request') OR contains(nz, 'whatsapp') OR phone)::INT + 2 * phone::INT
      + 4 * (item AND give AND dm)::INT + 3 * (mass AND give)::INT + 3 * (item AND free)::INT
      + 5 * (item AND give)::INT
      + 2 * (offered AND urgent)::INT + 3 * (offered AND phone)::INT + 2 * (offered AND emotional)::INT
      + 2 * (offered AND upgraded)::INT + (offered AND cond)::INT
      + 2 * new_member::INT + no_roles::INT AS INTEGER) AS rule_score_value,
    sig || list_filter([CASE WHEN new_member THEN 'new_member' END, CASE WHEN no_roles THEN 'no_roles' END],
                       lambda x: x IS NOT NULL) AS rule_reasons
  FROM s
)"""


def level(score: str) -> str:
    return (f"CASE WHEN {score} >= 16 THEN 'critical' WHEN {score} >= 8 THEN 'high' "
            f"WHEN {score} >= 3 THEN 'medium' ELSE 'low' END")
