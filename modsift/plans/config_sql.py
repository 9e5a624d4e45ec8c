"""DuckDB restatements of the configuration queries (see ``modsift.plans.config``)."""

from modsift.plans.sql_parts import GUILD_CONFIG_CTE, SETTINGS_CTE

SETTINGS_TYPED_SQL = f"""
WITH {SETTINGS_CTE}
SELECT setting_key, bool_value, int_value, double_value, ids_value, text_value, valid FROM settings_typed
"""

DEFAULT_GUILD_CONFIG_SQL = f"""
WITH {SETTINGS_CTE}
SELECT * FROM default_config
"""

GUILD_CONFIG_SQL = f"""
WITH {SETTINGS_CTE}, {GUILD_CONFIG_CTE}
SELECT * FROM guild_config
"""

GUILD_STATUS_SQL = f"""
WITH {SETTINGS_CTE}, {GUILD_CONFIG_CTE},
st AS (
  SELECT guild_id,
    CASE WHEN mod_review_channel_id IS NULL THEN 'Not set' ELSE '<#' || mod_review_channel_id || '>' END
      AS alert_channel,
    CASE WHEN delete_enabled THEN 'Protect (critical scams can be deleted)' ELSE 'Monitor (alerts only)' END AS mode,
    CASE WHEN len(trusted_role_ids) = 0 THEN 'None'
         ELSE array_to_string(list_transform(list_sort(trusted_role_ids), lambda r: '<@&' || r || '>'), ', ') END
      AS trusted_roles
  FROM guild_config
)
SELECT guild_id, alert_channel, mode, trusted_roles,
  '__**Scam Bot Status**__' || chr(10) || '**Alerts:** ' || alert_channel || chr(10) || '**Mode:** ' || mode
    || chr(10) || '**Trusted roles:** ' || trusted_roles AS status
FROM st
"""

DECISION_THRESHOLDS_SQL = f"""
WITH {SETTINGS_CTE}, {GUILD_CONFIG_CTE},
rows AS (
  SELECT guild_id, mod_review_threshold, auto_delete_critical, auto_delete_high,
         critical_rule_score_threshold, high_rule_score_threshold FROM guild_config
  UNION ALL
  SELECT NULL, mod_review_threshold, auto_delete_critical, auto_delete_high,
         critical_rule_score_threshold, high_rule_score_threshold FROM default_config
)
SELECT guild_id, 0.90::DOUBLE AS auto_delete_probability, mod_review_threshold AS mod_review_probability,
  0.55::DOUBLE AS log_only_probability, auto_delete_critical, auto_delete_high,
  coalesce(critical_rule_score_threshold, 16) AS critical_rule_score,
  coalesce(high_rule_score_threshold, 8) AS high_rule_score, 3 AS medium_rule_score
FROM rows
"""
