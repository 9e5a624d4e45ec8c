"""Settings parsing and the guild configuration fold on made-up rows."""

from modsift.operators.config import DefaultConfig, default_config_frame, fold_guild_commands, typed_settings
from tests.helpers import T0, table


def test_typed_settings_odd_values(spark):
    # Deployment settings made up for the test, with stray blanks, words and junk ids.
    settings = table(spark, "bot_settings", [
        {"setting_key": "BOT_DELETE_ENABLED", "setting_value": "  "},
        {"setting_key": "BOT_NOTIFY_LOG_ACTIONS", "setting_value": " NO "},
        {"setting_key": "AUTO_DELETE_HIGH", "setting_value": "Y"},
        {"setting_key": "MOD_REVIEW_CHANNEL_ID", "setting_value": " 42 "},
        {"setting_key": "HIGH_RULE_SCORE_THRESHOLD", "setting_value": "nine"},
        {"setting_key": "WHITELISTED_ROLE_IDS", "setting_value": "7, 3,,x, 7"},
        {"setting_key": "MOD_REVIEW_THRESHOLD", "setting_value": "0.6"},
        {"setting_key": "UNKNOWN", "setting_value": "1"},
    ])
    got = {r["setting_key"]: r for r in typed_settings(spark, settings).collect()}
    assert len(got) == 13 and "UNKNOWN" not in got
    assert got["BOT_DELETE_ENABLED"]["bool_value"] is True            # blank -> default true
    assert got["BOT_NOTIFY_LOG_ACTIONS"]["bool_value"] is False
    assert got["AUTO_DELETE_HIGH"]["bool_value"] is True
    assert got["AUTO_DELETE_CRITICAL"]["bool_value"] is True          # missing -> default
    assert got["EMBEDDING_SIMILARITY_ENABLED"]["bool_value"] is False
    assert (got["MOD_REVIEW_CHANNEL_ID"]["int_value"], got["MOD_REVIEW_CHANNEL_ID"]["valid"]) == (42, True)
    assert (got["HIGH_RULE_SCORE_THRESHOLD"]["int_value"], got["HIGH_RULE_SCORE_THRESHOLD"]["valid"]) == (None, False)
    assert (got["WHITELISTED_ROLE_IDS"]["ids_value"], got["WHITELISTED_ROLE_IDS"]["valid"]) == ([3, 7], False)
    assert got["MOD_REVIEW_THRESHOLD"]["double_value"] == 0.6
    d = default_config_frame(spark, settings).first()
    assert d["trusted_role_ids"] == [3, 7] and d["high_rule_score_threshold"] is None and d["delete_enabled"]


def test_fold_commands(spark):
    defaults = DefaultConfig(mod_review_channel_id=1, trusted_role_ids=(5, 6))

    def cmd(seq, guild, command, **kw):
        return dict(seq=seq, issued_at=T0, guild_id=guild, actor_id=9, command=command, **kw)

    rows = [
        cmd(1, 10, "setup", option_channel_id=77),
        cmd(2, 10, "mode", option_mode="monitor"),
        cmd(3, 10, "trust", option_role_id=8),
        cmd(4, 10, "untrust", option_role_id=5),
        cmd(5, 10, "untrust", option_role_id=99),
        cmd(6, 10, "setup", option_channel_id=None),
        cmd(6, 10, "setup", option_channel_id=None),     # logged twice
        cmd(7, 10, "status"),
        cmd(8, 20, "status"),                            # status only: no config row
        cmd(9, 30, "trust", option_role_id=5),
        cmd(10, 30, "untrust", option_role_id=5),
        cmd(11, 30, "trust", option_role_id=5),
        cmd(12, 30, "mode", option_mode="protect"),
    ]
    got = {r["guild_id"]: r for r in fold_guild_commands(table(spark, "guild_commands", rows), defaults).collect()}
    assert set(got) == {10, 30}
    g = got[10]
    assert (g["mod_review_channel_id"], g["delete_enabled"], g["trusted_role_ids"], g["last_seq"]) == \
        (None, False, [6, 8], 6)
    g = got[30]
    assert (g["mod_review_channel_id"], g["delete_enabled"], g["trusted_role_ids"], g["last_seq"]) == \
        (1, True, [5, 6], 12)
