"""Deployment settings and per-guild configuration.

* ``typed_settings``: raw key/value text settings to typed values with a validity flag.
* ``DefaultConfig``: the one default configuration derived from the settings.
* ``fold_guild_commands``: the moderator command log folded into each guild's
  current configuration with grouped aggregates (map-side combined, so a
  guild with a huge log is no bigger a task than any other).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.functions.text import decimal_number, strip_ws
from modsift.operators import decisions as D

# Known setting keys and how each is typed.
BOOL_SETTINGS = {  # key -> default when missing or blank
    "BOT_DELETE_ENABLED": True,
    "BOT_NOTIFY_LOG_ACTIONS": True,
    "EMBEDDING_SIMILARITY_ENABLED": False,
    "AUTO_DELETE_CRITICAL": True,
    "AUTO_DELETE_HIGH": False,
}
INT_SETTINGS = [
    "MOD_REVIEW_CHANNEL_ID",
    "COMMAND_SYNC_GUILD_ID",
    "CRITICAL_RULE_SCORE_THRESHOLD",
    "HIGH_RULE_SCORE_THRESHOLD",
]
IDS_SETTINGS = ["WHITELISTED_ROLE_IDS"]
DOUBLE_SETTINGS = {"MOD_REVIEW_THRESHOLD": D.DEFAULT_MOD_REVIEW_PROBABILITY}
TEXT_SETTINGS = ["SCAM_TEMPLATE_PATH", "FEEDBACK_DB_PATH"]
KNOWN_SETTINGS = (
    ["MOD_REVIEW_CHANNEL_ID", "BOT_DELETE_ENABLED", "BOT_NOTIFY_LOG_ACTIONS", "WHITELISTED_ROLE_IDS",
     "COMMAND_SYNC_GUILD_ID", "EMBEDDING_SIMILARITY_ENABLED", "SCAM_TEMPLATE_PATH", "AUTO_DELETE_CRITICAL",
     "AUTO_DELETE_HIGH", "CRITICAL_RULE_SCORE_THRESHOLD", "HIGH_RULE_SCORE_THRESHOLD", "MOD_REVIEW_THRESHOLD",
     "FEEDBACK_DB_PATH"]
)
# Words read as true (after trimming and lower-casing).
TRUE_WORDS = ["1", "true", "yes", "y", "on"]
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse_bool(value: Column, default: bool) -> Column:
    v = F.lower(strip_ws(value))
    return F.when(value.isNull() | (v == ""), F.lit(default)).otherwise(v.isin(TRUE_WORDS))


def parse_optional_int(value: Column) -> tuple[Column, Column]:
    """(value, valid): blank gives (null, true); non-integer gives (null, false)."""
    v = strip_ws(value)
    number = F.when(v.rlike(INTEGER_TEXT), v.try_cast("bigint"))  # null beyond 64 bits
    blank = value.isNull() | (v == "")
    return number, blank | number.isNotNull()


def _is_bigint(v: Column) -> Column:
    return v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull()


def parse_id_list(value: Column) -> tuple[Column, Column]:
    """(distinct ascending ids, valid): comma list, blanks skipped, non-integers skipped and flagged."""
    pieces = F.filter(
        F.transform(F.split(F.coalesce(value, F.lit("")), ","), lambda p: strip_ws(p)),
        lambda p: p != "",
    )
    ids = F.array_sort(F.array_distinct(F.transform(
        F.filter(pieces, _is_bigint), lambda p: p.try_cast("bigint")
    )))
    valid = F.forall(pieces, _is_bigint)
    return ids, valid


def typed_settings(spark: SparkSession, settings: DataFrame) -> DataFrame:
    """One row per known setting key, present or not, with its typed value and validity."""
    known = spark.createDataFrame([(k,) for k in KNOWN_SETTINGS], "setting_key string")
    raw = known.join(
        F.broadcast(settings.select("setting_key", "setting_value").where(F.col("setting_key").isin(KNOWN_SETTINGS))),
        "setting_key", "left",
    )
    k, v = F.col("setting_key"), F.col("setting_value")
    bool_value = F.lit(None).cast("boolean")
    for key, default in BOOL_SETTINGS.items():
        bool_value = F.when(k == key, parse_bool(v, default)).otherwise(bool_value)
    int_v, int_ok = parse_optional_int(v)
    ids_v, ids_ok = parse_id_list(v)
    dbl = decimal_number(v)
    double_value = F.lit(None).cast("double")
    double_ok = F.lit(True)
    for key, default in DOUBLE_SETTINGS.items():
        double_value = F.when(k == key, F.when(v.isNull(), F.lit(default)).otherwise(dbl)).otherwise(double_value)
        double_ok = F.when(k == key, v.isNull() | dbl.isNotNull()).otherwise(double_ok)
    is_int, is_ids = k.isin(INT_SETTINGS), k.isin(IDS_SETTINGS)
    return raw.select(
        k,
        bool_value.alias("bool_value"),
        F.when(is_int, int_v).cast("bigint").alias("int_value"),
        double_value.alias("double_value"),
        F.when(is_ids, ids_v).cast("array<bigint>").alias("ids_value"),
        F.when(k.isin(TEXT_SETTINGS), v).alias("text_value"),
        F.when(is_int, int_ok).when(is_ids, ids_ok).otherwise(double_ok).alias("valid"),
    )


def default_config_frame(spark: SparkSession, settings: DataFrame) -> DataFrame:
    """The single default guild configuration row built from typed settings."""
    t = typed_settings(spark, settings)

    def pick(key: str, col: str) -> Column:
        return F.max_by(F.col(col), F.when(F.col("setting_key") == key, F.lit(1)))

    def threshold(key: str) -> Column:
        """Scores are 32-bit, so a threshold beyond them is as good as the largest or smallest score."""
        value = pick(key, "int_value")
        return F.when(value.isNotNull(), F.greatest(F.least(value, F.lit((1 << 31) - 1)), F.lit(-(1 << 31)))).cast("int")

    return t.agg(
        pick("MOD_REVIEW_CHANNEL_ID", "int_value").alias("mod_review_channel_id"),
        pick("BOT_DELETE_ENABLED", "bool_value").alias("delete_enabled"),
        pick("BOT_NOTIFY_LOG_ACTIONS", "bool_value").alias("notify_log_actions"),
        F.coalesce(pick("WHITELISTED_ROLE_IDS", "ids_value"), F.array().cast("array<bigint>")).alias("trusted_role_ids"),
        pick("AUTO_DELETE_CRITICAL", "bool_value").alias("auto_delete_critical"),
        pick("AUTO_DELETE_HIGH", "bool_value").alias("auto_delete_high"),
        threshold("CRITICAL_RULE_SCORE_THRESHOLD").alias("critical_rule_score_threshold"),
        threshold("HIGH_RULE_SCORE_THRESHOLD").alias("high_rule_score_threshold"),
        F.coalesce(pick("MOD_REVIEW_THRESHOLD", "double_value"), F.lit(D.DEFAULT_MOD_REVIEW_PROBABILITY))
        .alias("mod_review_threshold"),
    )


@dataclass(frozen=True)
class DefaultConfig:
    """Default configuration as driver-side constants (one row, so a proven size bound)."""

    mod_review_channel_id: int | None = None
    delete_enabled: bool = True
    notify_log_actions: bool = True
    trusted_role_ids: tuple[int, ...] = field(default_factory=tuple)
    auto_delete_critical: bool = True
    auto_delete_high: bool = False
    critical_rule_score_threshold: int | None = None
    high_rule_score_threshold: int | None = None
    mod_review_threshold: float = D.DEFAULT_MOD_REVIEW_PROBABILITY

    @classmethod
    def from_settings(cls, spark: SparkSession, settings: DataFrame) -> "DefaultConfig":
        row = default_config_frame(spark, settings).first()
        d = row.asDict()
        d["trusted_role_ids"] = tuple(d["trusted_role_ids"] or ())
        return cls(**d)

    def literal(self, name: str) -> Column:
        value = getattr(self, name)
        dtype = CONFIG_TYPES[name]
        if name == "trusted_role_ids":
            return F.array(*[F.lit(v) for v in value]).cast(dtype) if value else F.array().cast(dtype)
        return F.lit(value).cast(dtype)


CONFIG_TYPES = {
    "mod_review_channel_id": "bigint",
    "delete_enabled": "boolean",
    "notify_log_actions": "boolean",
    "trusted_role_ids": "array<bigint>",
    "auto_delete_critical": "boolean",
    "auto_delete_high": "boolean",
    "critical_rule_score_threshold": "int",
    "high_rule_score_threshold": "int",
    "mod_review_threshold": "double",
}
CONFIG_FIELDS = list(CONFIG_TYPES)

ROLE_COMMANDS = ["trust", "untrust"]
MODES = {"protect": True, "monitor": False}


def fold_guild_commands(commands: DataFrame, defaults: DefaultConfig) -> DataFrame:
    """Current configuration per guild that issued at least one command other than ``status``.

    Later commands win field by field (by ``seq``); a role is trusted when its
    last trust/untrust was ``trust``, or it has none and is a default role.
    """
    cmds = commands.dropDuplicates(["seq"]).where(F.col("command") != "status")
    seq, cmd = F.col("seq"), F.col("command")
    is_setup = cmd == "setup"
    is_mode = (cmd == "mode") & F.col("option_mode").isin(list(MODES))
    fields = cmds.groupBy("guild_id").agg(
        F.max(F.when(is_setup, F.lit(True))).alias("_has_setup"),
        F.max_by("option_channel_id", F.when(is_setup, seq)).alias("_channel"),
        F.max_by("option_mode", F.when(is_mode, seq)).alias("_mode"),
        F.max(seq).alias("last_seq"),
    )
    roles = (
        cmds.where(cmd.isin(ROLE_COMMANDS) & F.col("option_role_id").isNotNull())
        .groupBy("guild_id", "option_role_id")
        .agg(F.max_by("command", "seq").alias("_last_op"))
        .groupBy("guild_id")
        .agg(
            F.collect_list(F.when(F.col("_last_op") == "trust", F.col("option_role_id"))).alias("_trusted"),
            F.collect_list(F.when(F.col("_last_op") == "untrust", F.col("option_role_id"))).alias("_untrusted"),
        )
    )
    out = fields.join(roles, "guild_id", "left")
    base_roles = defaults.literal("trusted_role_ids")
    empty = F.array().cast("array<bigint>")
    trusted = F.array_sort(F.array_distinct(F.array_union(
        F.array_except(base_roles, F.coalesce(F.col("_untrusted"), empty)),
        F.coalesce(F.col("_trusted"), empty),
    )))
    cols = {name: defaults.literal(name).alias(name) for name in CONFIG_FIELDS}
    cols["mod_review_channel_id"] = F.when(F.col("_has_setup"), F.col("_channel")).otherwise(
        defaults.literal("mod_review_channel_id")).alias("mod_review_channel_id")
    cols["delete_enabled"] = F.coalesce(
        F.col("_mode") == "protect", defaults.literal("delete_enabled")).alias("delete_enabled")
    cols["trusted_role_ids"] = trusted.alias("trusted_role_ids")
    return out.select("guild_id", *cols.values(), "last_seq")


def thresholds_columns(cfg_prefix: str = "") -> dict[str, Column]:
    """Effective decision thresholds from configuration columns (named ``cfg_prefix + field``)."""

    def c(name: str) -> Column:
        return F.col(cfg_prefix + name)

    return {
        "auto_delete_probability": F.lit(D.AUTO_DELETE_PROBABILITY),
        "mod_review_probability": c("mod_review_threshold"),
        "log_only_probability": F.lit(D.LOG_ONLY_PROBABILITY),
        "auto_delete_critical": c("auto_delete_critical"),
        "auto_delete_high": c("auto_delete_high"),
        "critical_rule_score": F.coalesce(c("critical_rule_score_threshold"), F.lit(D.DEFAULT_CRITICAL_RULE_SCORE)),
        "high_rule_score": F.coalesce(c("high_rule_score_threshold"), F.lit(D.DEFAULT_HIGH_RULE_SCORE)),
        "medium_rule_score": F.lit(D.MEDIUM_RULE_SCORE),
    }


def with_guild_config(df: DataFrame, config: DataFrame, defaults: DefaultConfig, prefix: str = "cfg_") -> DataFrame:
    """Attach each row's guild configuration (``prefix + field``), the default one when the guild has none.

    Presence of a config row decides, not null fields: a configured guild
    keeps its own nulls.  The config table has one row per guild; Spark (AQE)
    broadcasts it when its runtime size is small and otherwise sort-merges.
    """
    cfg = config.select(
        F.col("guild_id").alias("_cfg_guild"), F.lit(True).alias("_cfg_present"),
        *[F.col(n).alias("_c_" + n) for n in CONFIG_FIELDS],
    )
    joined = df.join(cfg, df["guild_id"] == cfg["_cfg_guild"], "left")
    present = F.coalesce(F.col("_cfg_present"), F.lit(False))
    return joined.withColumns({
        prefix + n: F.when(present, F.col("_c_" + n)).otherwise(defaults.literal(n)) for n in CONFIG_FIELDS
    }).drop("_cfg_guild", "_cfg_present", *["_c_" + n for n in CONFIG_FIELDS])

