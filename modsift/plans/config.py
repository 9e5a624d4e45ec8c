"""Configuration jobs: typed settings, default configuration, guild configuration fold and status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.operators import config as C
from modsift.plans.context import Inputs


def settings_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known deployment settings parsed into typed values with a validity flag."""
    return C.typed_settings(spark, Inputs(spark, base_dir).tables.bot_settings)


def default_guild_config(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default configuration that applies where a guild has set nothing."""
    return C.default_config_frame(spark, Inputs(spark, base_dir).tables.bot_settings)


def guild_config(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each guild's current configuration folded from the moderator command log."""
    return Inputs(spark, base_dir).guild_config()


# Status report wording.
STATUS_TITLE = "__**Scam Bot Status**__"
MODE_PROTECT = "Protect (critical scams can be deleted)"
MODE_MONITOR = "Monitor (alerts only)"
NOT_SET = "Not set"
NO_ROLES = "None"


def status_columns() -> dict[str, Column]:
    channel = F.when(F.col("mod_review_channel_id").isNull(), F.lit(NOT_SET)).otherwise(
        F.format_string("<#%s>", F.col("mod_review_channel_id").cast("string")))
    mode = F.when(F.col("delete_enabled"), F.lit(MODE_PROTECT)).otherwise(F.lit(MODE_MONITOR))
    roles = F.array_join(F.transform(F.array_sort("trusted_role_ids"),
                                     lambda r: F.format_string("<@&%s>", r.cast("string"))), ", ")
    roles = F.when(F.size("trusted_role_ids") == 0, F.lit(NO_ROLES)).otherwise(roles)
    status = F.concat_ws("\n", F.lit(STATUS_TITLE), F.concat(F.lit("**Alerts:** "), channel),
                         F.concat(F.lit("**Mode:** "), mode), F.concat(F.lit("**Trusted roles:** "), roles))
    return {"alert_channel": channel, "mode": mode, "trusted_roles": roles, "status": status}


def guild_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status report of each configured guild: alert channel, mode and trusted roles."""
    cfg = Inputs(spark, base_dir).guild_config()
    return cfg.select("guild_id", *[c.alias(n) for n, c in status_columns().items()])
