"""Member scam reports checked against the reported messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modsift.functions.text import is_blank

REPORT_REASON = "user_report"


def report_decisions(reports: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per report: accepted or the first failed check, and the feedback event it becomes.

    Checks in order: the report was made in a guild; the message exists; the
    message is in that same guild; the message has non-blank text.  Pass
    ``messages`` as a stored table: beside an aggregate Spark can't split the
    reports of a message that was reported very many times.
    """
    msg = messages.select(
        F.col("message_id").alias("_msg_id"), F.col("guild_id").alias("_msg_guild"),
        F.col("channel_id").alias("_msg_channel"), F.col("content").alias("_msg_text"),
    )
    j = reports.join(msg, reports["message_id"] == msg["_msg_id"], "left")
    reason = (
        F.when(F.col("guild_id").isNull(), "no_guild")
        .when(F.col("_msg_id").isNull(), "message_missing")
        .when(F.col("_msg_guild").isNull() | (F.col("_msg_guild") != F.col("guild_id")), "other_guild")
        .when(is_blank(F.col("_msg_text")), "no_text")
    )
    ok = reason.isNull()
    return j.select(
        "report_id", "message_id", ok.alias("accepted"), reason.alias("reject_reason"),
        F.when(ok, F.lit("user_report")).alias("kind"),
        F.when(ok, F.col("_msg_guild")).alias("guild_id"),
        F.when(ok, F.col("_msg_channel")).alias("channel_id"),
        F.when(ok, F.col("reporter_id")).alias("actor_id"),
        F.when(ok, F.col("_msg_text")).alias("text"),
        F.when(ok, F.lit(REPORT_REASON)).alias("reason"),
        "reported_at",
    )


def report_counts_by_guild(reports: DataFrame) -> DataFrame:
    """(message_id, guild_id, reports): reports made inside a guild, counted per (message, reporting guild).

    Pre-aggregated with map-side combining, so a message reported millions of
    times becomes one row per reporting guild before it meets any message.
    A report is accepted when its guild is the message's guild and the
    message has text; :func:`with_accepted_reports` applies that on the message side.
    """
    return (
        reports.where(F.col("guild_id").isNotNull())
        .groupBy("message_id", "guild_id")
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def with_accepted_reports(messages: DataFrame, counts: DataFrame) -> DataFrame:
    """``messages`` plus ``report_count``: accepted reports (same guild, message text not blank)."""
    c = counts.select(F.col("message_id").alias("_r_msg"), F.col("guild_id").alias("_r_guild"), "reports")
    j = messages.join(c, (messages["message_id"] == c["_r_msg"]) & (messages["guild_id"] == c["_r_guild"]), "left")
    n = F.when(~is_blank(F.col("content")), F.coalesce(F.col("reports"), F.lit(0))).otherwise(F.lit(0))
    return j.withColumn("report_count", n.cast("bigint")).drop("_r_msg", "_r_guild", "reports")
