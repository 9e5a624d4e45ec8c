"""Ingestion of raw gateway deliveries into the clean message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.sources.tables import read_table

REQUIRED = ["channel_id", "author_id", "created_at"]
TABLE_COLUMNS = ["message_id", "guild_id", "channel_id", "author_id", "author_is_bot", "content", "mentions_everyone",
                 "created_at", "received_at"]


def utc_date(ts: F.Column) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _checked(raw: DataFrame) -> DataFrame:
    reason = F.lit(None).cast("string")
    for c in reversed(["message_id", *REQUIRED]):
        reason = F.when(F.col(c).isNull(), F.lit(f"missing_{c}")).otherwise(reason)
    return raw.withColumn("reject_reason", reason)


def clean_messages(raw: DataFrame, columns: list[str] = TABLE_COLUMNS) -> DataFrame:
    """One row per message_id with all required fields; repeated deliveries (identical rows) collapse."""
    ok = _checked(raw).where(F.col("reject_reason").isNull())
    return ok.select(*columns).dropDuplicates(["message_id"]).withColumn("created_date", utc_date(F.col("created_at")))


def rejected_messages(raw: DataFrame) -> DataFrame:
    """Deliveries missing a required field, with the first missing one."""
    return _checked(raw).where(F.col("reject_reason").isNotNull())


def ingest_chat_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean message table of a folder's raw deliveries."""
    return clean_messages(read_table(spark, base_dir, "chat_messages"))


def write_ingested(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the message table, with all columns, partitioned by created_date, and the rejects beside it.

    Both outputs are replaced as a whole from the complete input, so a rerun
    (also after a failed run) leaves exactly one copy of every message.
    """
    raw = read_table(spark, base_dir, "chat_messages")
    # By range, so that a date's rows lie in few files, and a busy date in several tasks.
    clean_messages(raw, raw.columns).repartitionByRange("created_date", "message_id") \
        .write.mode("overwrite").partitionBy("created_date").parquet(f"{out_dir}/messages")
    rejected_messages(raw).write.mode("overwrite").parquet(f"{out_dir}/rejects")
