"""Feedback jobs: validation, record fold, training export, review queue, reports, legacy upgrade."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.operators import feedback as fb
from modsift.operators.ordered import global_rank
from modsift.operators.reports import report_decisions
from modsift.plans.context import Inputs
from modsift.session import checkpoint_root


def feedback_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feedback events the record store must refuse, with the first failed check."""
    return fb.rejects(Inputs(spark, base_dir).tables.feedback_events)


def feedback_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current feedback records folded from the append-only feedback log."""
    return fb.fold_records(Inputs(spark, base_dir).tables.feedback_events).select(*fb.RECORD_COLUMNS)


def feedback_record_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of every feedback record, with its event and the record's state after it: an audit trail."""
    return fb.record_history(Inputs(spark, base_dir).tables.feedback_events)


def feedback_training_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moderator-confirmed feedback as labelled training rows (id, text, label)."""
    return fb.training_export(fb.fold_records(Inputs(spark, base_dir).tables.feedback_events))


def review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records awaiting review, ranked by priority, reports, age and id."""
    r = fb.fold_records(Inputs(spark, base_dir).tables.feedback_events).where(F.col("needs_review"))
    r = r.select("id", "message_id", "guild_id", "review_status", "review_priority", "report_count", "created_at")
    ranked = global_rank(r, [F.col("review_priority").desc(), F.col("report_count").desc(),
                             F.col("created_at").asc(), F.col("id").asc()])
    return ranked.select("rank", "id", "message_id", "guild_id", "review_status", "review_priority",
                         "report_count", "created_at")


def report_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member reports checked against the reported messages; accepted ones become user_report events."""
    ctx = Inputs(spark, base_dir)
    d = report_decisions(ctx.tables.report_stream, ctx.reported_messages())
    return d.select("report_id", "message_id", "accepted", "reject_reason", "kind", "guild_id", "actor_id", "text",
                    "reason")


# Layouts of the legacy store's created_at text (UTC): blank-separated with
# microseconds and no zone, and ISO 'T'-separated with a +00:00 offset.
LEGACY_TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"]


def upgrade_legacy(legacy: DataFrame) -> DataFrame:
    """Old-format feedback rows in the current record layout."""
    text = F.trim(F.col("created_at"))
    zoned = F.when(text.rlike("([+-][0-9]{2}:[0-9]{2}|Z)$"), text).otherwise(F.concat(text, F.lit("+00:00")))
    parsed = F.coalesce(*[F.try_to_timestamp(zoned, F.lit(f)) for f in LEGACY_TIME_FORMATS])
    return legacy.select(
        "id", "message_id", "guild_id", "channel_id", "moderator_id", "text", "label", "reason",
        F.col("source").alias("label_source"),
        F.lit("confirmed").alias("review_status"),
        F.lit(False).alias("needs_review"),
        F.lit(None).cast("string").alias("action_taken"),
        F.lit(0).alias("report_count"),
        F.lit(0).alias("review_priority"),
        parsed.alias("created_at"),
        parsed.alias("updated_at"),
    )


def legacy_feedback_upgrade(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy feedback store converted to the current record layout."""
    return upgrade_legacy(Inputs(spark, base_dir).tables.legacy_feedback)


def write_combined_store(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Move the old store over: its records, changed and joined by what the log says since, as one record table.

    The table is written as a whole, so a run that is repeated leaves one copy.
    """
    tables = Inputs(spark, base_dir).tables
    records = fb.fold_records(tables.feedback_events, start=upgrade_legacy(tables.legacy_feedback))
    records.withColumnRenamed("old", "legacy").write.mode("overwrite").parquet(f"{out_dir}/feedback_records")


def feedback_store_cutover(spark: SparkSession, base_dir: str) -> DataFrame:
    """The combined record table of the old store and the feedback log, written to a fresh folder and read back."""
    out_dir = f"{checkpoint_root(spark)}/modsift/stores/{uuid.uuid4().hex}"
    write_combined_store(spark, base_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/feedback_records").select("legacy", *fb.RECORD_COLUMNS)
