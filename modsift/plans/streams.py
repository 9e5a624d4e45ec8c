"""Streaming queries run to completion over a folder's tables (trigger: all available input, then stop).

Each run uses a fresh folder under the shared checkpoint root, reads the
source table as a stream with its declared schema, and returns the
accumulated output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modsift.operators import detection as det
from modsift.plans.context import Inputs
from modsift.sources.tables import table_path
from modsift.streaming import jobs


def _table_files(spark: SparkSession, base_dir: str, name: str) -> jobs.Source:
    """The files of a table, which is either a folder of files or a single one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return jobs.Source(table_path(base_dir, name)) if status.isDirectory() else jobs.Source(base_dir, f"{name}.parquet")


def stream_detect_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detections accumulated by the streaming detection job over all messages."""
    paths = jobs.StreamPaths.fresh(spark, "detect")
    jobs.run_detection_stream(spark, _table_files(spark, base_dir, "chat_messages"), base_dir, paths)
    return jobs.read_detections(spark, paths).select(*det.DETECTION_COLUMNS)


def stream_report_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report decisions accumulated by the streaming report intake job."""
    paths = jobs.StreamPaths.fresh(spark, "reports")
    jobs.run_report_stream(spark, _table_files(spark, base_dir, "report_stream"), base_dir, paths)
    return jobs.read_report_decisions(spark, paths).select("report_id", "message_id", "accepted", "reject_reason")


def stream_feedback_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feedback record table maintained by the streaming feedback job."""
    paths = jobs.StreamPaths.fresh(spark, "feedback")
    jobs.run_feedback_stream(spark, _table_files(spark, base_dir, "feedback_events"), paths)
    return jobs.read_records(spark, paths)


def stream_guild_config(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guild configuration table maintained by the streaming command-log job."""
    paths = jobs.StreamPaths.fresh(spark, "config")
    ctx = Inputs(spark, base_dir)
    jobs.run_config_stream(spark, _table_files(spark, base_dir, "guild_commands"), ctx.defaults, paths)
    return jobs.read_config(spark, paths).select("guild_id", "mod_review_channel_id", "delete_enabled",
                                                 "trusted_role_ids", "last_seq")
