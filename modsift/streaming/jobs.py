"""Structured Streaming jobs: detection, report intake, feedback records and guild configuration.

All four share one restart-safe pattern:

* the source is read with its declared schema and the query keeps its
  progress in a checkpoint under the shared checkpoint folder, so a stopped
  or failed job resumes where it stopped;
* every micro-batch goes through ``foreachBatch``; logs and alerts are
  written in a folder per batch, which a replayed batch writes anew, and
  their consumers deduplicate by a key;
* states live in tables, never in the stream's memory, so they can't be lost
  with an executor.  Feedback records are merged with the batch's events, and
  each batch writes new versions of the periods it touches; the guild
  configuration is recomputed from the commands of the touched buckets;
* tables stored on the way are removed with their batch.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.operators import detection as det
from modsift.operators import feedback as fb
from modsift.operators.config import DefaultConfig, fold_guild_commands
from modsift.operators.lexicon import Lexicon
from modsift.operators.reports import report_decisions
from modsift.plans.context import MESSAGE_COLUMNS, Inputs
from modsift.plans.detection import alerts_from, candidates_from, report_alerts_from, with_action_taken
from modsift.plans.jobs import FOLLOW_UP_COLUMNS, log_rows
from modsift.session import checkpoint_root
from modsift.sources.stored import stored, temporary_tables
from modsift.sources.tables import SCHEMAS

BUCKETS = 64


def bucket_of(key: str, buckets: int = BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


@dataclass
class StreamPaths:
    """Folders of one streaming job: checkpoint, logs, state tables and sinks."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "StreamPaths":
        return cls(f"{checkpoint_root(spark)}/modsift/{job}/{uuid.uuid4().hex}")

    def __getattr__(self, name: str) -> str:
        return f"{self.root}/{name}"


@dataclass(frozen=True)
class Source:
    """A folder that receives parquet files of one table; ``pattern`` selects file names in it."""

    folder: str
    pattern: str | None = None
    files_per_batch: int | None = None


def _source(spark: SparkSession, src: Source, table: str) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if src.pattern:
        reader = reader.option("pathGlobFilter", src.pattern)
    if src.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", src.files_per_batch)
    return reader.parquet(src.folder)


def _run(stream: DataFrame, handler, checkpoint: str, until_done: bool = True):
    def handle(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            handler(batch, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if until_done:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def _upsert_buckets(rows: DataFrame, path: str) -> None:
    """Replace the touched ``_bucket`` partitions of the state table at ``path`` with ``rows``."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(path))


# Detection ------------------------------------------------------------------

def detection_handler(spark: SparkSession, paths: StreamPaths, members: DataFrame, config: DataFrame,
                      defaults: DefaultConfig, lexicon: Lexicon, attempts: DataFrame | None):
    kept = {*det.DETECTION_COLUMNS, *FOLLOW_UP_COLUMNS, "cfg_delete_enabled"}

    def handle(batch: DataFrame, batch_id: int) -> None:
        msgs = batch.select(*MESSAGE_COLUMNS).dropDuplicates(["message_id"])
        d = det.detect(msgs, members, config, defaults, lexicon)
        d = d.select(*[c for c in d.columns if c in kept]).persist()
        try:
            d.select(*det.DETECTION_COLUMNS).write.mode("overwrite").parquet(f"{paths.detections}/batch={batch_id}")
            if attempts is not None:
                follow_up(with_action_taken(d, attempts).select(*FOLLOW_UP_COLUMNS), batch_id)
        finally:
            d.unpersist()

    def follow_up(acted: DataFrame, batch_id: int) -> None:
        """Write the candidates and alerts of the messages that aren't allowed."""
        acted = acted.persist()
        try:
            candidates = candidates_from(acted.where("message_id IS NOT NULL"), "created_at")
            log_rows(candidates, "message_id", "created_at").write.mode("overwrite").parquet(f"{paths.candidates}/batch={batch_id}")
            alerts_from(acted).write.mode("overwrite").parquet(f"{paths.alerts}/batch={batch_id}")
        finally:
            acted.unpersist()

    return handle


def run_detection_stream(spark: SparkSession, messages: Source, base_dir: str, paths: StreamPaths,
                         until_done: bool = True):
    """Detect arriving messages; writes detections, pending candidates and alerts under ``paths``."""
    ctx = Inputs(spark, base_dir)
    handler = detection_handler(spark, paths, ctx.members(), ctx.stored_config, ctx.defaults, ctx.lexicon,
                                ctx.tables.delete_attempts)
    return _run(_source(spark, messages, "chat_messages"), handler, paths.checkpoint,
                until_done)


def _one_per_message(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all batches, one per message.

    The detection job gives a message one row in each batch, so rows are only compared where there are several batches.
    """
    rows = spark.read.parquet(path).drop("batch")
    batches = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*")
    found = batches.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(batches)
    return rows if len(found) == 1 else rows.dropDuplicates(["message_id"])


def read_detections(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Accumulated detections, one row per message (replayed or repeated deliveries collapse)."""
    return _one_per_message(spark, paths.detections)


def read_candidates(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Pending candidates as events of the feedback log, one per message even when a delivery was repeated."""
    return _one_per_message(spark, paths.candidates)


def read_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Alerts emitted by the stream, one per message even when a delivery was repeated."""
    return _one_per_message(spark, paths.alerts)


# Report intake --------------------------------------------------------------

def run_report_stream(spark: SparkSession, reports: Source, base_dir: str, paths: StreamPaths,
                      until_done: bool = True):
    """Check arriving reports against the message table; accepted ones are appended as feedback events and alert moderators.

    The message table may hold repeated deliveries (identical rows): each
    micro-batch joins its few reports against it and keeps one decision per
    report, instead of deduplicating the whole message table every batch.
    """
    ctx = Inputs(spark, base_dir)
    msgs = ctx.tables.chat_messages.select("message_id", "guild_id", "channel_id", "content")

    def handle(batch: DataFrame, batch_id: int) -> None:
        d = stored(report_decisions(batch, msgs).dropDuplicates(["report_id"]))
        d.write.mode("overwrite").parquet(f"{paths.decisions}/batch={batch_id}")
        accepted = d.where("accepted")
        log_rows(accepted, "report_id", "reported_at").write.mode("overwrite").parquet(f"{paths.events}/batch={batch_id}")
        report_alerts_from(ctx, accepted).write.mode("overwrite").parquet(f"{paths.alerts}/batch={batch_id}")

    return _run(_source(spark, reports, "report_stream"), handle, paths.checkpoint, until_done)


def read_report_events(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Accepted reports as events of the feedback log, each once."""
    return spark.read.parquet(paths.events).drop("batch").dropDuplicates(["seq"])


def read_report_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Alerts for accepted reports, each once."""
    return spark.read.parquet(paths.alerts).drop("batch").dropDuplicates(["report_id"])


def read_report_decisions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.decisions).drop("batch").dropDuplicates(["report_id"])


# Feedback records -----------------------------------------------------------

# Message ids are time-coded: their upper bits tell the day and a half in which they were written.
PERIOD_BITS = 49
VERSIONS = "period long, version long, last_seq long"


def _versions(spark: SparkSession, paths: StreamPaths, batch_id: int | None = None) -> tuple[dict[int, int], int | None]:
    """The batch that wrote each period's records last, as of ``batch_id`` (the latest one by default), and the last seq."""
    if batch_id is None:
        batch_id = spark.read.parquet(paths.versions).agg(F.max("batch")).first()[0]
    rows = spark.read.schema(VERSIONS).parquet(f"{paths.versions}/batch={batch_id}").collect() if batch_id >= 0 else []
    return {r["period"]: r["version"] for r in rows if r["version"] is not None}, max((r["last_seq"] for r in rows), default=None)


def _records_of(spark: SparkSession, paths: StreamPaths, versions: dict[int, int]) -> DataFrame:
    """The records of some periods, each in its version."""
    folders = [f"{paths.records}/version={v}/period={p}" for p, v in versions.items()]
    return spark.read.schema(fb.RECORD_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], fb.RECORD_SCHEMA)


def run_feedback_stream(spark: SparkSession, events: Source, paths: StreamPaths, until_done: bool = True):
    """Maintain the feedback record table from the feedback log stream.

    A batch's events are applied to the records that their messages have by
    then.  It reads and writes only the periods of these messages, however
    long the log is.  The list of versions is written last and makes the
    batch count; a batch that fails before is repeated from the same state.
    Events that are not later than all of the batches before, be they
    repeated or late, have their messages' records made anew from the log.
    """
    period = F.shiftright("message_id", PERIOD_BITS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = stored(batch)
        fb.rejects(b).write.mode("overwrite").parquet(f"{paths.rejects}/batch={batch_id}")
        b.withColumn("period", period).write.mode("overwrite").partitionBy("period").parquet(f"{paths.log}/batch={batch_id}")
        versions, last_seq = _versions(spark, paths, batch_id - 1)
        touched = [r[0] for r in b.select(period).distinct().collect()]
        newest = b.agg(F.max("seq")).first()[0]

        state = _records_of(spark, paths, {p: v for p, v in versions.items() if p in touched})
        messages = stored(b.select("message_id").distinct())
        late = stored(b.where(F.col("seq") <= F.lit(last_seq)).select("message_id").distinct())
        fresh = messages.join(late, "message_id", "left_anti")
        records = fb.fold_records(b.join(fresh, "message_id", "left_semi"), state.join(fresh, "message_id", "left_semi")).drop("old")
        if not late.isEmpty():
            log = spark.read.parquet(paths.log).where(F.col("period").isin(touched) & (F.col("batch") <= batch_id))
            records = records.unionByName(fb.fold_records(log.drop("period", "batch").join(late, "message_id", "left_semi")))
        records = stored(records.unionByName(state.join(messages, "message_id", "left_anti")))
        target = f"{paths.records}/version={batch_id}"
        records.withColumn("period", period).write.mode("overwrite").partitionBy("period").parquet(target)
        versions |= {r[0]: batch_id for r in records.select(period).distinct().collect()}
        last = max(x for x in (last_seq, newest, -1) if x is not None)
        rows = [(p, v, last) for p, v in versions.items()] or [(None, None, last)]
        spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("overwrite").parquet(f"{paths.versions}/batch={batch_id}")

    return _run(_source(spark, events, "feedback_events"), handle, paths.checkpoint, until_done)


def read_records(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The feedback records after the last whole batch."""
    versions, _ = _versions(spark, paths)
    return _records_of(spark, paths, versions)


# Guild configuration --------------------------------------------------------

def run_config_stream(spark: SparkSession, commands: Source, defaults: DefaultConfig, paths: StreamPaths,
                      until_done: bool = True):
    """Keep guild configurations current from the command log stream by bucket upserts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("_bucket", bucket_of("guild_id")).persist()
        try:
            b.write.mode("append").partitionBy("_bucket").parquet(paths.log)
            touched = [r["_bucket"] for r in b.select("_bucket").distinct().collect()]
        finally:
            b.unpersist()
        if not touched:
            return
        log = spark.read.parquet(paths.log).where(F.col("_bucket").isin(touched)).drop("_bucket")
        cfg = fold_guild_commands(log, defaults).withColumn("_bucket", bucket_of("guild_id"))
        _upsert_buckets(cfg, paths.config)

    return _run(_source(spark, commands, "guild_commands"), handle, paths.checkpoint,
                until_done)


def read_config(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.config).drop("_bucket")

