"""Streaming jobs survive a stop and restart from their checkpoint and end equal to the batch jobs."""

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from modsift.operators import feedback as fb
from modsift.operators.config import DefaultConfig, fold_guild_commands
from modsift.operators.lexicon import Lexicon
from modsift.plans import config as config_plan
from modsift.plans import detection, ingest
from modsift.plans import feedback as feedback_plan
from modsift.plans import streams
from modsift.plans.context import Inputs
from modsift.sources.tables import SCHEMAS, read_table
from modsift.sources import stored as stored_tables
from modsift.streaming import jobs
from tests.compare import spark_rows
from tests.helpers import T0, message, table
from tests.test_feedback import random_events


def _chunks(path, parts):
    t = pq.read_table(path)
    step = -(-t.num_rows // parts)
    return [t.slice(i * step, step) for i in range(parts)]


def _multiset(df, cols):
    return Counter(spark_rows(df, cols))


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def test_detection_stream_restart(spark, base):
    src = tempfile.mkdtemp(prefix="modsift-src-")
    pieces = _chunks(f"{base}/chat_messages.parquet", 4)
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="modsift-stream-"))
    source = jobs.Source(src, "*.parquet", files_per_batch=1)
    for i in range(2):
        pq.write_table(pieces[i], os.path.join(src, f"part-{i}.parquet"))
    jobs.run_detection_stream(spark, source, base, paths)
    # Restart: more files arrive, one of them re-delivering rows already processed.
    for i in range(2, 4):
        pq.write_table(pieces[i], os.path.join(src, f"part-{i}.parquet"))
    pq.write_table(pieces[0].slice(0, 50), os.path.join(src, "part-redelivered.parquet"))
    jobs.run_detection_stream(spark, source, base, paths)
    got = jobs.read_detections(spark, paths)
    want = detection.detect_messages(spark, base)
    cols = want.columns
    assert _multiset(got, cols) == _multiset(want, cols)
    batches = {r[0] for r in spark.read.parquet(paths.detections).select("batch").distinct().collect()}
    assert len(batches) == 5
    alerts = jobs.read_alerts(spark, paths)
    want_alerts = detection.alert_feed(spark, base)
    assert _multiset(alerts, want_alerts.columns) == _multiset(want_alerts, want_alerts.columns)
    # The candidates are events of the feedback log, each with a seq of its own.
    candidates = jobs.read_candidates(spark, paths)
    assert candidates.count() == detection.pending_candidates(spark, base).count() == fb.fold_records(candidates).count()


def test_detection_batch_joins_delete_attempts_once(spark, tmp_path):
    """Made-up messages: a scam that was delivered twice, a scam without an id and a harmless message."""
    scam = "free macbook giveaway, dm me, whatsapp"
    batch = table(spark, "chat_messages", [message(1, scam), message(1, scam), message(2, "lunch?"), message(3, scam, message_id=None)])
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    attempt = table(spark, "delete_attempts", [dict(message_id=1, attempted_at=T0, outcome="failed")])
    attempts = spark.createDataFrame(attempt.rdd.map(seen), attempt.schema)
    phrases = [("high_value_item", "macbook"), ("giveaway_language", "giveaway"), ("free_offer", "free"), ("dm_request", "dm me")]
    lexicon = Lexicon.from_table(table(spark, "phrase_lexicon", [
        dict(phrase_id=k, category=c, phrase=p) for k, (c, p) in enumerate(phrases)]))
    defaults = DefaultConfig.from_settings(spark, table(spark, "bot_settings", [
        dict(setting_key="MOD_REVIEW_CHANNEL_ID", setting_value="99")]))
    config = fold_guild_commands(table(spark, "guild_commands", []), defaults)
    paths = jobs.StreamPaths(str(tmp_path))
    handle = jobs.detection_handler(spark, paths, table(spark, "guild_members", []), config, defaults, lexicon, attempts)
    handle(batch, 0)
    assert read.value == 1
    assert {r["message_id"]: r["action"] for r in spark.read.parquet(paths.detections).collect()} == {
        None: "delete", 1: "delete", 2: "allow"}
    candidates = spark.read.parquet(paths.candidates).collect()
    assert [(r["message_id"], r["seq"], r["event_ts"], r["text"]) for r in candidates] == [(1, 1, T0, scam)]
    assert {r["message_id"]: r["action_taken"] for r in spark.read.parquet(paths.alerts).collect()} == {None: "deleted", 1: "delete_failed"}
    # Messages are compared when there is a second batch, not before.
    readers = (jobs.read_detections, jobs.read_candidates, jobs.read_alerts)
    before = [read(spark, paths) for read in readers]
    assert not any("Exchange" in rows._jdf.queryExecution().executedPlan().toString() for rows in before)
    before = [_multiset(rows, rows.columns) for rows in before]
    handle(batch, 1)
    assert [_multiset(rows, rows.columns) for rows in (read(spark, paths) for read in readers)] == before


def test_feedback_stream_over_many_batches(spark, tmp_path):
    """Ten batches of made-up events over two periods: merged, repeated and late ones; no stored table stays behind."""
    events = [e | {"message_id": e["message_id"] + ((e["message_id"] % 2) << jobs.PERIOD_BITS)} for e in random_events(9, 400)]
    source, paths = jobs.Source(str(tmp_path / "in"), "*.parquet", files_per_batch=1), jobs.StreamPaths(str(tmp_path / "out"))
    late, parts = events[35:40], [events[k:k + 40] for k in range(0, len(events), 40)]
    parts[0] = parts[0][:35]
    parts[4] += late + events[90:100]
    seen = []
    for k, part in enumerate(parts):
        seen += part
        table(spark, "feedback_events", part).coalesce(1).write.mode("append").parquet(source.folder)
        if k in (1, 4, 5, len(parts) - 1):
            stored = len(stored_tables._written)
            jobs.run_feedback_stream(spark, source, paths)
            assert len(stored_tables._written) == stored
            want = fb.fold_records(table(spark, "feedback_events", seen))
            assert _multiset(jobs.read_records(spark, paths), fb.RECORD_COLUMNS) == _multiset(want, fb.RECORD_COLUMNS)
    # A batch that failed before its versions were listed is repeated from the state before it.
    last = spark.read.parquet(paths.versions).agg(F.max("batch")).first()[0]
    assert last == len(parts) - 1
    versions, _ = jobs._versions(spark, paths, last - 1)
    assert set(versions) == {0, 1}


def test_feedback_and_config_streams_restart(spark, base):
    for table_name, runner, reader, batch_rows in [
        ("feedback_events", jobs.run_feedback_stream, jobs.read_records,
         lambda: fb.fold_records(Inputs(spark, base).tables.feedback_events)),
        ("guild_commands", None, jobs.read_config, lambda: config_plan.guild_config(spark, base)),
    ]:
        src = tempfile.mkdtemp(prefix="modsift-src-")
        pieces = _chunks(f"{base}/{table_name}.parquet", 3)
        paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="modsift-stream-"))
        source = jobs.Source(src, "*.parquet", files_per_batch=1)
        defaults = Inputs(spark, base).defaults

        def run():
            if runner is None:
                jobs.run_config_stream(spark, source, defaults, paths)
            else:
                runner(spark, source, paths)

        pq.write_table(pieces[0], os.path.join(src, "part-0.parquet"))
        run()
        pq.write_table(pieces[1], os.path.join(src, "part-1.parquet"))
        pq.write_table(pieces[2], os.path.join(src, "part-2.parquet"))
        pq.write_table(pieces[1].slice(0, 20), os.path.join(src, "part-again.parquet"))
        run()
        got = reader(spark, paths)
        want = batch_rows()
        cols = got.columns
        assert _multiset(got, cols) == _multiset(want.select(*cols), cols), table_name


def test_streams_read_a_table_of_several_files(spark, base, tmp_path):
    folder = str(tmp_path / "tables")
    for name in SCHEMAS:
        read_table(spark, base, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    got = streams.stream_guild_config(spark, folder)
    want = config_plan.guild_config(spark, folder)
    assert got.count() == want.select("guild_id").distinct().count() > 0
    assert streams.stream_feedback_records(spark, folder).count() == feedback_plan.feedback_records(spark, folder).count() > 0


def test_ingest_is_idempotent_and_quarantines(spark, tmp_path):
    # Raw deliveries made up for the test: a repeated delivery and rows missing required fields.
    raw = table(spark, "chat_messages", [message(1, "hi"), message(1, "hi"), message(2, "yo", channel_id=None),
                                         message(3, "ok", created_at=None), message(4, "hey")])
    src = str(tmp_path / "in")
    raw.write.parquet(f"{src}/chat_messages.parquet")
    out = str(tmp_path / "out")
    ingest.write_ingested(spark, src, out)
    ingest.write_ingested(spark, src, out)
    msgs = spark.read.parquet(f"{out}/messages")
    assert sorted(r["message_id"] for r in msgs.collect()) == [1, 4]
    assert "created_date" in msgs.columns
    rejects = {r["message_id"]: r["reject_reason"] for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert rejects == {2: "missing_channel_id", 3: "missing_created_at"}
