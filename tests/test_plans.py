"""Plan shapes that the jobs rely on for scale (checked with AQE off so the full physical plan is visible)."""

import pytest
from pyspark.sql import functions as F

from modsift.operators.config import DefaultConfig, fold_guild_commands, with_guild_config
from modsift.plans import detection, messages, templates
from modsift.sources.stored import stored
from tests.helpers import table


@pytest.fixture()
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _nodes(plan):
    out = []

    def walk(node, inside_codegen):
        name = node.nodeName()
        here = inside_codegen or name.startswith("WholeStageCodegen")
        if name == "InputAdapter":
            here = False
        out.append((name, here, node.toString()))
        kids = node.children()
        for i in range(kids.size()):
            walk(kids.apply(i), here)

    walk(plan, False)
    return out


def test_screen_filter_stays_above_fence(no_aqe, data_root):
    df = messages.rule_score(no_aqe, f"{data_root}/sf0.001")
    names = [n for n, _, _ in _nodes(df._jdf.queryExecution().optimizedPlan())]
    assert "Generate" in names and names.index("Filter") < names.index("Generate")


def test_signal_projection_in_codegen(no_aqe, data_root):
    df = messages.rule_score(no_aqe, f"{data_root}/sf0.001")
    projects = [inside for name, inside, _ in _nodes(df._jdf.queryExecution().executedPlan()) if name == "Project"]
    assert len(projects) >= 3 and all(projects)


def test_detection_scan_pruned_and_no_cartesian(no_aqe, data_root):
    df = detection.detect_messages(no_aqe, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    scans = [t for n, _, t in _nodes(df._jdf.queryExecution().executedPlan()) if n.startswith("Scan")]
    chat = [t for t in scans if "author_created_at" in t]
    assert chat and all("attachment_count" not in t and "received_at" not in t for t in chat)


SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


def test_guild_with_half_of_all_messages_is_split(spark):
    defaults = DefaultConfig.from_settings(spark, table(spark, "bot_settings", []))
    commands = table(spark, "guild_commands", [
        {"seq": g, "guild_id": g, "command": "mode", "option_mode": "protect"} for g in range(1, 40)])
    msgs = spark.range(0, 40_000, 1, 8).select(
        F.col("id").alias("message_id"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 40).alias("guild_id"))
    before = {k: spark.conf.get(k, None) for k in SPLIT_EARLY}
    try:
        for k, v in SPLIT_EARLY.items():
            spark.conf.set(k, v)
        joined = with_guild_config(msgs, stored(fold_guild_commands(commands, defaults)), defaults)
        assert len(joined.collect()) == 40_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
