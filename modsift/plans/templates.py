"""Known-scam-template jobs: catalog, word-bounded n-grams and best-template similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.operators import similarity as sim
from modsift.operators.approx_similarity import approximate_best_template
from modsift.plans.context import Inputs


def template_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Templates with their order index and normalised text."""
    return sim.template_catalog(Inputs(spark, base_dir).tables.scam_templates)


def char_wb_ngrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-bounded character 3..5-grams with counts of every normalised message and template."""
    ctx = Inputs(spark, base_dir)
    temps = sim.template_catalog(ctx.tables.scam_templates).withColumn("template_idx", F.col("template_idx").cast("bigint"))
    counts = [("message", "message_id", sim.row_ngram_counts(ctx.normalized_messages(), "message_id")),
              ("template", "template_idx", sim.ngram_counts(temps, "template_idx"))]
    msgs, known = (c.select(F.lit(source).alias("source"), F.col(key).alias("doc_id"), "ngram", "count") for source, key, c in counts)
    return msgs.unionByName(known)


def template_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's most similar known scam template (exact per-message TF-IDF cosine)."""
    ctx = Inputs(spark, base_dir)
    index = sim.TemplateIndex(ctx.tables.scam_templates)
    return sim.best_template(ctx.messages(["message_id", "content"]), index)


def template_match_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-template similarity by a narrow, shuffle-free plan with hashed n-gram features."""
    ctx = Inputs(spark, base_dir)
    return approximate_best_template(ctx.messages(["message_id", "content"]), ctx.tables.scam_templates)
