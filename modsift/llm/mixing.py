"""Mix sources to target weights by Pareto order sampling.

A source's target divided by its size is the number of copies each of its
words should give on average.  The whole part is certain for every document;
one more copy of some documents gives the words still missing.  A document's
chance of that copy falls slowly with its length, so that more documents
share in it, and adds up to the missing words over the source; a document that
all others together can't make up for is certain.  Documents are
ranked by random odds divided by the odds of their chance, and taken in this
order as long as they fit.  Those that don't fit are set aside, and the rest goes on
until hardly anything is missing.  One further document, the one that fits the
remaining gap best, closes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modsift.operators.ordered import running_total
from modsift.sources.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
SHORTER = 0.25  # how fast chances fall with length: half for 16 times the words
NEAR = 0.002  # share of its target that a source may miss before its last document


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Targets per source from (source, source_size): ``share`` of all words dealt by weight, capped.

    Weights repeat over the sources in code-point order, null last.  No target
    exceeds ``most`` times its source; what a cap leaves goes to the others by
    weight.  One row per source, so the single-task windows here stay small.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("_full", "_pos").rowsBetween(Window.unboundedPreceding, -1)
    rows = sizes.withColumn("_pos", F.row_number().over(by_name))
    rows = rows.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  ((F.col("_pos") - 1) % len(weights) + 1).cast("int")).cast("double"))
    rows = rows.withColumn("_cap", most * F.col("source_size")).withColumn("_full", F.col("_cap") / F.col("_weight"))
    # If every source that fills up earlier is capped, the others share the rest at this level per unit of weight.
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_cap").over(by_cap), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(by_cap), F.lit(0.0)))
    rows = rows.withColumn("_level", level)
    fits = F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_pos", "_level"))
    rows = rows.withColumn("_level", F.min(fits).over(everything)["_level"])
    return rows.select("source", "source_size", "_pos", F.least("_cap", F.coalesce(
        F.col("_level") * F.col("_weight"), F.col("_cap"))).alias("target"))


def _odds(p: Column) -> Column:
    return p / (1 - p)


def chance_scales(sizes: DataFrame) -> DataFrame:
    """(_pos, _scale): a document's chance is ``_scale / size ** SHORTER``, or 1, so that a source gives its missing words.

    ``sizes`` has the number of documents of each size, and the source's ``_missing`` words.
    """
    smaller = Window.partitionBy("_pos").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    others = Window.partitionBy("_pos").orderBy("size").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    certain = F.coalesce(F.sum(F.col("count") * F.col("size")).over(smaller), F.lit(0))
    # If all smaller documents are certain, the others give what is left at this scale.
    scale = (F.col("_missing") - certain) / F.sum(F.col("count") * F.pow("size", F.lit(1 - SHORTER))).over(others)
    return sizes.withColumn("_scale", scale).groupBy("_pos").agg(
        F.min_by("_scale", F.when(F.col("_scale") < F.pow("size", F.lit(SHORTER)), F.col("size"))).alias("_scale"))


def _uniform(*seeds: Column | str) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 11) + 0.5) / float(1 << 53)


def _filled(rows: DataFrame, gaps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``_row`` of the documents taken in the order of their ranks, and the words that each source misses then."""
    taken = rows.select("_row").limit(0)
    left = rows.select("_pos", "_row", "size", "_rank")
    while True:
        short = gaps.where((F.col("_gap") >= 1) & (F.col("_gap") > NEAR * F.col("target")))
        fitting = left.join(short.select("_pos", "_gap"), "_pos").where((F.col("size") > 0) & (F.col("size") <= F.col("_gap")))
        ranked = running_total(fitting, [F.col("_pos"), F.col("_rank"), F.col("_row")], F.col("size"), "_sum")
        earlier = Window.orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
        starts = stored(fitting.groupBy("_pos").agg(F.sum("size").alias("_words")).select(
            "_pos", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start")))
        ranked = stored(ranked.join(starts, "_pos").withColumn("_in", F.col("_sum") - F.col("_start") <= F.col("_gap")))
        now = ranked.where("_in")
        if now.isEmpty():
            return taken, gaps
        taken = taken.unionByName(now.select("_row"))
        filled = now.groupBy("_pos").agg(F.sum("size").alias("_now"))
        gaps = stored(gaps.join(filled, "_pos", "left").select(
            "_pos", "target", (F.col("_gap") - F.coalesce("_now", F.lit(0))).alias("_gap")))
        left = ranked.where("NOT _in").select(*left.columns)


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", keep: list[str] | None = None) -> DataFrame:
    """One row per document: id, ``size`` in words, ``source_size``, ``target``, ``chance``, ``copies`` and ``taken`` words.

    ``chance`` is that of a copy more than the whole ones.  A null text has no
    words; a null source is a source of its own.  The draw depends on ``seed``
    and the ids alone, so reruns agree.  Repeated rows are drawn as separate
    documents.  Whole documents are taken, never parts.  Columns named in
    ``keep`` are passed on.
    """
    keep = keep or []
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("_row"), *keep,
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")))
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    copies = F.coalesce(F.col("target") / F.col("source_size"), F.lit(0.0))
    # Rounding keeps a ratio that is whole but for the last bits from giving a copy too few.
    sources = stored(sources.withColumn("_whole", F.floor(copies + 1e-9))
                     .withColumn("_missing", F.greatest(F.col("target") - F.col("_whole") * F.col("source_size"), F.lit(0.0)))
                     .withColumnRenamed("source", "_source"))
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "source")

    rows = rows.withColumn("_needed", F.col("source_size") - F.col("size") < F.col("_missing"))
    sizes = rows.where("size > 0").groupBy("_pos", "_missing", "_needed", "size").count()
    given = F.sum(F.when(F.col("_needed"), F.col("count") * F.col("size")).otherwise(0)).over(Window.partitionBy("_pos"))
    scales = stored(chance_scales(sizes.withColumn("_missing", F.greatest(F.col("_missing") - given, F.lit(0.0))).where("NOT _needed")))
    chance = F.when(F.col("_needed"), 1.0).when(F.col("size") > 0, F.least(F.lit(1.0), F.coalesce(F.col("_scale") / F.pow("size", F.lit(SHORTER)), F.lit(1.0))))
    draw = _uniform("doc_id", F.lit(seed))
    odds = _odds(draw) / _odds(F.greatest(F.least("chance", F.lit(1 - 1e-9)), F.lit(1e-12)))
    rows = stored(rows.join(scales, "_pos", "left").withColumn("chance", F.coalesce(chance, F.lit(0.0)))
                  .withColumn("_rank", F.when(F.col("_needed"), -draw).otherwise(odds)))

    taken, gaps = _filled(rows, sources.select("_pos", "target", F.col("_missing").alias("_gap")))
    taken = stored(taken.withColumnRenamed("_row", "_taken"))
    rows = rows.join(taken, F.col("_row") == F.col("_taken"), "left")
    near = F.abs(F.col("size") - F.col("_gap"))
    closing = stored(rows.where("_taken IS NULL AND size > 0").join(gaps, ["_pos", "target"]).where(near < F.col("_gap")).groupBy("_pos").agg(
        F.min(F.struct(near, "_rank", "_row"))["_row"].alias("_closing")).drop("_pos"))
    copies = (F.col("_whole") + F.when(F.coalesce("_taken", "_closing").isNotNull(), 1).otherwise(0)).cast("int")
    return rows.join(closing, F.col("_row") == F.col("_closing"), "left").withColumn("copies", copies).select(
        *keep, "doc_id", "size", "source_size", "target", "chance", "copies", (F.col("copies") * F.col("size")).alias("taken"))
