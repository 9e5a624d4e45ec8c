"""Training-data jobs over the upstream labelled corpus (and confirmed feedback)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.functions.text import dedup_key as dedup_key_col, is_blank
from modsift.operators import dataset as ds
from modsift.operators import feedback as fb
from modsift.operators import features as ft
from modsift.plans.context import Inputs
from modsift.sources.files import load_labelled_files
from modsift.sources.tables import table_path

STANDARD_COLUMNS = ["row_id", "text", "label", *ds.METADATA_COLUMNS]


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).tables.labelled_messages


def load_labelled_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """All source splits of the labelled corpus in the standard training layout (label still raw text)."""
    return ds.standardize(_labelled(spark, base_dir))


def import_labelled_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load a folder of published CSV files, write them as the labelled table of ``out_dir``, and return its rows with binary labels.

    The dataset jobs read the table when they are given ``out_dir``.
    """
    load_labelled_files(spark, folder).write.mode("overwrite").parquet(table_path(out_dir, "labelled_messages"))
    written = _labelled(spark, out_dir)
    return ds.standardize(written).withColumn("label", ds.label_to_binary(F.col("label")))


def label_to_binary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upstream label spellings mapped to 0/1 (null when unmapped)."""
    return _labelled(spark, base_dir).select("row_id", ds.label_to_binary(F.col("lable")).alias("binary_label"))


def clean_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with text, a mapped label and non-blank text (duplicates kept)."""
    return ds.clean(ds.standardize(_labelled(spark, base_dir)))


def dedup_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate-detection key of each training text."""
    return _labelled(spark, base_dir).select("row_id", dedup_key_col(F.col("msg_content")).alias("dedup_key"))


def _deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    return ds.dedup_first(ds.clean(ds.standardize(_labelled(spark, base_dir))))


def dedup_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows without duplicate texts, keeping the first in row order."""
    return _deduped(spark, base_dir)


def dataset_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and class balance of the prepared training set."""
    raw = _labelled(spark, base_dir)
    cleaned = ds.clean(ds.standardize(raw))
    return ds.dataset_stats(raw, cleaned, ds.dedup_first(cleaned))


def _split(spark: SparkSession, base_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    return ds.stratified_split(_deduped(spark, base_dir), seed)


def stratified_split(spark: SparkSession, base_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """Train / validation / test assignment of every prepared row (70/15/15, class shares kept)."""
    return _split(spark, base_dir, seed).select("row_id", "label", "split")


def downsample_train(spark: SparkSession, base_dir: str, strategy: str = "downsample", ratio: int = 3,
                     seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """Training rows after imbalance handling (default: three negatives per positive)."""
    train = _split(spark, base_dir, seed).where(F.col("split") == "train")
    return ds.downsample(train, strategy, ratio, seed).select("row_id", "label")


def split_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per class in each split."""
    return _split(spark, base_dir).groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))


def prepare_training_dataset(spark: SparkSession, base_dir: str, seed: int = ds.DEFAULT_SEED) -> DataFrame:
    """Prepared rows (standard columns, label as int) with their split."""
    return _split(spark, base_dir, seed).select(*STANDARD_COLUMNS, "split")


def write_prepared_dataset(spark: SparkSession, base_dir: str, out_dir: str, seed: int = ds.DEFAULT_SEED) -> dict:
    """Write train, validation and test as separate parquet folders and the statistics as JSON.

    Returns the statistics row as a dict.  Output folders are overwritten, so
    a rerun after a failure leaves one consistent copy.
    """
    prepared = prepare_training_dataset(spark, base_dir, seed)
    for split in ds.SPLITS:
        prepared.where(F.col("split") == split).drop("split").write.mode("overwrite").parquet(f"{out_dir}/{split}")
    stats = dataset_stats(spark, base_dir)
    stats.coalesce(1).write.mode("overwrite").json(f"{out_dir}/dataset_stats")
    return json.loads(stats.toJSON().first())


def feedback_augmented_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus rows followed by confirmed feedback rows, deduplicated keeping the first (corpus first)."""
    t = Inputs(spark, base_dir).tables
    corpus = ds.clean(ds.standardize(t.labelled_messages)).select(
        F.lit("corpus").alias("source"), F.col("row_id").alias("origin_id"), "text", "label",
        F.lit(0).alias("_source_rank"))
    feedback = fb.training_export(fb.fold_records(t.feedback_events)).select(
        F.lit("feedback").alias("source"), F.col("id").alias("origin_id"), "text", "label",
        F.lit(1).alias("_source_rank"))
    rows = corpus.unionByName(feedback).where(~is_blank(F.col("text")))
    digest = F.sha2(dedup_key_col(F.col("text")), 256)
    firsts = rows.select(digest.alias("_k"), F.struct("_source_rank", "origin_id").alias("_o")) \
        .groupBy("_k").agg(F.min("_o").alias("_o")).select("_o._source_rank", "_o.origin_id")
    return rows.join(firsts, ["_source_rank", "origin_id"], "left_semi").select("source", "origin_id", "text", "label")


def training_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared rows as model input: text never null, metadata as doubles."""
    return ft.training_frame(_deduped(spark, base_dir))


def _frame_and_split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    split = _split(spark, base_dir)
    frame = ft.training_frame(split.drop("split")).join(split.select("row_id", "split"), "row_id")
    return frame, frame.where(F.col("split") == "train")


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights N / (2 N_c) over the training split."""
    train = _split(spark, base_dir).where(F.col("split") == "train")
    n = sum(ds.class_counts(train).values())
    per = train.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return per.select("label", "rows", (F.lit(float(n)) / (F.lit(2.0) * F.col("rows"))).alias("weight"))


def _metadata_scaled(spark: SparkSession, base_dir: str, approximate: bool) -> DataFrame:
    frame, train = _frame_and_split(spark, base_dir)
    feats = ft.metadata_columns(frame)
    medians = ft.approx_medians(train, feats) if approximate else ft.exact_medians(train, feats)
    scales = ft.population_scales(train, medians)
    return ft.scaled_long(frame, medians, scales)


def metadata_scaled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata imputed with the exact train median and divided by the population std, per row and feature."""
    return _metadata_scaled(spark, base_dir, approximate=False)


def metadata_scaled_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """As metadata_scaled with an approximate (bounded-memory, one-pass) median."""
    return _metadata_scaled(spark, base_dir, approximate=True)


def word_ngrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word 1- and 2-grams per training row with counts."""
    return ft.gram_counts(ft.word_gram_rows(ft.spread(ft.training_frame(_deduped(spark, base_dir)))))


def char_ngrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Character 3- to 5-grams per training row with counts."""
    return ft.gram_counts(ft.char_gram_rows(ft.spread(ft.training_frame(_deduped(spark, base_dir)))))


def corpus_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF weights of word and char n-grams, fitted on the training split, unit length per row and block."""
    frame, train = _frame_and_split(spark, base_dir)
    counts = ft.block_counts(frame)
    n_train = train.count()
    idf = ft.fit_idf(counts, train.select("row_id"), n_train)
    return ft.tfidf(counts, idf)
