"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a new table of documents,
the last one the pieces of its sequences.  ``run`` applies them in turn, each on
all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.llm import jaccard, mixing, packing, quality, queries, surrogates
from modsift.sources.stored import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no quality rule."""
    text = F.coalesce("text", F.lit(""))
    judged = quality.first_broken_rule(docs, quality.base_rules(text) | quality.noise_rules(text), "_broken_rule")
    return judged.where("_broken_rule IS NULL").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its 5-word shingles: the first row.

    Rows are told apart by number, so ids may be null or repeated.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    linked = jaccard.link_similar(rows, shingle=5, percent=80, id_col="_row")
    repeats = stored(linked.where("doc_id != component_id").select(F.col("doc_id").alias("_row")))
    return rows.join(repeats, "_row", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data and secrets replaced by surrogates, and ``n_chars`` counted anew where there is one."""
    hidden = surrogates.replace_personal_data(docs, queries.surrogate_key(), count_col="_replaced")
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden.select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice.  Repeated rows are drawn one by one."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    mixed = mixing.mix_sources(rows.withColumnRenamed("_row", "_place"), queries.SOURCE_WEIGHTS, share=1.5, most=2.0, keep=["_place"])
    copies = mixed.where("copies > 0").select(F.col("_place").alias("_row"), F.col("copies").alias("_copies"))
    return rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 4096 tokens."""
    return packing.pack(packing.tokenised_pieces(docs, queries.tokenizer_path(), queries.END_ID))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_similar),
    ("personal_data", hide_personal_data),
    ("mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
