"""Training-data jobs over the tables of a folder, each with its production parameters.

Every function takes (spark, folder) and returns the whole result for the
whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modsift.llm import chat, jaccard, line_quality, mixing, neighbours, packing, quality, search, shards, spans, spelling, surrogates, url_rules

SHARDS = 24
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
SITE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
GOOD_SCORE = 0.7
TOKENIZER, END_ID = "word_bpe_49k.json", 2
# Words in host names that mark sites of no use for training.
HOST_WORDS = ["adult", "casino", "farm", "pills", "porn", "spam", "torrent", "warez"]


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents over 24 shards of nearly equal bytes, equal texts together."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return shards.shard_by_bytes(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources 5 : 2 : 1 to one and a half times all words, no document more than twice."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, share=1.5, most=2.0)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the base and noise rules."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    measured = quality.first_broken_rule(docs, quality.noise_rules(text)).select(
        "doc_id", quality.n_words(text).alias("n_words"), quality.word_chars(text).alias("word_chars"),
        quality.n_symbols(text).alias("n_symbols"), quality.n_dup_lines(text).alias("n_dup_lines"),
        quality.n_repeat_words(text).alias("n_repeat_words"), "broken_rule")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed) \
        .withColumn("kept", ~F.col("base_failed") & F.col("broken_rule").isNull())


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Digests of every conversation in (conv_id, turn, role, text), read back from its formatted training text."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    chains = rows.select(F.col("conv_id").alias("tree"), place.alias("node"), "role", "text").select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))
    out = chat.format_conversations(chains).withColumns({
        "_turns": chat.parsed_turns(F.col("formatted")),
        "_loss": F.array_join(chat.loss_texts(F.col("formatted"), F.col("loss_spans")), "")})
    told = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        F.col("tree").alias("conv_id"), F.size("_turns").cast("bigint").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"), F.length("_loss").cast("bigint").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page: by the site rules, or else by unwanted words in its host name."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    rules = [url_rules.site_rule(r, a) for r, a in SITE_RULES] + [url_rules.word_rule(w, "block") for w in HOST_WORDS]
    return url_rules.judge_urls(pages, rules).select(
        "page_id", "host", "path", F.when(F.col("tier") == 1, F.col("rule")).alias("rule"), "verdict",
        F.when(F.col("tier") == 0, F.col("rule")).alias("host_word"))


def remove_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 or more words that an earlier document holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return spans.remove_repeated_spans(docs, window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 4096-token sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return packing.pack(packing.tokenised_pieces(docs, tokenizer_path(), END_ID))


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates, and how many each had."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key())


def surrogate_key() -> bytes:
    """The key of all surrogates: SURROGATE_KEY, or a fixed one so that trial runs agree."""
    return os.environ.get("SURROGATE_KEY", "not a secret").encode()


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: sets of 4-word shingles that agree by 85 percent or more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return jaccard.link_similar(docs, shingle=4, percent=85)


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that answer each benchmark item best."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return search.search(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), k=20)


def variant_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of 6 or more letters that occur 5 times or more, each with its more frequent spelling.

    One running word in 199, chosen by document and word, loses a letter first:
    misspellings of a known rate, to measure the grouping by.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return spelling.spelling_groups(spelling.counted_words(docs, misspelt=199))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document; a quarter of the labels, chosen by id, is never learnt from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    field = line_quality.fit_lines(docs, labels.where(~held_out))
    return line_quality.score_documents(docs, field).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
