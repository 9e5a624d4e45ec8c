"""Training-data preparation: standard layout, label mapping, cleaning,
duplicate removal, stratified split, negative downsampling and statistics.

Row order is meaningful ("keep the first copy"), so every frame carries the
stable ``row_id``; random choices are replaced by ranks of
``md5(seed:row_id)``, which depend only on seed and data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from modsift.functions.text import dedup_key, is_blank, strip_ws
from modsift.operators.ordered import global_rank

REQUIRED_SOURCE = {"lable": "label", "msg_content": "text"}
METADATA_COLUMNS = [
    "msg_timestamp", "usr_joined_at", "time_since_join", "message_length", "word_count",
    "has_link", "has_mention", "num_roles",
]
# Metadata the classifier reads as numbers.
NUMERIC_METADATA = ["time_since_join", "message_length", "word_count", "has_link", "has_mention", "num_roles"]

# Upstream label spellings (trimmed, lower-cased) read as scam / not scam.
POSITIVE_LABELS = ["1", "true", "yes", "y", "scam", "phishing", "phish", "malicious"]
NEGATIVE_LABELS = ["0", "false", "no", "n", "not scam", "not_scam", "safe", "ham", "benign", "normal"]

SPLITS = ("train", "validation", "test")
TRAIN_SHARE = 0.70
DEFAULT_SEED = 42


class MissingColumns(ValueError):
    pass


def number_label(number: Column) -> Column:
    """A label given as a number, as text: '1' or '0' by its whole part, null for all others."""
    whole = F.when(F.abs(number) < 2, F.floor(F.abs(number)))
    return F.when(whole == 0, "0").when((whole == 1) & (number > 0), "1")


def standardize(raw: DataFrame) -> DataFrame:
    """row_id, text, label (raw), then whichever metadata columns exist, in fixed order."""
    missing = [c for c in REQUIRED_SOURCE if c not in raw.columns]
    if missing:
        raise MissingColumns(f"labelled data lacks required columns: {missing}")
    meta = [c for c in METADATA_COLUMNS if c in raw.columns]
    label = F.col("lable")
    if isinstance(raw.schema["lable"].dataType, NumericType):
        label = number_label(label)
    return raw.select("row_id", F.col("msg_content").alias("text"), label.alias("label"), *meta)


def label_to_binary(label: Column) -> Column:
    """1 / 0 for known spellings (case and outer blanks ignored), else null."""
    v = F.lower(strip_ws(label.cast("string")))
    return F.when(v.isin(POSITIVE_LABELS), 1).when(v.isin(NEGATIVE_LABELS), 0).cast("int")


def clean(standard: DataFrame) -> DataFrame:
    """Rows with text, a mapped label and non-blank text; label as int."""
    b = label_to_binary(F.col("label"))
    kept = standard.where(F.col("text").isNotNull() & b.isNotNull() & ~is_blank(F.col("text")))
    return kept.withColumn("label", label_to_binary(F.col("label")))


def dedup_first(rows: DataFrame, order_col: str = "row_id", text_col: str = "text") -> DataFrame:
    """One row per duplicate key: the one with the smallest ``order_col``.

    Only (key digest, id) pairs are shuffled and aggregated (map-side
    combined, so one text copied a million times is one row per task), then
    the winners are kept with a semi join on the id.  The key is compared by
    its SHA-256 digest.
    """
    digest = F.sha2(dedup_key(F.col(text_col)), 256)
    firsts = rows.select(digest.alias("_k"), F.col(order_col)).groupBy("_k").agg(F.min(order_col).alias(order_col))
    return rows.join(firsts.select(order_col), order_col, "left_semi")


def seeded_hash(seed: int, id_col: str = "row_id") -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def _largest_remainder(total: int, counts: dict[int, int]) -> dict[int, int]:
    """Integer shares of ``total`` proportional to ``counts``: floors, then +1 by largest remainder."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    exact = {k: total * c / n for k, c in counts.items()}
    alloc = {k: int(v) for k, v in exact.items()}
    left = total - sum(alloc.values())
    for k in sorted(counts, key=lambda k: (-(exact[k] - alloc[k]), k))[:left]:
        alloc[k] += 1
    return alloc


def split_sizes(counts: dict[int, int], train_share: float = TRAIN_SHARE) -> dict[int, tuple[int, int]]:
    """Per class (train, validation) sizes; test takes the rest."""
    small = [k for k, c in counts.items() if c < 2]
    if small:
        raise ValueError(f"classes with fewer than 2 rows cannot be stratified: {small}")
    n = sum(counts.values())
    n_train = int(n * train_share + 1e-9)
    train = _largest_remainder(n_train, counts)
    hold = {k: counts[k] - train[k] for k in counts}
    val = _largest_remainder((n - n_train) // 2, hold)
    return {k: (train[k], val[k]) for k in counts}


def class_counts(rows: DataFrame, label_col: str = "label") -> dict[int, int]:
    """Rows per class; the label domain is small and bounded (a guard rejects more than 16 classes)."""
    got = rows.groupBy(label_col).count().take(17)
    if len(got) > 16:
        raise ValueError("too many classes for a stratified split")
    return {r[label_col]: r["count"] for r in got}


def stratified_split(rows: DataFrame, seed: int = DEFAULT_SEED, label_col: str = "label") -> DataFrame:
    """``rows`` plus ``split``: exact 70/15/15 sizes with class shares kept (largest remainder).

    Rows are ranked within their class by ``md5(seed:row_id)`` with a
    distributed rank; the first ``train_c`` go to train, the next ``val_c``
    to validation, the rest to test.
    """
    counts = class_counts(rows, label_col)
    sizes = split_sizes(counts)
    labels = sorted(counts)
    offset, acc = {}, 0
    for k in labels:
        offset[k], acc = acc, acc + counts[k]
    ranked = global_rank(rows.withColumn("_h", seeded_hash(seed)),
                         [F.col(label_col), F.col("_h"), F.col("row_id")], "_rank")
    off = F.lit(None).cast("bigint")
    tr = F.lit(None).cast("bigint")
    va = F.lit(None).cast("bigint")
    for k in labels:
        hit = F.col(label_col) == F.lit(k)
        off = F.when(hit, F.lit(offset[k])).otherwise(off)
        tr = F.when(hit, F.lit(sizes[k][0])).otherwise(tr)
        va = F.when(hit, F.lit(sizes[k][1])).otherwise(va)
    within = F.col("_rank") - off
    split = F.when(within <= tr, "train").when(within <= tr + va, "validation").otherwise("test")
    return ranked.withColumn("split", split).drop("_h", "_rank")


IMBALANCE_STRATEGIES = ("none", "downsample")


def downsample(train: DataFrame, strategy: str = "none", ratio: int | None = None, seed: int = DEFAULT_SEED,
               label_col: str = "label") -> DataFrame:
    """All positives plus min(negatives, positives x ratio) negatives chosen by seeded hash rank."""
    if strategy not in IMBALANCE_STRATEGIES:
        raise ValueError(f"unknown imbalance strategy: {strategy}")
    if strategy == "none":
        return train
    if ratio is None or int(ratio) != ratio or ratio <= 0:
        raise ValueError("negative_positive_ratio must be a positive integer")
    counts = class_counts(train, label_col)
    keep = min(counts.get(0, 0), counts.get(1, 0) * int(ratio))
    neg = global_rank(train.where(F.col(label_col) == 0).withColumn("_h", seeded_hash(seed)),
                      [F.col("_h"), F.col("row_id")], "_rank")
    chosen = neg.where(F.col("_rank") <= keep).drop("_h", "_rank")
    return train.where(F.col(label_col) == 1).unionByName(chosen)


def dataset_stats(before: DataFrame, cleaned: DataFrame, deduped: DataFrame) -> DataFrame:
    """One row: counts before/after, duplicates removed, class counts and percentages (4 decimals).

    The three inputs are tagged and unioned so that one aggregate counts them all.
    """
    tagged = (
        before.select(F.lit("before").alias("_stage"), F.lit(None).cast("int").alias("label"))
        .unionByName(cleaned.select(F.lit("clean").alias("_stage"), "label"))
        .unionByName(deduped.select(F.lit("dedup").alias("_stage"), "label"))
    )
    stage = F.col("_stage")
    s = tagged.agg(
        F.count_if(stage == "before").alias("total_rows_before_cleaning"),
        F.count_if(stage == "clean").alias("_clean"),
        F.count_if(stage == "dedup").alias("total_rows_after_cleaning"),
        F.count_if((stage == "dedup") & (F.col("label") == 1)).alias("positive_count"),
        F.count_if((stage == "dedup") & (F.col("label") == 0)).alias("negative_count"),
    )
    after = F.col("total_rows_after_cleaning")

    def pct(x: str) -> Column:
        return F.when(after == 0, F.lit(0.0)).otherwise(F.bround(F.lit(100.0) * F.col(x) / after, 4))

    return s.select(
        "total_rows_before_cleaning", "total_rows_after_cleaning",
        (F.col("_clean") - after).alias("duplicate_rows_removed"),
        "positive_count", "negative_count",
        pct("positive_count").alias("positive_percentage"), pct("negative_count").alias("negative_percentage"),
    )
