"""Training-data preparation on made-up labelled rows."""

import random

import pytest
from pyspark.sql import functions as F

from modsift.operators import dataset as ds
from modsift.operators.ordered import carry_forward, global_rank
from tests.helpers import table


def _rows(spark, labels):
    return spark.createDataFrame([(i, f"text number {i}", y) for i, y in enumerate(labels)],
                                 "row_id long, text string, label int")


def test_split_sizes_shares_and_repeatability(spark):
    rows = _rows(spark, [1] * 20 + [0] * 80)
    a = ds.stratified_split(rows, seed=42)
    counts = {(r["split"], r["label"]): r["count"] for r in a.groupBy("split", "label").count().collect()}
    assert counts == {("train", 1): 14, ("train", 0): 56, ("validation", 1): 3, ("validation", 0): 12,
                      ("test", 1): 3, ("test", 0): 12}
    same = ds.stratified_split(rows, seed=42)
    assert sorted(map(tuple, a.select("row_id", "split").collect())) == \
        sorted(map(tuple, same.select("row_id", "split").collect()))
    other = ds.stratified_split(rows, seed=7)
    assert sorted(map(tuple, a.select("row_id", "split").collect())) != \
        sorted(map(tuple, other.select("row_id", "split").collect()))
    assert a.select("row_id").distinct().count() == 100


def test_split_uneven_sizes(spark):
    rows = _rows(spark, [1] * 7 + [0] * 26)
    a = ds.stratified_split(rows)
    sizes = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert sizes == {"train": 23, "validation": 5, "test": 5}
    per = {(r["split"], r["label"]): r["count"] for r in a.groupBy("split", "label").count().collect()}
    assert per[("train", 1)] in (4, 5) and per[("train", 1)] + per[("train", 0)] == 23


def test_split_rejects_tiny_class(spark):
    with pytest.raises(ValueError):
        ds.stratified_split(_rows(spark, [1] + [0] * 10))


def test_downsample(spark):
    rows = _rows(spark, [1] * 10 + [0] * 100)
    out = ds.downsample(rows, "downsample", 3, seed=42)
    counts = {r["label"]: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts == {1: 10, 0: 30}
    assert out.select("row_id").distinct().count() == 40
    assert ds.downsample(rows, "none").count() == 110
    for bad in [("sample", 3), ("downsample", 0), ("downsample", None)]:
        with pytest.raises(ValueError):
            ds.downsample(rows, *bad)


def test_clean_dedup_and_stats(spark):
    # Made-up labelled rows: copies differing in case and blank runs, conflicting labels, junk labels.
    raw = table(spark, "labelled_messages", [
        {"row_id": 1, "source_split": "train", "lable": " Scam ", "msg_content": "Win  a PRIZE"},
        {"row_id": 2, "source_split": "train", "lable": "not scam", "msg_content": "win a prize"},
        {"row_id": 3, "source_split": "test", "lable": "maybe", "msg_content": "hello"},
        {"row_id": 4, "source_split": "test", "lable": "1.0", "msg_content": "hello"},
        {"row_id": 5, "source_split": "test", "lable": "ham", "msg_content": "   \n "},
        {"row_id": 6, "source_split": "test", "lable": "FALSE", "msg_content": None},
        {"row_id": 7, "source_split": "test", "lable": "no", "msg_content": "see you"},
        {"row_id": 8, "source_split": "train", "lable": None, "msg_content": "x"},
    ])
    cleaned = ds.clean(ds.standardize(raw))
    assert sorted(r["row_id"] for r in cleaned.collect()) == [1, 2, 7]
    deduped = ds.dedup_first(cleaned)
    assert {r["row_id"]: r["label"] for r in deduped.collect()} == {1: 1, 7: 0}
    assert ds.dedup_first(deduped).count() == 2
    s = ds.dataset_stats(raw, cleaned, deduped).first().asDict()
    assert s == {"total_rows_before_cleaning": 8, "total_rows_after_cleaning": 2, "duplicate_rows_removed": 1,
                 "positive_count": 1, "negative_count": 1, "positive_percentage": 50.0,
                 "negative_percentage": 50.0}


def test_standardize_requires_columns(spark):
    raw = spark.createDataFrame([(1, "a")], "row_id long, msg_content string")
    with pytest.raises(ds.MissingColumns):
        ds.standardize(raw)


def test_global_rank_matches_sort(spark):
    rnd = random.Random(5)
    data = [(i, rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(data, "id long, v int").repartition(7)
    ranked = global_rank(df, [F.col("v").desc(), F.col("id")], partitions=5)
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    want = {row[0]: k + 1 for k, row in enumerate(sorted(data, key=lambda t: (-t[1], t[0])))}
    assert got == want


def test_carry_forward_matches_scan(spark):
    rnd = random.Random(9)
    # One hot key with most rows, spread over many partitions, and many small keys.
    data = [(0 if rnd.random() < 0.6 else rnd.randint(1, 40), seq, seq if rnd.random() < 0.1 else None)
            for seq in range(2000)]
    df = spark.createDataFrame(data, "k long, seq long, v long").repartition(3)
    got = {r["seq"]: r["c"] for r in carry_forward(df, "k", "seq", "v", "c", partitions=9).collect()}
    last = {}
    for k, seq, v in sorted(data, key=lambda t: (t[0], t[1])):
        if v is not None:
            last[k] = v
        assert got[seq] == last.get(k), (k, seq)
