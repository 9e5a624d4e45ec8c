"""Pipeline stages on small made-up rows: null and repeated ids, repeated rows, missing columns, empty tables."""

import random
from collections import Counter

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = ["".join(rng.choices("abdeilmnorst", k=rng.randint(2, 8))) for _ in range(900)]

    def text(n=60):
        return " ".join(rng.choices(words, k=n))

    copied, changed = text(), text()
    return [(None, copied, "a"), (None, copied, "a"), (1, changed, "a"), (1, changed + " end", "b"), (1, text(), None), (2, text(), "b"),
            (2, text(), "b"), (None, text() + " Mail jo@corp.example", "a"), (3, "short", "a"), (4, None, "a"), (None, "", None)]


def test_stages_on_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality"](spark, docs, "")
    assert Counter(map(tuple, good.collect())) == Counter(rows[:8])
    single = stages["near_duplicates"](spark, good, "")
    left = Counter(tuple(r) for r in single.collect())
    assert sum(left.values()) == 6 and left[rows[0]] == 1 and left[rows[2]] + left[rows[3]] == 1 and all(left[r] == 1 for r in rows[4:8])
    hidden = stages["personal_data"](spark, single, "")
    assert hidden.columns == docs.columns and hidden.count() == 6
    assert not any("jo@corp" in r["text"] for r in hidden.collect())
    mixed = stages["mixing"](spark, good, "")
    taken = Counter(tuple(r) for r in mixed.collect())
    assert mixed.columns == docs.columns and set(taken) <= set(rows[:8]) and max(taken.values()) <= 4
    words, size = (sum(n * len(r[1].split()) for r, n in t.items()) for t in (taken, Counter(rows[:8])))
    assert 1.2 * size < words < 1.8 * size
    packed = stages["packing"](spark, docs, "")
    assert packed.count() == len(rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0, name
