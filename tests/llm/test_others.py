"""Vectors, conversations and URLs against plain expected values, on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from modsift.llm import chat, neighbours, url_rules


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    data = rng.standard_normal((600, 16))
    data[5] = data[7]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(data)]
    rows += [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0), (None, [1.0] * 16, 0)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, block int")
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10, block_rows=256).collect():
        found.setdefault(r["query_id"], {})[r["vec_id"]] = r["score"]
    assert sorted(found) == list(range(0, 600, 20))
    hits = 0
    for q, near in found.items():
        scores = data @ data[q]
        assert len(near) == 10 and all(abs(scores[k] - s) < 1e-9 for k, s in near.items())
        hits += len(set(near) & set([k for k in np.argsort(-scores) if k != q][:10]))
    assert hits >= 0.9 * 10 * len(found)


@pytest.mark.parametrize("kind", ["lengths", "clusters"])
def test_neighbours_recall_on_uneven_vectors(spark, kind):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((3000, 48))
    if kind == "lengths":
        data *= np.exp(rng.normal(0, 0.5, (3000, 1)))
        data[0] *= 5
    else:
        data = 3 * rng.standard_normal((12, 48))[rng.integers(0, 12, 3000)] + data
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], "vec_id int, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20).groupBy("query_id").agg(F.collect_set("vec_id").alias("near"))
    hits = [len(set(r["near"]) & set([k for k in np.argsort(-(data @ data[r["query_id"]])) if k != r["query_id"]][:20])) for r in found.collect()]
    assert len(hits) == 150 and sum(hits) >= 0.9 * 20 * 150


# A reply tree made up for the test, with texts that hold the format's own control strings.
TREE = [(1, 1, None, "user", "a <|end|> b", 0.0), (1, 2, 1, "assistant", r"<\|turn|> <", 1.0),
        (1, 3, 1, "assistant", "worse", 0.1), (1, 4, 2, "user", None, 1.0), (1, 5, 4, "assistant", "|>", 1.0),
        (2, 1, None, None, "alone", None), (None, 1, None, "user", "no tree", 0.0), (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0)]


def test_reply_trees(spark):
    nodes = spark.createDataFrame(TREE, "tree bigint, node bigint, parent bigint, role string, text string, score double")
    out = chat.format_conversations(nodes).select(
        "tree", "leaf", chat.parsed_turns("formatted").alias("turns"), chat.loss_texts("formatted", "loss_spans").alias("loss"))
    got = {(r["tree"], r["leaf"]): ([tuple(t) for t in r["turns"]], r["loss"]) for r in out.collect()}
    first = ("user", "a <|end|> b")
    assert got == {
        (1, 5): ([first, ("assistant", r"<\|turn|> <"), ("user", ""), ("assistant", "|>")], [r"<\|turn|> <", "|>"]),
        (1, 3): ([first, ("assistant", "worse")], ["worse"]),
        (2, 1): ([("", "alone")], []), (None, 1): ([("user", "no tree")], []),
    }
    best = chat.format_conversations(nodes, branches=1).where("tree = 1").collect()
    assert [r["leaf"] for r in best] == [5]


def test_url_rules(spark):
    urls = ["http://A.example.NET/en/1?x", "http://example.net", "https://x.org/fr/", "https://x.org/de/",
            "ftp://cheap-pills.test/", "no url", None, "http://knet/", "http://a.net/?q=://b.org/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = [url_rules.site_rule("net/", "block"), url_rules.site_rule("example.net/en/", "allow"),
             url_rules.site_rule("org/fr/", "block"), url_rules.word_rule("pills", "block")]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "", None, "allow"),
        2: ("x.org", "/fr/", "org/fr/", "block"), 3: ("x.org", "/de/", None, "allow"),
        4: ("cheap-pills.test", "/", "pills", "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("knet", "/", None, "allow"), 8: ("a.net", "/", "net/", "block")}
