"""Text normalisation, dedup key, phone pattern, humanised labels, on made-up strings."""

import pytest
from pyspark.sql import functions as F

from modsift.functions import text as T

# Message texts below are made up for the test.
NORMALIZE_CASES = [
    ("O‘Neil‛s `tea`", "oneils tea"),
    ("“a„b‟", "a b"),
    ("ZEBRA", "zebra"),
    ("ping@here,now@everyone", "ping @here now @everyone"),
    ("one‒two--three", "one two three"),
    ("mac\t\nbook", "macbook"),
    ("MAC BOOK and macbooks", "macbook and macbooks"),
    ("@hereafter stays glued", "@hereafter stays glued"),
    ("x@herey", "x@herey"),
    ("100% free!!!", "100% free"),
    ("‐‑‒–—―dashes", "dashes"),
    ("привет こんにちは", ""),
    ("🔥🔥🔥", ""),
    ("...", ""),
    (None, ""),
    ("", ""),
    ("it`s “quoted” ′prime′", "its quoted prime"),
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t) for i, (t, _) in enumerate(NORMALIZE_CASES)]
    return spark.createDataFrame(rows, "i int, t string")


def test_normalize_cases(texts):
    got = {r["i"]: r["n"] for r in texts.select("i", T.normalize_text(F.col("t")).alias("n")).collect()}
    for i, (_, want) in enumerate(NORMALIZE_CASES):
        assert got[i] == want, (NORMALIZE_CASES[i][0], got[i])


def test_normalize_laws(texts):
    once = texts.select(T.normalize_text(F.col("t")).alias("n"))
    rows = once.select("n", T.normalize_text(F.col("n")).alias("twice"),
                       T.normalize_text(F.upper(F.col("n"))).alias("upper")).collect()
    for r in rows:
        assert r["twice"] == r["n"]
        assert r["upper"] == r["n"]
        assert set(r["n"]) <= set("abcdefghijklmnopqrstuvwxyz0123456789@% ")
        assert r["n"] == r["n"].strip() and "  " not in r["n"]


PHONE_CASES = [
    ("call 604-555-0199 now", True),
    ("+1 (604) 555 0199", True),
    ("released 2026-01-05", True),
    ("server 192.168.100.1", True),
    ("card 4111111111111111", True),
    ("only 12345 here", False),
    ("12-34", False),
    ("reach me on WhatsApp", True),
    ("number: [PHONE]", True),
    (None, False),
]


def test_phone_contact(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(PHONE_CASES)], "i int, t string")
    got = {r["i"]: r["p"] for r in df.select(
        "i", T.phone_contact(F.col("t"), T.normalize_text(F.col("t"))).alias("p")).collect()}
    for i, (_, want) in enumerate(PHONE_CASES):
        assert got[i] == want, PHONE_CASES[i][0]


def test_dedup_key_and_word_count(spark):
    df = spark.createDataFrame([("  Free  GIFT\n\tnow ",), ("",), (None,), ("one",)], "t string")
    rows = df.select(T.dedup_key(F.col("t")).alias("k"), T.word_count(F.col("t")).alias("w")).collect()
    assert [r["k"] for r in rows] == ["free gift now", "", "", "one"]
    assert [r["w"] for r in rows] == [3, 0, 0, 1]


def test_humanize_label(spark):
    df = spark.createDataFrame([("keyword:free credits",), ("dm_request",), ("user_id_url",),
                                ("high_value_giveaway_dm_pattern",)], "t string")
    got = [r[0] for r in df.select(T.humanize_label(F.col("t"))).collect()]
    assert got == ["Keyword: Free Credits", "DM Request", "User ID URL", "High Value Giveaway DM Pattern"]


def test_names_where_keeps_order_and_empty(spark):
    df = spark.createDataFrame([(True, False, True), (False, False, False)], "a boolean, b boolean, c boolean")
    got = [r[0] for r in df.select(T.names_where([(F.col("a"), "a"), (F.col("b"), "b"), (F.col("c"), "c")])).collect()]
    assert got == [["a", "c"], []]


def test_normalize_text_odd_characters(spark):
    # Made-up texts: every kind of character that parts or joins words.
    cases = {"Mac-Book": "macbook", "mac –\x1cbook's": "macbooks", "a\x00b": "a b", "it’s `ok′": "its ok", "“Hi”″ @HERE!": "hi @here",
             "a_bé éc": "a b c", "x@everyone.": "x @everyone", "@hereby": "@hereby", "--'--": "", "5%~{6}\x7f7": "5% 6 7"}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r["t"]: r["n"] for r in df.select("t", T.normalize_text(F.col("t")).alias("n")).collect()} == cases
