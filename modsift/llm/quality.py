"""Quality rules run as a short-circuit cascade, the rule that rejects most per unit of cost first.

Every measure is one Spark SQL expression of the text, so a ``CASE`` over the
rules evaluates a measure only for documents that no earlier rule rejected.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modsift.sources.stored import stored

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8  # words in a repeated passage
SAMPLE_ROWS = 2_000  # rows that cost and selectivity are estimated on; verdicts don't depend on them


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def word_chars(text: Column) -> Column:
    """Code points in words."""
    return F.length(F.regexp_replace(text, SPACE, "")).cast("bigint")


def n_symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOL)).cast("bigint")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def n_repeat_words(text: Column) -> Column:
    """Words inside windows of 8 words that the text holds at least twice.

    Window hashes are sorted with their positions; those equal to a neighbour
    are repeats.  Sorting is skipped when all windows differ.
    """
    hashes = F.transform(F.array_remove(F.split(text, SPACE), ""), lambda w: F.xxhash64(w))

    def windows(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(words, i + k) for k in range(1, WINDOW)]))

    def repeated(ordered: Column) -> Column:
        def equal(x: Column, k: Column) -> Column:
            return F.coalesce(x["h"] == F.get(ordered, k)["h"], F.lit(False))

        kept = F.filter(ordered, lambda x, k: equal(x, k - 1) | equal(x, k + 1))
        return F.array_sort(F.transform(kept, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        # Each repeat covers 8 words, less what the next one covers again; least() passes over the first one's null.
        steps = F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), s - F.get(starts, k - 1)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def count(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            _bound(_bound(placed, repeated), covered))

    return _bound(_bound(hashes, windows), count).cast("bigint")


def base_rules(text: Column) -> dict[str, Column]:
    """Too few words, or too many of them in repeated passages."""
    return {
        "too_short": n_words(text) < 20,
        "repetitive": 100 * n_repeat_words(text) > 30 * n_words(text),
    }


def noise_rules(text: Column) -> dict[str, Column]:
    """Text that is no prose: symbols beside most words, shouted throughout, or mostly repeated lines."""
    return {
        "symbols": 2 * n_symbols(text) > n_words(text),
        "shouting": 2 * F.regexp_count(text, F.lit(r"\p{Lu}{2,}[^\x20\x09-\x0D]*!")) > n_words(text),
        "repeated_lines": 2 * n_dup_lines(text) > F.size(F.split(text, "\n")),
    }


def cascade_order(docs: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules`` by rejected share per second, measured one by one on about ``sample_rows`` documents."""
    sample = stored(docs.sample(min(1.0, sample_rows / max(1, docs.count())), seed=1))

    def measured(condition: Column) -> tuple[float, int]:
        begun = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - begun, rejected

    measured(F.lit(False))  # the first job also pays for starting up
    idle, _ = measured(F.lit(False))
    gain = {}
    for name, condition in rules.items():
        seconds, rejected = measured(condition)
        gain[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def first_broken_rule(docs: DataFrame, rules: dict[str, Column], name: str = "broken_rule") -> DataFrame:
    """``docs`` plus the first rule in cascade order that each document breaks, null if it keeps them all.

    Whether a document breaks any rule doesn't depend on the order, only which
    one is named.  A condition that is null counts as kept.
    """
    verdict = F.lit(None).cast("string")
    for rule in reversed(cascade_order(docs, rules)):
        verdict = F.when(rules[rule], rule).otherwise(verdict)
    return docs.withColumn(name, verdict)
