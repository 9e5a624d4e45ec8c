"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

One such edit can't touch two pairs of letters that don't overlap.  Each word
therefore names two disjoint pairs, its pivots: the rarest that its prefix
allows, the prefix being its three rarest pairs.  Of two near words, one has a
pivot that the other holds in its prefix, moved by one place at most.  The edit
lies on one side of this pair, so the other side must be equal, as must half of
the side with the edit, which leaves few candidates to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modsift.sources.stored import stored

WORD = r"([A-Za-z\u00C0-\u00FF]+)"
PREFIX_PAIRS = 3  # of the pairs that one edit can touch, one more than it does touch
MARKS = "word string, length int, at int, pivot boolean"


def counted_words(docs: DataFrame, least_letters: int = 6, least_count: int = 5, misspelt: int | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(word, n): the words of all texts, A-Z lower-cased, with as many letters and occurrences or more.

    With ``misspelt``, a letter is missing from one in so many (document, word)
    pairs.  Null texts have no words; a null id counts as an empty one.
    """
    lower = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("doc_id"),
                        F.explode(F.regexp_extract_all(lower, F.lit(WORD), 1)).alias("word"))
    if misspelt:
        words = words.withColumn("_draw", F.crc32(F.concat("doc_id", F.lit(":"), "word")))
        cut = (F.col("_draw") % F.length("word")).cast("int")
        shorter = F.concat(F.substr("word", F.lit(1), cut), F.substr("word", cut + 2))
        words = words.select(F.when(F.col("_draw") % misspelt == 0, shorter).otherwise(F.col("word")).alias("word"))
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def disjoint_pivots(costs: dict[int, int]) -> tuple[int, int]:
    """Two places, two or more apart, whose costs have the smallest sum; built up over the places in order."""
    ones: list[tuple[int, int]] = []  # (cost, place) of the cheapest place so far, each time there is a cheaper one
    two = (float("inf"), 0, 0)
    for at, cost in sorted(costs.items()):
        for one in reversed(ones):
            if one[1] <= at - 2:
                two = min(two, (one[0] + cost, one[1], at))
                break
        if not ones or cost < ones[-1][0]:
            ones.append((cost, at))
    return two[1:]


def marked_pairs(words: DataFrame) -> DataFrame:
    """The pairs of letters in each word's prefix: ``at`` which place they begin, and whether they are pivots."""
    places = F.explode(F.sequence(F.lit(1), F.length("word") - 1))
    pairs = words.select(places.alias("at"), "word").groupBy(F.substr("word", F.col("at"), F.lit(2)).alias("pair")).count()
    # A row for every pair of letters of the alphabet at most.
    counts = {r["pair"]: r["count"] for r in pairs.toLocalIterator()}

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word in batch["word"]:
                order = [(counts[word[i:i + 2]], word[i:i + 2]) for i in range(len(word) - 1)]
                last = sorted(order)[PREFIX_PAIRS - 1]  # equal pairs are in the prefix together
                prefix = {i: x[0] for i, x in enumerate(order) if x <= last}
                pivots = disjoint_pivots(prefix)
                rows += [(word, len(word), i, i in pivots) for i in prefix]
            yield pd.DataFrame(rows, columns=["word", "length", "at", "pivot"])

    return words.select("word").mapInPandas(marks, MARKS)


def _equal_parts(near_length: Column) -> Column:
    """Hashes of all that can be equal in two near words around a pair that both have, one per row.

    The edit lies behind the pair or before it, and there in the first or the
    second half of what remains of the word of ``near_length`` letters.  The
    rest is equal: a beginning and an end of the word.
    """
    to_pair, from_pair = F.col("at") + 2, F.col("length") - F.col("at")
    behind, before = F.floor((near_length - to_pair) / 2), F.floor((near_length - from_pair) / 2)
    parts = [(to_pair + behind, F.lit(0)), (to_pair, near_length - to_pair - behind),
             (before, from_pair), (F.lit(0), near_length - before)]
    return F.explode(F.array(*[F.xxhash64(F.lit(k), near_length, F.left("word", a.cast("int")), F.right("word", b.cast("int")))
                               for k, (a, b) in enumerate(parts)]))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all words of four or more letters that differ by exactly one edit, both ways round."""
    marks = stored(marked_pairs(words))
    asked = marks.where("pivot").withColumn("_longer", F.explode(F.array(*map(F.lit, (-1, 0, 1))))) \
        .select("word", _equal_parts(F.col("length") + F.col("_longer")).alias("key"))
    held = marks.select(F.col("word").alias("near"), _equal_parts(F.col("length")).alias("key"))
    # Either side has many times the rows of the stored table, by whose size Spark would think it small enough to broadcast.
    pairs = asked.join(held.hint("merge"), "key").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    turned = F.struct(F.col("near").alias("word"), F.col("word").alias("near"))
    return pairs.select(F.inline(F.array(F.struct("word", "near"), turned))).distinct()


def spelling_groups(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``words`` (word, n) plus ``n_near``, ``form``, ``form_n`` and ``root``.

    A word's form is its most frequent near word, the first in code-point order
    among equals, if it occurs ``ratio`` times as often as the word or more;
    following forms ends at the root, the word itself if it has no form.  Words
    need four letters or more and must be distinct; an empty table gives none.
    """
    words = stored(words.select("word", "n"))
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("_n")).hint("merge"), "near")
    forms = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("_n")).alias("minus_n"), "near")).alias("_best"))
    out = words.join(forms.hint("merge"), "word", "left").withColumn("form_n", -F.col("_best.minus_n"))
    kept = F.col("form_n") >= ratio * F.col("n")
    out = stored(out.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                            F.when(kept, F.col("_best.near")).alias("form"), F.when(kept, F.col("form_n")).alias("form_n")))
    # Every step doubles the number of forms that a link passes over; each form is more frequent, so there are no circles.
    links = stored(out.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = stored(links.join(further.hint("merge"), "root", "left").select("word", F.coalesce("_next", "root").alias("root"), "_next"))
        links = moved.select("word", "root")
        if moved.where("_next IS NOT NULL").isEmpty():
            return out.join(links.hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))
