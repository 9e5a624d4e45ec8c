"""Best known-scam-template match by character n-gram TF-IDF cosine similarity.

Semantics: for each message, a TF-IDF model is fitted on the corpus of that
message plus all T templates (n = T + 1 documents, smooth idf
``ln((1 + n) / (1 + df)) + 1``, raw counts, unit-length rows) and the message
vector is compared with every template vector.

Refitting per message is never done.  With df_T(g) the template document
frequency of n-gram g, a term's idf is ``i1(g) = ln((1+n)/(2+df_T(g))) + 1``
when the message contains g and ``i0(g) = ln((1+n)/(1+df_T(g))) + 1``
otherwise, so:

* message norm^2   = sum over the message's grams of (tf_m * i1)^2
* template norm^2  = sum over its grams of (tf_t * i0)^2
                     + sum over grams shared with the message of tf_t^2 (i1^2 - i0^2)
* dot(message, t)  = sum over shared grams of tf_m * tf_t * i1^2

A message is scored in its row against the few thousand n-grams of a small
template set, so nothing is shuffled.  Larger sets are joined: only grams shared
with some template meet the template term table, and everything is keyed by
message_id after one repartition of the (message_id, text) rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from operator import mul

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modsift.functions.text import normalize_text

NGRAM_SIZES = (3, 4, 5)
TEXTS_AT_ONCE = 1000  # whose n-grams a task holds
# Templates are a small curated table and go with every task; above this many
# they are joined to the messages.
MAX_BROADCAST_TEMPLATES = 5000
SIMILAR_THRESHOLD = 0.18
HIGHLY_SIMILAR_THRESHOLD = 0.24
SIMILAR_REASONS = ["similar_to_known_scam_template", "highly_similar_to_known_scam_template"]


def kth_gram(text: Column, k: Column, counts: list[tuple[int, Column]], tail: Column | None = None) -> Column:
    """The k-th (0-based) n-gram of ``text`` when its grams are listed by size, then position.

    ``counts`` lists (n, number of n-grams) in order; ``tail`` is what comes after them.
    """
    expr = None
    before = F.lit(0)
    for n, c in counts:
        piece = text.substr(k - before + 1, F.lit(n))
        expr = F.when(k < before + c, piece) if expr is None else expr.when(k < before + c, piece)
        before = before + c
    return expr.otherwise(tail if tail is not None else F.lit(None).cast("string"))


def wb_ngram_rows(docs: DataFrame, id_col: str, text_col: str = "normalized") -> DataFrame:
    """(id, ngram) rows, one per occurrence, of each document's word-bounded n-grams.

    Each blank-separated word w is padded to ' w '; for each n a padded word
    longer than n gives all its substrings of length n, and a padded word of
    at most 5 characters also gives itself once.  Generated with two
    ``explode``s and substring arithmetic, which stay in whole-stage codegen.
    """
    words = docs.select(id_col, F.explode(F.split(F.col(text_col), " ")).alias("_w")).where(F.col("_w") != "")
    words = words.select(id_col, F.concat(F.lit(" "), F.col("_w"), F.lit(" ")).alias("_p"))
    size = F.length("_p")
    counts = [(n, F.when(size > n, size - n + 1).otherwise(0)) for n in NGRAM_SIZES]
    whole = F.when(size <= max(NGRAM_SIZES), 1).otherwise(0)
    total = counts[0][1] + counts[1][1] + counts[2][1] + whole
    exploded = words.select(id_col, "_p", F.explode(F.sequence(F.lit(0), total - 1)).alias("_k"))
    return exploded.select(id_col, kth_gram(F.col("_p"), F.col("_k"), counts, F.col("_p")).alias("ngram"))


def ngram_counts(docs: DataFrame, id_col: str, text_col: str = "normalized") -> DataFrame:
    """(id, ngram, count) for each document's word-bounded n-grams."""
    return wb_ngram_rows(docs, id_col, text_col).groupBy(id_col, "ngram").agg(F.count(F.lit(1)).alias("count"))


@lru_cache(maxsize=1 << 16)
def word_ngrams(word: str) -> tuple[str, ...]:
    """The n-grams of one word with a blank on either side, one per occurrence."""
    p = f" {word} "
    return tuple(p[i:i + n] for n in NGRAM_SIZES for i in range(len(p) - n + 1))


def text_ngrams(normalized: str | None) -> Counter:
    """Counts of a text's word-bounded n-grams."""
    return Counter(chain.from_iterable(map(word_ngrams, filter(None, (normalized or "").split(" ")))))


def batch_ngram_counts(ids: pa.Array, texts: pa.Array, names: list[str]) -> pa.RecordBatch:
    """(id, ngram, count) of some texts.

    N-grams are cut once for each distinct word and counted by their numbers.
    """
    words = pc.split_pattern(texts, " ")
    word = words.flatten().dictionary_encode()
    cut = pa.array([word_ngrams(w) if w else () for w in word.dictionary.to_pylist()], pa.list_(pa.string()))
    ngram = cut.flatten().dictionary_encode()
    found = pa.ListArray.from_arrays(cut.offsets, ngram.indices).take(word.indices)  # of each word in each text
    text = pc.list_parent_indices(words).take(pc.list_parent_indices(found))
    size = max(len(ngram.dictionary), 1)
    pairs, counts = np.unique(text.to_numpy() * size + found.flatten().to_numpy(), return_counts=True)
    text, number = np.divmod(pairs, size)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(text)), ngram.dictionary.take(pa.array(number)), pa.array(counts)], names=names)


def row_ngram_counts(docs: DataFrame, id_col: str, text_col: str = "normalized") -> DataFrame:
    """As ``ngram_counts`` for distinct ids: each row is counted where it lies, so no n-gram is shuffled or kept."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                yield batch_ngram_counts(*batch.slice(start, TEXTS_AT_ONCE).columns, [id_col, "ngram", "count"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(counted, f"{id_col} {rows.schema[id_col].dataType.simpleString()}, ngram string, count bigint")


def template_catalog(templates: DataFrame) -> DataFrame:
    """Templates with their normalised text (empty ones kept)."""
    return templates.select("template_idx", "category", "text", normalize_text(F.col("text")).alias("normalized"))


def template_rows(templates: DataFrame, limit: int) -> tuple[tuple[int, str, str], ...] | None:
    """All templates, or nothing where there are more than ``limit``."""
    rows = template_catalog(templates).select("template_idx", "category", "normalized").orderBy("template_idx") \
        .take(limit + 1)
    if len(rows) > limit:
        return None
    return tuple((r["template_idx"], r["category"], r["normalized"] or "") for r in rows)


class TemplateScores:
    """What each n-gram of the templates adds to the similarity of a message that holds it."""

    def __init__(self, templates: list[tuple[int, str, str]], count: Callable[[str], Counter]):
        """``templates``: (template_idx, category, normalised text) in order; ``count`` gives a text's n-grams."""
        self.templates, self.count = templates, count
        n = len(templates) + 1
        tf = [count(t[2]) for t in templates]
        df = Counter(chain.from_iterable(tf))
        i0 = {g: math.log((1 + n) / (1 + d)) + 1 for g, d in df.items()}
        self.unknown2 = (math.log((1 + n) / 2) + 1) ** 2
        self.known2 = {g: (math.log((1 + n) / (2 + d)) + 1) ** 2 for g, d in df.items()}
        # (template, count x i1^2, what i1 in place of i0 adds to the template's norm) of each n-gram.
        self.postings: dict[str | int, list[tuple[int, float, float]]] = {}
        for j, c in enumerate(tf):
            for g, k in c.items():
                self.postings.setdefault(g, []).append((j, k * self.known2[g], k * k * (self.known2[g] - i0[g] ** 2)))
        self.base = [sum((k * i0[g]) ** 2 for g, k in c.items()) for c in tf]

    def best(self, normalized: str) -> tuple[float, int | None, str | None]:
        if not normalized or not self.templates:
            return 0.0, None, None
        tf = self.count(normalized)
        m_norm2 = self.unknown2 * sum(map(mul, tf.values(), tf.values()))
        dot: dict[int, float] = {}
        t_norm2: dict[int, float] = {}
        for g in tf.keys() & self.postings.keys():
            k = tf[g]
            m_norm2 += k * k * (self.known2[g] - self.unknown2)
            for j, product, more in self.postings[g]:
                dot[j] = dot.get(j, 0.0) + k * product
                t_norm2[j] = t_norm2.get(j, self.base[j]) + more
        # The first template is the best of those that share nothing with the message.
        best_s, best_j = 0.0, 0
        for j in sorted(dot):
            s = round(dot[j] / math.sqrt(m_norm2 * t_norm2[j]), 6) if t_norm2[j] > 0 else 0.0
            if s > best_s:
                best_s, best_j = s, j
        return best_s, *self.templates[best_j][:2]


class TemplateIndex:
    """Per-term and per-template statistics of a template set, ready to meet message n-grams."""

    def __init__(self, templates: DataFrame, most: int = MAX_BROADCAST_TEMPLATES):
        cat = template_catalog(templates)
        self.rows = template_rows(templates, most)  # None: too many to go with every task
        row = templates.agg(F.count(F.lit(1)).alias("n"), F.min("template_idx").alias("first")).first()
        self.count, self.first_idx = row["n"], row["first"]
        n = F.lit(self.count + 1)
        self.n_docs = n
        terms = ngram_counts(cat, "template_idx")
        df_t = terms.groupBy("ngram").agg(F.count(F.lit(1)).alias("df_t"))
        terms = terms.join(df_t, "ngram").withColumns({
            "i0": F.log((1 + n) / (1 + F.col("df_t"))) + 1,
            "i1": F.log((1 + n) / (2 + F.col("df_t"))) + 1,
        })
        self.terms = terms.select("ngram", "template_idx", F.col("count").alias("tf_t"), "i0", "i1")
        self.vocab = df_t.select("ngram", "df_t")
        self.base_norm = terms.groupBy("template_idx").agg(
            F.sum((F.col("count") * F.col("i0")) ** 2).alias("base_norm2")
        )
        self.categories = cat.select("template_idx", "category")


def _best_in_row(messages: DataFrame, templates: tuple[tuple[int, str, str], ...], text_col: str) -> DataFrame:
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = TemplateScores(list(templates), text_ngrams)
        for batch in batches:
            best = pd.DataFrame([index.best(t) for t in batch["normalized"]], columns=["max_similarity", "idx", "matched_category"])
            yield best.assign(message_id=batch["message_id"], matched_template_idx=best.pop("idx").astype("Int32"))

    texts = messages.select("message_id", normalize_text(F.col(text_col)).alias("normalized"))
    found = texts.mapInPandas(scored, "message_id long, max_similarity double, matched_template_idx int, matched_category string")
    return found.withColumn("reasons", similarity_reasons(F.col("max_similarity")))


def best_template(messages: DataFrame, index: TemplateIndex, text_col: str = "content") -> DataFrame:
    """(message_id, max_similarity, matched_template_idx, matched_category, reasons) per message.

    Templates that go with every task are compared in the row, others by joins.
    """
    if index.rows is not None:
        return _best_in_row(messages, index.rows, text_col)
    m = messages.select("message_id", normalize_text(F.col(text_col)).alias("normalized")).repartition("message_id")
    grams = ngram_counts(m.where(F.col("normalized") != ""), "message_id")
    n = index.n_docs
    g = grams.join(index.vocab, "ngram", "left").withColumn("df_t", F.coalesce(F.col("df_t"), F.lit(0)))
    g = g.withColumn("i1", F.log((1 + n) / (2 + F.col("df_t"))) + 1)
    norms = g.groupBy("message_id").agg(F.sum((F.col("count") * F.col("i1")) ** 2).alias("m_norm2"))
    shared = g.where(F.col("df_t") > 0).select("message_id", "ngram", F.col("count").alias("tf_m")).join(
        index.terms, "ngram"
    )
    pair = shared.groupBy("message_id", "template_idx").agg(
        F.sum(F.col("tf_m") * F.col("tf_t") * F.col("i1") ** 2).alias("dot"),
        F.sum(F.col("tf_t") ** 2 * (F.col("i1") ** 2 - F.col("i0") ** 2)).alias("corr"),
    )
    pair = pair.join(index.base_norm, "template_idx").join(norms, "message_id")
    sim = F.round(F.col("dot") / (F.sqrt("m_norm2") * F.sqrt(F.col("base_norm2") + F.col("corr"))), 6)
    best = pair.groupBy("message_id").agg(
        F.max_by(F.struct(sim.alias("s"), F.col("template_idx").alias("idx")),
                 F.struct(sim, -F.col("template_idx"))).alias("b")
    )
    out = m.select("message_id", "normalized").join(best, "message_id", "left")
    none = (F.col("normalized") == "") | F.lit(index.first_idx is None)
    s = F.when(none, F.lit(0.0)).otherwise(F.coalesce(F.col("b.s"), F.lit(0.0)))
    idx = F.when(none, F.lit(None)).when(F.col("b.s") > 0, F.col("b.idx")).otherwise(F.lit(index.first_idx))
    out = out.select("message_id", s.alias("max_similarity"), idx.cast("int").alias("matched_template_idx"))
    out = out.join(index.categories.withColumnRenamed("template_idx", "matched_template_idx"),
                   "matched_template_idx", "left")
    return out.select(
        "message_id", "max_similarity", "matched_template_idx", F.col("category").alias("matched_category"),
        similarity_reasons(F.col("max_similarity")).alias("reasons"),
    )


def similarity_reasons(sim: Column) -> Column:
    return (
        F.when(sim >= HIGHLY_SIMILAR_THRESHOLD, F.array(*[F.lit(r) for r in SIMILAR_REASONS]))
        .when(sim >= SIMILAR_THRESHOLD, F.array(F.lit(SIMILAR_REASONS[0])))
        .otherwise(F.array().cast("array<string>"))
    )
