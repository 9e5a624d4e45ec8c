"""Ranked search over all documents for a set of queries, by range maxima over posting lists.

Documents are indexed in pieces: for every term that any query uses, the
documents that hold it and how often.  Pieces are joined into segments of
bounded size, each of which meets each block of queries in one task.  There
every posting has an impact, its share of a score for a weight of one, and a
sparse table gives the largest impact of a term among any run of documents.
The weighted sum of these maxima bounds the scores of the run.  The search splits the
runs with the highest bounds at their document of maximum impact, which is
scored, and ends when no run left can hold a better document than those found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modsift.llm.terms import terms_of
from modsift.sources.stored import stored

SLICE_BYTES = 16 << 20  # text indexed at once
SEGMENT_POSTINGS = 1 << 20
BLOCK_QUERIES = 256
FILTER_BITS = 20  # terms of documents are looked up in a bitmap of the queries' terms of this many address bits
SPLITS_AT_ONCE = 64
DOCUMENTS = 0  # in place of a term: the row that lists a piece's documents
NO_ID = -(1 << 63)
INDEX = "piece bigint, term bigint, n_docs bigint, n_terms bigint, docs binary, numbers binary"
USES = "query bigint, term bigint, uses bigint"
FOUND = "query bigint, doc_id bigint, score bigint"


def term_counts(texts: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms per text (ordered by term, then text), their texts and counts, and each text's number of terms.

    Only terms whose low bits are set in ``used`` are listed, if it is given.
    """
    words = terms_of(texts)
    terms, owner = words.hashes, words.owner
    if used is not None:
        kept = used[terms & np.uint64(len(used) - 1)]
        terms, owner = terms[kept], owner[kept]
    order = np.lexsort((owner, terms))
    terms, owner = terms[order], owner[order]
    new = np.ones(len(terms) + 1, bool)
    new[1:-1] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return terms[at[:-1]], owner[at[:-1]], np.diff(at), np.diff(words.bounds)


def _piece(number: int, ids: pa.Array, texts: pa.Array, used: np.ndarray) -> pa.RecordBatch:
    """The index of some documents: one row for the documents with any term, one for each term."""
    terms, owner, counts, lengths = term_counts(texts, used)
    full = np.flatnonzero(lengths)
    place = np.cumsum(lengths > 0) - 1
    cuts = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else np.empty(0, "i8")
    ends = np.append(cuts[1:], len(terms))
    docs, counts = place[owner].astype("u4"), counts.astype("u4")
    known = ids.fill_null(NO_ID).to_numpy(zero_copy_only=False)
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(cuts) + 1, number), pa.int64()),
        pa.array(np.concatenate([[DOCUMENTS], terms[cuts].astype("i8")]), pa.int64()),
        pa.array(np.concatenate([[len(full)], ends[:len(cuts)] - cuts]), pa.int64()),
        pa.array(np.concatenate([[lengths.sum()], np.zeros(len(cuts))]).astype("i8")),
        pa.array([known[full].tobytes(), *(docs[a:b].tobytes() for a, b in zip(cuts, ends))], pa.binary()),
        pa.array([lengths[full].astype("i8").tobytes(), *(counts[a:b].tobytes() for a, b in zip(cuts, ends))], pa.binary()),
    ], ["piece", "term", "n_docs", "n_terms", "docs", "numbers"])


def indexed(docs: DataFrame, used: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """The index of ``docs`` for the terms in the bitmap ``used``, in pieces as the documents are read."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(batch["bytes"].to_numpy(zero_copy_only=False)) // SLICE_BYTES
            for k in np.unique(sizes):
                a, b = np.searchsorted(sizes, [k, k + 1])
                yield _piece(number, batch["doc_id"].slice(a, b - a), batch["text"].slice(a, b - a), used)
                number += 1

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text"),
                       F.octet_length(text).cast("bigint").alias("bytes")).mapInArrow(pieces, INDEX)


class Postings:
    """Posting lists of some documents (places 0 to ``n_docs`` - 1) with a sparse table of their maximum impacts.

    ``terms``, ``docs`` and ``impacts`` are ordered by term, then document; terms are numbered from 0.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int) -> None:
        self.docs, self.impacts, self.n_docs = docs, impacts, n_docs
        self.keys = terms * n_docs + docs
        self.bounds = np.searchsorted(terms, np.arange(terms[-1] + 2))
        # Places in the order of impacts stand for the impacts, so that a maximum also tells whose it is.
        self.by_impact = np.argsort(impacts, kind="stable")
        level = np.empty(len(docs), "i4")
        level[self.by_impact] = np.arange(len(docs))
        self.maxima = [level]
        while 2 << (len(self.maxima) - 1) <= np.diff(self.bounds).max():
            half, level = 1 << (len(self.maxima) - 1), self.maxima[-1].copy()
            np.maximum(level[:-half], self.maxima[-1][half:], out=level[:-half])
            self.maxima.append(level)
        self.maxima = np.stack(self.maxima)

    def best(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The posting of the largest impact in every range that isn't empty; any posting for the others."""
        level = np.frexp(np.maximum(last - first, 1))[1] - 1
        left = self.maxima[level, np.minimum(first, len(self.docs) - 1)]
        return self.by_impact[np.maximum(left, self.maxima[level, np.maximum(last - (1 << level), 0)])]

    def top(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores above 0, ties to the first, and the scores."""
        found, scores = np.empty(0, "i8"), np.empty(0, "i8")
        lists = terms * self.n_docs

        def runs(begin: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
            """Runs of documents by the first one and their ranges of postings, with bounds and where to split them."""
            at = self.best(first, last)
            parts = np.where(first < last, self.impacts[at] * weights, 0)
            split = self.docs[at[np.arange(len(at)), parts.argmax(1)]]
            return [parts.sum(1), begin, split, first, last]

        open_ = runs(np.zeros(1, "i8"), self.bounds[terms][None], self.bounds[terms + 1][None])
        while True:
            least, latest = (scores[-1], found[-1]) if len(found) == k else (0, -1)
            hopeful = (open_[0] > least) | ((open_[0] == least) & (open_[1] < latest))
            if not hopeful.any():
                return found, scores
            open_ = [x[hopeful] for x in open_]
            if len(open_[0]) > SPLITS_AT_ONCE:
                order = np.argpartition(-open_[0], SPLITS_AT_ONCE)
                now, open_ = ([x[part] for x in open_] for part in (order[:SPLITS_AT_ONCE], order[SPLITS_AT_ONCE:]))
            else:
                now, open_ = open_, [x[:0] for x in open_]
            _, begin, split, first, last = now
            keys = lists + split[:, None]
            at = np.searchsorted(self.keys, keys)
            held = self.keys[np.minimum(at, len(self.keys) - 1)] == keys
            own = np.where(held, self.impacts[np.minimum(at, len(self.keys) - 1)] * weights, 0).sum(1)
            found, scores = np.concatenate([found, split]), np.concatenate([scores, own])
            order = np.lexsort((found, -scores))[:k]
            found, scores = found[order], scores[order]
            halves = runs(np.concatenate([begin, split + 1]), np.concatenate([first, at + held]), np.concatenate([at, last]))
            open_ = [np.concatenate(x) for x in zip(open_, halves)]


def _impacts(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """A posting's part of the score for a weight of one: grows with the count, less so in long documents."""
    longer = 75 + 25 * lengths * n_docs // n_terms
    return 1_000_000_000 * counts // (1000 * counts + 12 * longer)


def search(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: its id, ``rank`` (from 1), ``doc_id`` and ``score``.

    Terms are runs of letters and digits, A-Z lower-cased.  Rare terms weigh
    more, and a term's part of the score grows with its count in the document
    up to a limit; long documents need more.  Only documents with a score
    above 0 are listed, ties by ascending id, null ids first.  Null texts have
    no terms; repeated documents and queries count as documents and queries of
    their own.  Without documents or queries there are no rows.
    """
    asked = stored(queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_id_col), F.col(query_text_col).alias("_text")))

    def used_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, owner, counts, _ = term_counts(batch["_text"])
            yield pa.RecordBatch.from_arrays(
                [batch["query"].take(pa.array(owner)), pa.array(terms.astype("i8")), pa.array(counts, pa.int64())], ["query", "term", "uses"])

    uses = stored(asked.select("query", "_text").mapInArrow(used_terms, USES))
    used = np.zeros(1 << FILTER_BITS, bool)
    # At most one row for each bit of the map, however many queries there are.
    bits = uses.select(F.col("term").bitwiseAND(len(used) - 1).alias("bit")).distinct().toPandas()["bit"]
    used[bits.to_numpy("i8")] = True
    index = stored(indexed(docs, used, id_col, text_col))
    n_docs, n_terms, postings = index.agg(
        F.sum(F.when(F.col("term") == DOCUMENTS, F.col("n_docs"))), F.sum("n_terms"), F.sum("n_docs")).first()
    n_docs, n_terms = n_docs or 0, n_terms or 1

    held = index.groupBy("term").agg(F.sum("n_docs").alias("_df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("_df") + 1))).cast("bigint")
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")
    lists = uses.groupBy(block, "term").agg(F.collect_list(F.struct("query", "uses")).alias("uses")) \
        .join(held.withColumn("weight", weight).drop("_df"), "term")
    everywhere = uses.select(block).distinct().select(
        F.lit(DOCUMENTS).cast("bigint").alias("term"), "block", F.array().cast(lists.schema["uses"].dataType).alias("uses"),
        F.lit(0).cast("bigint").alias("weight"))
    segment = F.pmod(F.xxhash64("piece"), F.lit(1 + (postings or 0) // SEGMENT_POSTINGS)).alias("segment")

    def best(table: pa.Table) -> pa.Table:
        columns = {c: table[c].to_pylist() for c in ("piece", "term", "docs", "numbers", "uses", "weight")}
        rows = list(zip(*columns.values()))
        pieces = {r[0]: (np.frombuffer(r[2], "i8"), np.frombuffer(r[3], "i8")) for r in rows if r[1] == DOCUMENTS}
        start = dict(zip(pieces, np.cumsum([0, *(len(ids) for ids, _ in pieces.values())]).tolist()))
        rows = [r for r in rows if r[1] != DOCUMENTS]
        out = []
        if rows:
            ids, lengths = (np.concatenate(x) for x in zip(*pieces.values()))
            order = np.argsort(ids, kind="stable")
            place = np.empty(len(ids), "i8")
            place[order] = np.arange(len(ids))
            number = {t: n for n, t in enumerate(dict.fromkeys(r[1] for r in rows))}
            terms = np.repeat([number[r[1]] for r in rows], [len(r[2]) // 4 for r in rows])
            at = np.concatenate([np.frombuffer(r[2], "u4").astype("i8") + start[r[0]] for r in rows])
            counts = np.concatenate([np.frombuffer(r[3], "u4") for r in rows]).astype("i8")
            impacts = _impacts(counts, lengths[at], n_docs, n_terms)
            sort = np.lexsort((place[at], terms))
            lists = Postings(terms[sort], place[at][sort], impacts[sort], len(ids))
            wanted: dict[int, dict[int, int]] = {}
            for _, term, _, _, uses, weight in rows:
                for use in uses:
                    wanted.setdefault(use["query"], {})[number[term]] = weight * use["uses"]
            for query, weights in wanted.items():
                found, scores = lists.top(np.array(list(weights)), np.array(list(weights.values())), k)
                out.append((np.full(len(found), query), ids[order[found]], scores))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0)] * 3
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query", "doc_id", "score"), columns)})

    # A common term has one row per piece of the index; both sides are stored, so Spark can split its partition.
    hits = index.join(stored(lists.select(*everywhere.columns).unionByName(everywhere)), "term") \
        .select(segment, "block", "piece", "term", "docs", "numbers", "uses", "weight")
    found = hits.groupBy("segment", "block").applyInArrow(best, FOUND)
    found = found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_first())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.drop("_text"), "query").select(query_id_col, "rank", "doc_id", "score")
