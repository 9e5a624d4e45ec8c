"""Nearest neighbours by inner product from forests of hash prefixes.

Each tree gives every vector a long hash string: the signs of its products with
random directions.  A tree is the sorted array of these strings.  A query goes
down to the entries with the longest common prefix in every tree, then all
trees go up together, one bit at a time, until enough candidates are found.  Vectors
of different lengths have forests of their own: angles tell little about products
where lengths differ much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modsift.sources.stored import stored

BITS = 32  # length of the hash strings
SMALL_GROUP = 256
RESULT = "query_id bigint, vec_id bigint, score double"


class PrefixForest:
    """Sorted hash strings of ``vectors`` in ``trees`` trees; the same seed gives the same directions everywhere."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        self.vectors = vectors
        self.directions = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1] + 1, BITS))
        # One more component makes all lengths equal, so that the largest inner product is the smallest angle.
        squares = (vectors ** 2).sum(1)
        self.lifted = np.column_stack([vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))])
        keys = [self._strings(self.lifted, d) for d in self.directions]
        self.orders = [np.argsort(k, kind="stable") for k in keys]
        self.sorted = [k[o] for k, o in zip(keys, self.orders)]

    @staticmethod
    def _strings(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
        return (vectors @ directions > 0) @ (np.uint64(1) << np.arange(BITS, dtype="u8")[::-1])

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query the vectors under the lowest common level at which there are ``wanted`` or more."""
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        keys = np.stack([self._strings(lifted, d) for d in self.directions])
        levels = np.arange(BITS + 1, dtype="u8")
        low = keys[:, :, None] >> levels << levels
        high = low + (np.uint64(1) << levels)
        first = np.stack([np.searchsorted(s, x) for s, x in zip(self.sorted, low)])
        last = np.stack([np.searchsorted(s, x) for s, x in zip(self.sorted, high)])
        found = np.zeros(len(self.vectors), bool)
        wanted = min(wanted, len(self.vectors))
        for q in range(len(queries)):
            level = int(np.argmax((last[:, q] - first[:, q]).sum(0) >= wanted))
            while True:
                found[:] = False
                for order, a, b in zip(self.orders, first[:, q, level], last[:, q, level]):
                    found[order[a:b]] = True
                hits = np.flatnonzero(found)
                if len(hits) >= wanted or level == BITS:
                    break
                level += 1
            yield hits


def similar_lengths(vectors: np.ndarray) -> list[np.ndarray]:
    """Rows of ``vectors`` in groups whose lengths differ by a tenth at most, but for small groups, which take in the next."""
    length = np.sqrt((vectors ** 2).sum(1))
    order = np.argsort(-length, kind="stable")
    groups, start = [], 0
    while start < len(order):
        stop = int(np.searchsorted(-length[order], -0.9 * length[order[start]], "right"))
        stop = max(stop, start + SMALL_GROUP)
        groups.append(np.sort(order[start:stop]))
        start = stop
    return groups


def shares(sizes: np.ndarray, lengths: np.ndarray, share: float) -> np.ndarray:
    """The share of each group to look at: ``share`` on the whole, and in proportion to the squared length, up to all."""
    low, high = 0.0, 1 / (lengths ** 2).min()
    for _ in range(60):
        middle = (low + high) / 2
        looked_at = np.minimum(1, middle * lengths ** 2)
        low, high = (low, middle) if looked_at @ sizes > share * sizes.sum() else (middle, high)
    return np.minimum(1, high * lengths ** 2)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 64, share: float = 0.5,
            block_rows: int = 8192, seed: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest found for each query: query_id, rank (from 1), vec_id and score, the exact inner product.

    Vectors are dealt over blocks by their ids, so that equal vectors spread
    evenly.  Each block of queries meets each block of vectors, whose forest
    gives at least ``share`` of the block (and ``k`` + 1) as candidates.  Data
    with clusters need a far smaller share than data without any.  A query is
    never its own neighbour; ties go to the smaller id.  Vectors that are null,
    zero or hold null or non-finite components take no part, nor do null ids.
    """
    def usable(rows: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return rows.where(sound & F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), v.alias("vector"))

    base, asked = stored(usable(vectors)), stored(usable(queries))
    blocks, groups = (max(1, -(-x.count() // block_rows)) for x in (base, asked))

    def dealt(rows: DataFrame, own: int, other: int, name: str, across: str) -> DataFrame:
        """Rows in ``own`` blocks, once for each of the ``other`` side's."""
        return rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(own))) \
            .withColumn(across, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other - 1).cast("bigint"))))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table["id"].to_numpy()
        flat = pa.chunked_array([c.flatten() for c in table["vector"].chunks], pa.float64()).to_numpy()
        return ids, flat.reshape(len(ids), -1)

    def search(those: pa.Table, these: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if those.num_rows and these.num_rows:
            (query_ids, asked_for), (ids, rows) = matrix(those), matrix(these.sort_by("id"))
            parts = similar_lengths(rows)
            forests = [PrefixForest(rows[part], trees, seed) for part in parts]
            sizes, lengths = (np.array(x) for x in zip(*[(len(p), np.sqrt((rows[p] ** 2).sum(1).mean())) for p in parts]))
            searches = [f.candidates(asked_for, max(k + 1, int(s * n)))
                        for f, s, n in zip(forests, shares(sizes, lengths, share), sizes)]
            for own, query, *hits in zip(query_ids, asked_for, *searches):
                hits = np.sort(np.concatenate([part[h] for part, h in zip(parts, hits)]))
                hits = hits[ids[hits] != own]
                scores = rows[hits] @ query
                best = np.argsort(-scores, kind="stable")[:k]
                found.append((np.full(len(best), own), ids[hits[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0)] * 3
        return pa.table({n: pa.array(c, t) for n, c, t in zip(
            ("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    pairs = dealt(asked, groups, blocks, "group", "block").groupBy("group", "block").cogroup(
        dealt(base, blocks, groups, "block", "group").groupBy("group", "block")).applyInArrow(search, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
