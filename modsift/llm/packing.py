"""Pack tokenised documents into fixed-length sequences by cutting-stock column generation.

Documents longer than a sequence are cut into full sequences and a rest.  Short
documents and rests are laid end to end and cut into bundles of one length, so
that rounding costs them nothing.  The lengths of all bundles and longer pieces,
rounded up to classes, form a histogram of fixed size.
A linear program over patterns (how many pieces of each class share a sequence)
covers it with the fewest sequences; a knapsack over the program's prices finds
the next pattern that helps.  Whole multiples of the patterns are used as they
are, the few pieces left over are packed first-fit.  Pieces take their places by
their rank within their class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modsift.llm.ranks import numbered
from modsift.llm.tokens import word_ids
from modsift.sources.stored import stored

SEQUENCE = 4096
CLASS_TOKENS = 16
SLICE_BYTES = 8 << 20  # text tokenised at once
BUNDLES = 8  # so many bundles fill a sequence; longer pieces stand alone
PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, bundle bigint, place bigint, bundle_length bigint"
PLACES = "class int, first bigint, stop bigint, per int, first_sequence bigint"


def best_pattern(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes (class k takes k + 1 units) that fits into ``room`` units."""
    value, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for c in range(1, room + 1):
        worth = prices[:c] + value[c - 1::-1][:len(prices[:c])]
        k = int(np.argmax(worth))
        value[c], choice[c] = (worth[k], k) if worth[k] > value[c - 1] else (value[c - 1], -1)
    pattern, c = np.zeros(len(prices), int), room
    while c > 0:
        if choice[c] < 0:
            c -= 1
        else:
            pattern[choice[c]] += 1
            c -= choice[c] + 1
    return float(value[room]), pattern


def cutting_stock(demand: np.ndarray, gap: float = 4e-3, most_columns: int = 5_000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that together they hold exactly ``demand`` pieces of every class.

    Class k has pieces of k + 1 units; a sequence has as many units as there
    are classes.  Columns are added until the linear program is within ``gap``
    of a lower bound or has had ``most_columns``; every piece has a place either way.
    """
    room = len(demand)
    kinds = np.flatnonzero(demand)
    if not len(kinds):
        return []
    # A slight, uneven surplus keeps steps from having no length, on which the program could run in circles.
    need = demand[kinds] + np.linspace(1e-4, 2e-4, len(kinds))
    bound = need @ (kinds + 1) / room
    basis = np.diag(room // (kinds + 1)).astype(float)
    inverse, amount = np.linalg.inv(basis), need / np.diag(basis)
    for turn in range(1, most_columns + 1):
        if turn % 100 == 0:  # rounding errors add up in the updates below
            inverse = np.linalg.inv(basis)
            amount = np.maximum(inverse @ need, 0)
        prices = np.zeros(room)
        prices[kinds] = inverse.sum(0)
        value, pattern = best_pattern(prices, room)
        bound = max(bound, amount.sum() / value)
        if amount.sum() <= (1 + gap) * bound:
            break
        column = inverse @ pattern[kinds]
        usable = np.flatnonzero(column > 1e-9)
        leaves = usable[np.argmin(amount[usable] / column[usable])]
        step = amount[leaves] / column[leaves]
        amount = np.maximum(amount - step * column, 0)
        amount[leaves] = step
        basis[:, leaves] = pattern[kinds]
        inverse[leaves] /= column[leaves]
        rest = np.arange(len(kinds)) != leaves
        inverse[rest] -= np.outer(column[rest], inverse[leaves])

    used, left = [], demand.copy()
    for k in range(len(kinds)):
        pattern, times = np.zeros(room, int), int(amount[k] + 1e-6)
        pattern[kinds] = np.rint(basis[:, k])
        held = pattern > 0
        times = min(times, int((left[held] // pattern[held]).min()))
        if times:
            used.append((pattern, times))
            left -= times * pattern
    open_: list[list] = []  # free units and pattern of each sequence for what rounding left over
    for k in np.flatnonzero(left)[::-1]:
        for _ in range(left[k]):
            spot = next((s for s in open_ if s[0] > k), None)
            if spot is None:
                open_.append(spot := [room, np.zeros(room, int)])
            spot[0] -= k + 1
            spot[1][k] += 1
    return used + [(pattern, 1) for _, pattern in open_]


class _Bundles:
    """Lays pieces end to end into bundles of ``size`` tokens; longer pieces are bundles of their own."""

    def __init__(self, size: int, number: int) -> None:
        self.size, self.number, self.filled, self.open = size, number, 0, []
        self.done: list[tuple] = []

    def add(self, doc: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        if len(ids) >= self.size:
            self.done.append((doc, start, len(ids), zlib.crc32(ids), doc_tokens, self.number, 0, len(ids)))
            self.number += 1
            return
        while len(ids):
            part, ids = ids[:self.size - self.filled], ids[self.size - self.filled:]
            self.open.append((doc, start, len(part), zlib.crc32(part), doc_tokens, self.filled))
            start, self.filled = start + len(part), self.filled + len(part)
            if self.filled == self.size:
                self.close()

    def close(self) -> None:
        self.done += [(*row, self.number, place, self.filled) for *row, place in self.open]
        self.number, self.filled, self.open = self.number + 1, 0, []

    def rows(self) -> pa.RecordBatch:
        """The pieces of all bundles since the last time."""
        columns, self.done = list(zip(*self.done)) or [()] * 8, []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in PIECES.split(", ")])


def tokenised_pieces(docs: DataFrame, tokenizer: str, end_id: int, sequence: int = SEQUENCE,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of at most ``sequence`` ids; each document ends with ``end_id`` (a null text has only that).

    ``bundle`` tells which pieces stay together, ``place`` where in it a piece begins, ``bundle_length`` its tokens.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles = _Bundles(sequence // BUNDLES, TaskContext.get().partitionId() << 40)
        for batch in batches:
            sizes = np.cumsum(batch["bytes"].to_numpy(zero_copy_only=False)) // SLICE_BYTES
            for k in np.unique(sizes):
                a, b = np.searchsorted(sizes, [k, k + 1])
                ids, bounds = word_ids(tokenizer).encode(batch["text"].slice(a, b - a))
                for doc, i, j in zip(batch["doc_id"].slice(a, b - a).to_pylist(), bounds[:-1], bounds[1:]):
                    own = np.append(ids[i:j], np.uint32(end_id)).astype("<u4")
                    for s in range(0, len(own), sequence):
                        bundles.add(doc, s, own[s:s + sequence], len(own))
                yield bundles.rows()
        bundles.close()
        yield bundles.rows()

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text"),
                       F.octet_length(text).cast("bigint").alias("bytes")).mapInArrow(pieces, PIECES)


def pack(pieces: DataFrame, sequence: int = SEQUENCE, class_tokens: int = CLASS_TOKENS) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``; the offsets of a sequence are gapless from 0.

    ``pieces`` comes from ``tokenised_pieces``.  The driver sees only the
    counts of the length classes.  No pieces give no rows.
    """
    pieces = stored(pieces)
    rows = stored(pieces.where("place = 0").select("bundle", "bundle_length").withColumn(
        "class", F.ceil(F.col("bundle_length") / class_tokens).cast("int")))
    demand = np.zeros(-(-sequence // class_tokens), int)
    for kind, count in rows.groupBy("class").count().collect():
        demand[kind - 1] = count
    places, next_sequence, taken = [], 0, np.zeros(len(demand), int)
    for pattern, times in cutting_stock(demand):
        for k in np.flatnonzero(pattern).tolist():
            stop = int(taken[k] + pattern[k] * times)
            places.append((k + 1, int(taken[k]), stop, int(pattern[k]), next_sequence))
            taken[k] = stop
        next_sequence += times
    # At most a few rows for each length class and pattern, however many pieces there are.
    table = F.broadcast(pieces.sparkSession.createDataFrame(places, PLACES))
    ranked = numbered(rows, "class", "bundle", "_rank")
    placed = ranked.join(table, "class").where((F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("stop"))) \
        .withColumn("sequence_id", F.col("first_sequence") + F.floor((F.col("_rank") - F.col("first")) / F.col("per")))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    begins = placed.select("bundle", "sequence_id", F.coalesce(F.sum("bundle_length").over(before), F.lit(0)).alias("_begins"))
    return pieces.join(begins, "bundle").select(
        *[c for c in pieces.columns if c not in ("bundle", "place", "bundle_length")], "sequence_id",
        (F.col("_begins") + F.col("place")).cast("bigint").alias("offset"))
