"""Cut a corpus into shards of nearly equal bytes that never separate equal texts.

Texts are ordered by hash.  Equal texts share a hash, so they sit in the same
cell of the hash range; cells are the atoms that a cut never splits.  The
smallest capacity for which a greedy pass needs no more than the wanted number
of shards is found by binary search, and the cuts are placed for it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modsift.llm.ranks import numbered
from modsift.sources.stored import stored

CELL_BITS = 16
ROW_OVERHEAD = 8  # bytes that a row takes in a shard besides its text


def minimax_cuts(sizes: list[int], shards: int) -> tuple[int, list[int]]:
    """Smallest possible largest shard over contiguous ``sizes``, and where each of the ``shards`` ends.

    Among the cuts that keep the capacity, each one lies as near as it can to
    an even share, so that the last shard isn't left with the remainder.
    """
    ends = [0, *accumulate(sizes)]
    total, last = ends[-1], len(sizes)

    def reach(start: int, capacity: int) -> int:
        return bisect_right(ends, ends[start] + capacity) - 1

    def enough(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = reach(at, capacity)
        return at == last

    low, high = max([0, *sizes]), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)

    earliest = [last]  # the first position from which the remaining shards suffice
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - low))
    cuts, at = [], 0
    for k, first in enumerate(reversed(earliest), 1):
        even = bisect_left(ends, total * k / shards)
        if even and total * k / shards - ends[even - 1] < ends[min(even, last)] - total * k / shards:
            even -= 1
        at = max(at, first, min(even, reach(at, low)))
        cuts.append(at)
    return low, cuts


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                   cell_bits: int = CELL_BITS) -> DataFrame:
    """One row per document: id, ``size`` (bytes of text plus overhead), ``text_crc32``, ``shard`` and ``slot``.

    Equal texts (null counts as empty) get the same shard; slots are gapless
    from 0 in every shard.  The largest shard exceeds the optimum over single
    texts by at most one cell, ``2 ** -cell_bits`` of all bytes on average.
    The cell sizes, at most ``2 ** cell_bits`` rows, are all that reaches the
    driver.  An empty table gives an empty result; repeated rows stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - cell_bits).cast("int").alias("_cell"),
    ))
    cells = sorted(rows.groupBy("_cell").agg(F.sum("size")).collect())
    _, cuts = minimax_cuts([size for _, size in cells], shards)
    # A cut before position p keeps the cells up to that of position p - 1.
    bounds = [cells[cut - 1][0] if cut else -1 for cut in cuts[:-1]]
    shard = sum((F.when(F.col("_cell") > b, 1).otherwise(0) for b in bounds), F.lit(0))
    return numbered(rows.withColumn("shard", shard.cast("int")).drop("_cell"), "shard", "doc_id", "slot")
