"""Link documents with similar sets of word shingles, exactly, by signature trees.

Nodes of a tree hold the bitwise OR of their members' token bitmaps and the
range of their sizes.  Two nodes can only hold a link if the tokens they may
share suffice for the smallest sizes in them, so whole pairs of branches are
left out at once.

The top of the tree is spread over the cluster.  Against all other documents
together, a document can share at most the shingles that any of them holds;
most documents fail this first bound and are done.  The rest are grouped by
their rarest shingles: linked documents share one of these, so no link crosses
groups.  Inside the groups trees of documents are traversed against each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modsift.llm.components import components
from modsift.llm.repeats import chunked, keys_of, looked_up, shared_keys, unpacked
from modsift.llm.words import mixed, words_of
from modsift.sources.stored import stored

BITMAP_WORDS = 32  # of 64 bits
FANOUT = 8
BLOCK_DOCS = 4096  # larger groups are cut into blocks, every two of which meet in a task of their own
BIN_DOCS = 2048  # small groups share tasks up to about this size
PAIRS_AT_ONCE = 1 << 14
SETS = "doc_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, rare array<bigint>, shingles binary"


def shingled(texts: pa.ChunkedArray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct shingle hashes of each text in order, the text of each, and the number of texts.

    A text with fewer than ``length`` words has all of them as its only shingle.
    """
    words = words_of(texts, lower=True)
    first, hashes = words.runs(length)
    owner, counts = words.owner[first], np.diff(words.bounds)
    for n in range(1, length):
        short = np.flatnonzero(counts == n)
        if len(short):
            starts, runs = words.runs(n)
            at = np.searchsorted(starts, words.bounds[short])
            owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, runs[at] ^ np.uint64(n)])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new], len(counts)


class Forest:
    """Sets of some documents and who is linked with whom so far."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        self.root = np.arange(len(sets))
        bits = np.zeros((len(sets), BITMAP_WORDS), "u8")
        for row, s in zip(bits, sets):
            np.bitwise_or.at(row, (s >> np.uint64(6)) % np.uint64(BITMAP_WORDS), np.uint64(1) << (s & np.uint64(63)))
        # A bitmap hides the shingles that fall on a bit already set.
        hidden = self.sizes - np.bitwise_count(bits).sum(1)
        self.levels = [(bits, self.sizes, self.sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, hidden = self.levels[-1]
            cut = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, cut), np.minimum.reduceat(low, cut),
                                np.maximum.reduceat(high, cut), np.maximum.reduceat(hidden, cut)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether any member of node ``a`` may be linked with any of node ``b``."""
        bits, low, high, hidden = self.levels[level]
        near = (self.percent * low[a] <= 100 * high[b]) & (self.percent * low[b] <= 100 * high[a])
        shared = np.bitwise_count(bits[a] & bits[b]).sum(1, dtype="i8") + np.minimum(hidden[a], hidden[b])
        return near & ((100 + self.percent) * shared >= self.percent * (low[a] + low[b]))

    def link(self, one: int, others: np.ndarray) -> None:
        """Compare the whole sets of ``one`` and ``others``, and join the components of those similar enough."""
        sizes = self.sizes[others]
        hits = looked_up(np.concatenate([self.sets[k] for k in others]), self.sets[one]) >= 0
        common = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype="i8")
        similar = others[100 * common >= self.percent * (self.sizes[one] + sizes - common)]
        roots = np.unique(self.root[np.append(similar, one)])
        if len(roots) > 1:
            self.root[np.isin(self.root, roots)] = roots[0]

    def traverse(self, group: np.ndarray) -> None:
        """Find all components inside each ``group`` (equal values are adjacent).

        Pairs that are connected already need no comparison, so each group is
        first compared with its first member, which settles groups of near copies.
        """
        edges = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        for a, b in zip(edges, np.append(edges[1:], len(group))):
            if b - a > 1:
                self.link(a, np.arange(a + 1, b))
        top = len(self.levels) - 1
        waiting = [(top, np.zeros(1, "i8"), np.zeros(1, "i8"))]
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > PAIRS_AT_ONCE:
                half = len(a) // 2
                waiting += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            span = FANOUT ** level
            last = len(group) - 1
            # Groups lie in order, so only the end of a and the start of b can share one.
            meet = group[np.minimum((a + 1) * span - 1, last)] >= group[b * span]
            a, b = a[meet], b[meet]
            ok = self.possible(level, a, b)
            a, b = a[ok], b[ok]
            if level:
                step = np.arange(FANOUT)
                below = len(self.levels[level - 1][0])
                x = np.repeat(a[:, None] * FANOUT + step, FANOUT, 1).ravel()
                y = np.tile(b[:, None] * FANOUT + step, FANOUT).ravel()
                keep = (x <= y) & (y < below)
                waiting.append((level - 1, x[keep], y[keep]))
                continue
            keep = (a < b) & (group[a] == group[b]) & (self.root[a] != self.root[b])
            a, b = a[keep], b[keep]
            order = np.argsort(a, kind="stable")
            a, b = a[order], b[order]
            cuts = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else []
            for i, j in zip(cuts, np.append(cuts[1:], len(a))):
                others = b[i:j][self.root[b[i:j]] != self.root[a[i]]]
                if len(others):
                    self.link(a[i], others)


def _links(table: pa.Table, percent: int) -> pa.Table:
    """(a, b): each document of a task's groups with the smallest one it is connected with there."""
    table = table.sort_by([("group", "ascending"), ("n_shingles", "ascending"), ("doc_id", "ascending")])
    ids = table["doc_id"].to_numpy()
    forest = Forest([np.frombuffer(x, "u8") for x in table["shingles"].to_pylist()], percent)
    forest.traverse(table["group"].to_numpy())
    lowest = np.full(len(ids), np.iinfo("i8").max)
    np.minimum.at(lowest, forest.root, ids)
    to = lowest[forest.root]
    return pa.table({"a": ids[to < ids], "b": to[to < ids]})


def link_similar(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if the intersection of their shingle sets (words
    with A-Z lower-cased) is at least ``percent`` of the union; the component is
    the smallest id reachable over links.  Documents without words are linked
    with nothing.  Copies are represented by the smallest id, never paired.
    Shingles are compared by 64-bit hashes.
    """
    rows, buckets = chunked(docs, id_col, text_col)
    buckets *= 2

    def keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, owner, _ = shingled(table["text"], shingle)
        return keys_of(hashes, buckets), owner

    def bounded(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Set sizes of a chunk; shingles only where other documents hold enough of them."""
        hashes, owner, n = shingled(table["text"], shingle)
        own = keys_of(hashes, buckets)
        known, counts = unpacked(answers)
        at = looked_up(own, known)
        often = np.where(at >= 0, counts[at] if len(counts) else 0, 0)
        bounds = np.searchsorted(owner, np.arange(n + 1))
        spread, digests, rare, sets = mixed(hashes), np.zeros((2, n), "u8"), [None] * n, [None] * n
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            size = int(b - a)
            spare = size - -(-percent * size // 100)  # shingles that a linked document may lack
            if size and np.count_nonzero(often[a:b] == 0) <= spare:
                digests[:, k] = hashes[a:b].sum(), spread[a:b].sum()
                first = np.lexsort((own[a:b], often[a:b]))[:spare + 1]
                rare[k] = own[a:b][first[often[a:b][first] > 0]].astype("i8")
                sets[k] = hashes[a:b].tobytes()
        return pa.table({
            "doc_id": table["doc_id"], "n_shingles": pa.array(np.diff(bounds), pa.int64()),
            "digest_a": digests[0].astype("i8"), "digest_b": digests[1].astype("i8"),
            "rare": pa.array(rare, pa.list_(pa.int64())), "shingles": pa.array(sets, pa.binary())})

    shared = shared_keys(rows, buckets, keys)
    sets = stored(rows.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(bounded, SETS))

    # Equal sets are one class, represented by its smallest document.
    same = ["n_shingles", "digest_a", "digest_b"]
    able = sets.where("shingles IS NOT NULL")
    classes = stored(able.groupBy(same).agg(F.min("doc_id").alias("first_id")))
    firsts = stored(able.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
                    .select("doc_id", F.explode("rare").alias("key")))
    lowest = stored(firsts.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n"))
    near = firsts.join(lowest, "key").where("doc_id > b").select(F.col("doc_id").alias("a"), "b")
    groups = stored(components(near).select(F.col("node").alias("doc_id"), F.col("component").alias("group")))

    blocks = groups.groupBy("group").count().select("group", F.ceil(F.col("count") / BLOCK_DOCS).alias("blocks"))
    blocks = stored(blocks)
    bins = 1 + groups.count() // BIN_DOCS
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    across = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    tasks = groups.join(blocks, "group").withColumn("_own", own).withColumn("_other", across).withColumn(
        "task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(bins))).otherwise(
            F.xxhash64("group", F.least("_own", "_other"), F.greatest("_own", "_other"))))
    found = sets.select("doc_id", "n_shingles", "shingles").join(tasks.select("doc_id", "group", "task"), "doc_id") \
        .groupBy("task").applyInArrow(lambda table: _links(table, percent), "a bigint, b bigint")
    linked = stored(found)
    if blocks.where("blocks > 1").isEmpty():
        linked = linked.select(F.col("a").alias("first_id"), F.col("b").alias("_to"))
    else:  # the blocks of a group have each found a part of its links
        linked = components(linked).select(F.col("node").alias("first_id"), F.col("component").alias("_to"))
    final = stored(classes.join(linked, "first_id", "left").select(*same, F.coalesce("_to", "first_id").alias("_component")))
    return sets.join(final, same, "left").select(
        "doc_id", "n_shingles",
        F.coalesce(F.when(F.col("shingles").isNotNull(), F.col("_component")), "doc_id").alias("component_id"))
