"""Find hashes that occur in more than one document, without sending one row for every occurrence.

Documents are dealt into chunks of a few megabytes by a hash of their id.  A
chunk sends each distinct hash at most twice, packed by bucket, and gets back
those that other documents hold too.  However common a hash is, a bucket sees
it twice per chunk at most, so no task depends on the most frequent passage.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20  # text per bucket: some million hashes


def chunked(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """(chunk, doc_id, text) dealt by chunk, and the number of buckets for the hashes of all texts."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunk = F.pmod(F.xxhash64(id_col), F.lit(1 + size // CHUNK_BYTES)).cast("bigint")
    rows = docs.select(chunk.alias("chunk"), F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.repartition("chunk"), 1 + size // BUCKET_BYTES


def keys_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket in the upper half, 32 further bits of the hash in the lower half."""
    return (hashes % np.uint64(buckets)) << np.uint64(32) | hashes >> np.uint64(32)


def outer_occurrences(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Positions of each key's first occurrence, and of its last where another text holds it, in key order.

    ``owner`` must not decrease.
    """
    if not len(keys):
        return np.empty(0, "i8")
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys) + 1, bool)
    new[1:-1] = ordered[1:] != ordered[:-1]
    first, last = order[new[:-1]], order[new[1:]]
    return np.stack([first, last], 1).ravel()[np.stack([np.ones(len(first), bool), owner[last] != owner[first]], 1).ravel()]


def by_bucket(chunk: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """Sorted ``keys`` as one row (bucket, chunk, packed lower halves) for each bucket that has any."""
    edges = np.searchsorted(keys, np.arange(buckets + 1, dtype="u8") << np.uint64(32))
    low = keys.astype("u4")
    full = np.flatnonzero(np.diff(edges))
    return pa.table({
        "bucket": pa.array(full, pa.int64()), "chunk": pa.array(np.full(len(full), chunk), pa.int64()),
        "packed": pa.array([low[edges[b]:edges[b + 1]].tobytes() for b in full], pa.binary())})


PACKED = "bucket bigint, chunk bigint, packed binary"
ANSWERS = "bucket bigint, chunk bigint, packed binary, counts binary"


def _shared(table: pa.Table) -> pa.Table:
    """Of one bucket: for each chunk the keys that occur twice or more over all chunks, with their counts."""
    parts = [np.frombuffer(x, "u4") for x in table["packed"].to_pylist()]
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    values, counts = values[counts > 1], counts[counts > 1].astype("u4")
    found = []
    for part in parts:
        part = np.unique(part)
        at = np.searchsorted(values, part)
        hit = np.flatnonzero(at < len(values))
        hit = hit[values[at[hit]] == part[hit]]
        found.append((part[hit].tobytes(), counts[at[hit]].tobytes()))
    return pa.table({"bucket": table["bucket"], "chunk": table["chunk"],
                     "packed": pa.array([a for a, _ in found], pa.binary()),
                     "counts": pa.array([b for _, b in found], pa.binary())})


def shared_keys(docs: DataFrame, buckets: int, keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """For each chunk and bucket, the keys that more than one document holds.

    ``keys`` gives a chunk's keys and their texts.  ``docs`` comes from ``chunked``.
    """
    def sent(table: pa.Table) -> pa.Table:
        found, owner = keys(table)
        return by_bucket(table["chunk"][0].as_py(), found[outer_occurrences(found, owner)], buckets)

    return docs.groupBy("chunk").applyInArrow(sent, PACKED).groupBy("bucket").applyInArrow(_shared, ANSWERS)


def unpacked(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's shared keys in order, and how often each occurs."""
    rows = sorted(zip(*(answers[c].to_pylist() for c in ("bucket", "packed", "counts"))))
    keys = [np.frombuffer(p, "u4").astype("u8") | np.uint64(b) << np.uint64(32) for b, p, _ in rows]
    counts = [np.frombuffer(c, "u4") for *_, c in rows]
    return np.concatenate([np.empty(0, "u8"), *keys]), np.concatenate([np.empty(0, "u4"), *counts])


def looked_up(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Position of each key in ``ordered``, -1 where it isn't there.

    A table of the low bits answers most of the misses first.
    """
    out = np.full(len(keys), -1, "i8")
    if len(ordered):
        bits = np.uint64((1 << max(10, int(len(ordered) * 8).bit_length())) - 1)
        table = np.zeros(int(bits) + 1, bool)
        table[ordered & bits] = True
        maybe = np.flatnonzero(table[keys & bits])
        at = np.minimum(np.searchsorted(ordered, keys[maybe]), len(ordered) - 1)
        hit = ordered[at] == keys[maybe]
        out[maybe[hit]] = at[hit]
    return out
