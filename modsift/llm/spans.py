"""Remove passages that an earlier document holds too, found by difference-cover anchors.

The positions 0, 1 and 3 modulo 7 have every difference modulo 7, so two equal
runs of 13 words, wherever they lie, share an offset below 7 at which both
positions belong to the cover.  It is therefore enough to compare the 7-word
anchors at cover positions, three in seven.  Only around anchors that another
document shares are whole windows hashed, compared and removed.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from modsift.llm.repeats import chunked, keys_of, looked_up, outer_occurrences, shared_keys, unpacked
from modsift.llm.words import Words, words_of

PERIOD, COVER = 7, (0, 1, 3)
WINDOWS = "bucket bigint, chunk bigint, hashes binary, docs binary"
KEPT = "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"


def _anchors(words: Words, window: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of every anchor at a cover position of its text."""
    starts, hashes = words.runs(window - PERIOD + 1)
    place = (starts - words.bounds[words.owner[starts]]) % PERIOD
    on = np.isin(place, COVER)
    return starts[on], keys_of(hashes[on], buckets)


def _ids(table: pa.Table) -> np.ndarray:
    """Document ids; a null one counts as larger than all others."""
    return pc.fill_null(table["doc_id"], np.iinfo("i8").max).to_numpy()


def _earliest(table: pa.Table) -> pa.Table:
    """Of one bucket: for each chunk the windows that several documents hold, with the smallest id among these."""
    hashes = [np.frombuffer(x, "u8") for x in table["hashes"].to_pylist()]
    docs = np.concatenate([np.frombuffer(x, "i8") for x in table["docs"].to_pylist()])
    together = np.concatenate(hashes)
    order = np.argsort(together)
    values, first = np.unique(together[order], return_index=True)
    lowest, highest = np.minimum.reduceat(docs[order], first), np.maximum.reduceat(docs[order], first)
    values, lowest = values[lowest < highest], lowest[lowest < highest]
    found = []
    for part in hashes:
        part = np.unique(part)
        at = looked_up(part, values)
        found.append((part[at >= 0].tobytes(), lowest[at[at >= 0]].tobytes()))
    return pa.table({"bucket": table["bucket"], "chunk": table["chunk"],
                     "hashes": pa.array([a for a, _ in found], pa.binary()),
                     "docs": pa.array([b for _, b in found], pa.binary())})


def remove_repeated_spans(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined by blanks).

    A word goes if a window of ``window`` words (more than 7) over it also
    starts in a document with a smaller id.  Windows are judged on the texts as
    given.  A null text has no words; a null id counts as the largest; of rows with one id none counts as
    earlier.  Windows are compared by 64-bit hashes.
    """
    rows, buckets = chunked(docs, id_col, text_col)

    def anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = words_of(table["text"])
        starts, keys = _anchors(words, window, buckets)
        return keys, words.owner[starts]

    def windows(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        """Windows around shared anchors, for the smallest and the largest document of the chunk that holds each."""
        by_id = table.sort_by("doc_id")
        words = words_of(by_id["text"])
        starts, keys = _anchors(words, window, buckets)
        shared = np.zeros(len(words.hashes) + PERIOD + 1, "i4")
        shared[starts[looked_up(keys, unpacked(answers)[0]) >= 0] + 1] = 1
        shared = np.cumsum(shared)
        first, hashes = words.runs(window)
        near = shared[first + PERIOD] > shared[first]
        first, hashes = first[near], hashes[near]
        owner = words.owner[first]
        outer = outer_occurrences(hashes, owner)
        bucket = (hashes[outer] % np.uint64(buckets)).astype("i8")
        outer = outer[np.argsort(bucket, kind="stable")]
        edges = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])
        ids = _ids(by_id)[owner[outer]] if len(outer) else np.empty(0, "i8")
        full = np.flatnonzero(np.diff(edges))
        return pa.table({
            "bucket": pa.array(full, pa.int64()), "chunk": pa.array([key[0].as_py()] * len(full), pa.int64()),
            "hashes": pa.array([hashes[outer[edges[b]:edges[b + 1]]].tobytes() for b in full], pa.binary()),
            "docs": pa.array([ids[edges[b]:edges[b + 1]].astype("i8").tobytes() for b in full], pa.binary())})

    def kept(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        words, ids = words_of(table["text"]), _ids(table)
        values = np.concatenate([np.empty(0, "u8"), *(np.frombuffer(x, "u8") for x in answers["hashes"].to_pylist())])
        lowest = np.concatenate([np.empty(0, "i8"), *(np.frombuffer(x, "i8") for x in answers["docs"].to_pylist())])
        order = np.argsort(values)
        first, hashes = words.runs(window)
        at = looked_up(hashes, values[order])
        first, at = first[at >= 0], at[at >= 0]
        first = first[lowest[order][at] < ids[words.owner[first]]]
        change = np.zeros(len(words.hashes) + 1, "i4")
        change[first] += 1
        change[first + window] -= 1
        stay = np.cumsum(change)[:-1] == 0
        texts, removed = [], []
        for k, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            told = words.text(k).split()
            removed.append(int(b - a - np.count_nonzero(stay[a:b])))
            texts.append(b" ".join(compress(told, stay[a:b].tolist()) if removed[-1] else told))
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(np.diff(words.bounds), pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()),
                         "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})

    by_chunk = rows.groupBy("chunk")
    around = by_chunk.cogroup(shared_keys(rows, buckets, anchors).groupBy("chunk")).applyInArrow(windows, WINDOWS)
    earliest = around.groupBy("bucket").applyInArrow(_earliest, WINDOWS)
    return by_chunk.cogroup(earliest.groupBy("chunk")).applyInArrow(kept, KEPT)
