"""Document quality from its lines: a linear-chain conditional random field over good and bad lines.

Each line is described by its own looks and those of the lines before and after
it.  The chain adds how well good and bad lines go together.  Forward-backward
sums give the chance of every line to be good given the whole text; weighted by
length, they make up the document's score.  The chain is fitted on a bounded
sample of labelled documents, all of whose lines bear the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modsift.llm.words import words_of

SAMPLE_DOCS = 3_000  # labelled documents to fit on, at most
SAMPLE_LINES = 50_000  # and their lines
STEPS, RATE, SHRINK = 300, 0.1, 1e-5
SLICE_BYTES = 8 << 20  # text measured at once
SYMBOLS = "#*$%&|<>~^=_{}[]\\@+"
LOOKS = ["long", "symbols", "bare", "shouted", "exclaimed", "digits", "word_length", "same_word", "repeated_words", "repeated_line"]


def _per_line(lines: np.ndarray, n: int, values: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(lines, values, n).astype(float)


def _repeated(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which keys occur more than once with the same owner."""
    order = np.lexsort((keys, owner))
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


@dataclass
class Lines:
    """All lines with a word of some texts; text k has the lines ``bounds[k]`` to ``bounds[k + 1]``.

    ``looks`` has one row per line, ``lengths`` their bytes.  A text without words has one empty line.
    """

    looks: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def described(self) -> np.ndarray:
        """Looks of each line and of its neighbours in the text, and a constant."""
        n = len(self.looks)
        inside = np.ones((n + 1, 1))
        inside[self.bounds] = 0
        before = np.concatenate([self.looks[:1], self.looks[:-1]]) * inside[:-1]
        after = np.concatenate([self.looks[1:], self.looks[-1:]]) * inside[1:]
        return np.concatenate([np.ones((n, 1)), self.looks, before, after, inside[:-1], inside[1:]], 1)


def lines_of(texts: pa.ChunkedArray | pa.Array) -> Lines:
    """The lines of a text column; null is an empty text."""
    words = words_of(texts)
    breaks = np.flatnonzero(words.data == 10)
    # Number the lines with words over all texts; a new text begins a new line.
    raw = np.searchsorted(breaks, words.starts) + words.owner
    new = np.ones(len(raw), bool)
    new[1:] = raw[1:] != raw[:-1]
    line, first = np.cumsum(new) - 1, np.flatnonzero(new)
    n = len(first)
    count = _per_line(line, n)

    def bytes_in(chars: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each word has."""
        sums = np.concatenate([[0], np.cumsum(chars, dtype="i8")])
        return sums[words.ends] - sums[words.starts]

    data, size = words.data, words.ends - words.starts
    symbols = bytes_in(np.isin(data, np.frombuffer(SYMBOLS.encode(), "u1"))) > 0
    upper, lower = bytes_in((data >= 65) & (data <= 90)), bytes_in((data >= 97) & (data <= 122))
    letters = upper + lower + bytes_in(data > 127)
    digits = bytes_in((data >= 48) & (data <= 57))
    exclaimed = data[words.ends - 1] == 33 if len(data) else np.empty(0, bool)
    same = np.zeros(len(line), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (line[1:] == line[:-1])
    start, runs = words.runs(4)
    repeats = np.zeros(len(line), bool)
    repeats[start[_repeated(runs, words.owner[start])]] = True
    # The sum of a line's mixed hashes, with their places, stands for the line.
    place = np.arange(len(line)) - np.repeat(first, count.astype(int))
    whole = np.add.reduceat(words.hashes * (2 * place + 1).astype("u8"), first) if n else np.empty(0, "u8")
    length = _per_line(line, n, size)
    looks = np.stack([np.log1p(count) / 5, *(_per_line(line, n, x) / count for x in (symbols, letters + digits == 0, (upper > 1) & (lower == 0), exclaimed)),
                      _per_line(line, n, digits) / length, length / count / 10,
                      *(_per_line(line, n, x) / count for x in (same, repeats)), _repeated(whole, words.owner[first])], 1)

    held = np.bincount(words.owner[first], minlength=len(words.bounds) - 1)
    bounds = np.concatenate([[0], np.cumsum(np.maximum(held, 1))])
    full = np.repeat(held > 0, np.maximum(held, 1))
    out = Lines(np.zeros((len(full), len(LOOKS))), np.ones(len(full)), bounds)
    out.looks[full], out.lengths[full] = looks, length
    return out


def _running_products(steps: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Products of each chain's 2 x 2 matrices up to every line, scaled; ``place`` counts the lines of a chain from 0.

    The products double their reach in every turn, over all chains at once.
    """
    out, reach = steps, 1
    while reach <= place.max(initial=0):
        longer = place[reach:] >= reach
        joined = np.einsum("nij,njk->nik", out[:-reach][longer], out[reach:][longer])
        out = out.copy()
        out[reach:][longer] = joined / joined.max((1, 2), keepdims=True)
        reach *= 2
    return out


def marginals(scores: np.ndarray, together: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each line to be good, and of each line and the one before it to be (bad, good) x (bad, good).

    ``scores`` are the lines' log odds, ``together`` those of two neighbours, ``bounds`` where chains begin and end.
    Pairs across chains are 0.
    """
    size = np.diff(bounds)
    place = np.arange(len(scores)) - np.repeat(bounds[:-1], size)
    left = np.repeat(size, size) - 1 - place
    own = np.exp(np.stack([-scores, scores], 1).clip(-60, 60) / 2)
    links = np.exp(together - together.max())
    steps = links * own[:, None, :]
    steps[place == 0] = own[place == 0][:, None, :] * np.eye(2)
    forward = _running_products(steps, place).sum(1)
    back = (links.T * own[:, None, :])
    back[left == 0] = own[left == 0][:, None, :] * np.eye(2)
    backward = _running_products(back[::-1], left[::-1]).sum(1)[::-1]
    both = forward * backward / own + 1e-200
    pairs = forward[:-1, :, None] * links * backward[1:, None, :] + 1e-200
    pairs = pairs / pairs.sum((1, 2), keepdims=True) * (place[1:] > 0)[:, None, None]
    return both[:, 1] / both.sum(1), pairs


@dataclass
class LineField:
    """A fitted chain: weights of what describes a line, and log odds of neighbours (bad, good) x (bad, good)."""

    weights: np.ndarray
    together: np.ndarray

    def document_scores(self, texts: pa.ChunkedArray | pa.Array) -> np.ndarray:
        """The share of each text that is good."""
        lines = lines_of(texts)
        if not len(lines.lengths):
            return np.empty(0)
        good, _ = marginals(lines.described @ self.weights, self.together, lines.bounds)
        return np.add.reduceat(good * lines.lengths, lines.bounds[:-1]) / np.add.reduceat(lines.lengths, lines.bounds[:-1])


def fitted(described: np.ndarray, labels: np.ndarray, bounds: np.ndarray) -> LineField:
    """Climbs the penalised likelihood of the chains' labels with steps of adapted length (Adam)."""
    n, width = len(described), described.shape[1]
    inner = np.ones(n, bool)
    inner[bounds[:-1]] = False
    told = np.zeros((2, 2))
    np.add.at(told, (labels[:-1][inner[1:]], labels[1:][inner[1:]]), 1)
    values, mean, square = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for turn in range(1, STEPS + 1):
        good, pairs = marginals(described @ values[:width], values[width:].reshape(2, 2), bounds)
        slope = np.concatenate([described.T @ (labels - good), (told - pairs.sum(0)).ravel()]) / n - SHRINK * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values += RATE * mean / (1 - 0.9 ** turn) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return LineField(values[:width], values[width:].reshape(2, 2))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines' looks of each text, packed."""
    for batch in batches:
        for part in _slices(batch):
            lines = lines_of(part["text"])
            looks = lines.looks.astype("f4")
            yield pa.RecordBatch.from_arrays(
                [part["draw"], part["label"], pa.array(np.diff(lines.bounds), pa.int64()),
                 pa.array([looks[a:b].tobytes() for a, b in zip(lines.bounds, lines.bounds[1:])], pa.binary())],
                ["draw", "label", "n_lines", "looks"])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``SLICE_BYTES`` of text each."""
    part = np.cumsum(batch["text"].cast(pa.large_binary()).fill_null(b"").to_pandas().str.len()).to_numpy() // SLICE_BYTES
    for k in np.unique(part):
        a, b = np.searchsorted(part, [k, k + 1])
        yield batch.slice(a, b - a)


def fit_lines(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality") -> LineField:
    """A chain fitted on up to ``SAMPLE_DOCS`` labelled documents and ``SAMPLE_LINES`` lines, drawn by a hash of their ids.

    Labels are 1 for good, 0 for bad; rows with another label or none are left
    out, as are texts with over a tenth of these lines.  Without any rows
    nothing is known, and every text scores one half.
    """
    usable = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label")).distinct()
    drawn = usable.join(docs.select(id_col), id_col, "left_semi").withColumn("draw", F.xxhash64(id_col)) \
        .orderBy("draw", "label").limit(SAMPLE_DOCS)
    sample = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(drawn), id_col).select("draw", "label", "text")
    measured = sample.mapInArrow(_measured, "draw bigint, label int, n_lines bigint, looks binary")
    total = F.sum("n_lines").over(Window.orderBy("draw", "label", "looks"))  # a few thousand rows at most
    rows = measured.where(F.col("n_lines") <= SAMPLE_LINES // 10).withColumn("_total", total) \
        .where(F.col("_total") <= SAMPLE_LINES).toPandas()
    if not len(rows):
        return LineField(np.zeros(1 + 3 * len(LOOKS) + 2), np.zeros((2, 2)))
    looks = np.frombuffer(b"".join(rows["looks"]), "f4").reshape(-1, len(LOOKS)).astype(float)
    bounds = np.concatenate([[0], np.cumsum(rows["n_lines"])])
    return fitted(Lines(looks, np.ones(len(looks)), bounds).described, np.repeat(rows["label"], rows["n_lines"]).to_numpy(), bounds)


def score_documents(docs: DataFrame, field: LineField, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` plus ``name``, from 0 (all bad) to 1 (all good); null and empty texts count as one empty line."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        part = np.cumsum(texts.fillna("").str.len().to_numpy()) // SLICE_BYTES
        found = [field.document_scores(pa.array(texts[part == k], pa.large_string())) for k in np.unique(part)]
        return pd.Series(np.concatenate([np.empty(0), *found]))

    return docs.withColumn(name, scores(text_col))
