"""Token ids of whole texts, encoding each distinct word once per worker.

For tokenizers that never join text across white space, such as the one packing
uses, the ids of a text are those of its words in a row.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from modsift.llm.repeats import looked_up
from modsift.llm.words import words_of

MOST_WORDS = 1_500_000  # remembered words of a worker; beyond that it starts anew


class WordIds:
    """Remembers the ids of words by their hash: a sorted array of hashes, and where their ids lie."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.start, self.length = np.empty(0, "u8"), np.empty(0, "i8"), np.empty(0, "i4")
        self.ids = np.empty(0, "u4")

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        new = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        length = np.fromiter(map(len, new), "i4", len(new))
        at = np.searchsorted(self.hashes, hashes)
        self.start = np.insert(self.start, at, len(self.ids) + np.cumsum(length) - length)
        self.length = np.insert(self.length, at, length)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in new for i in x), "u4", int(length.sum()))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the bounds of each text in them."""
        words = words_of(texts)
        distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > MOST_WORDS:
            self.forget()
        new = np.flatnonzero(looked_up(distinct, self.hashes) < 0)
        if len(new):
            data = words.data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self._learn(distinct[new], [data[a:b].decode() for a, b in spans])
        at = np.searchsorted(self.hashes, distinct)[inverse]
        length, start = self.length[at], self.start[at]
        ends = np.cumsum(length, dtype="i8")
        ids = self.ids[np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.concatenate([[0], ends])[words.bounds]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The worker's one ``WordIds`` for the tokenizer file at ``path``."""
    return WordIds(path)
