"""Letter-and-digit terms of whole texts, as hashes: what search compares."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modsift.llm.words import Words, words_of

# Everything but ASCII's letters and digits ends a term; bytes above 127 belong to other letters.
_KEPT = np.arange(256, dtype="u1")
_KEPT[[b for b in range(128) if not chr(b).isalnum()]] = 32


def terms_of(texts: pa.ChunkedArray | pa.Array) -> Words:
    """Terms of a text column with A-Z lower-cased; null is an empty text."""
    column = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, values = column.buffers()
    if values is None:
        return words_of(column)
    spaced = pa.py_buffer(_KEPT[np.frombuffer(values, "u1")])
    return words_of(pa.LargeStringArray.from_buffers(len(column), offsets, spaced, offset=column.offset), lower=True)
