"""Best-template similarity for very large message volumes: a narrow plan with hashed n-grams.

Each Arrow batch of (message_id, normalised text) is scored inside its task, as by
the exact matcher, but n-grams are reduced to 64-bit xxhash ids, counted per message, and the same
closed-form per-message TF-IDF cosine is evaluated against a template index
shipped with the task.  There is no shuffle and no exploded row.

Approximation: two different n-grams with the same 64-bit id count as one
term.  With a message of k distinct n-grams and a template vocabulary of V
terms the chance of any collision is about k * V / 2**64 (below 1e-12 for
k = 10**4, V = 10**5), far inside the allowed 0.02 similarity error.  The
template index must be small (at most ``MAX_TEMPLATES`` templates, checked).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modsift.functions.text import normalize_text
from modsift.operators.similarity import (
    HIGHLY_SIMILAR_THRESHOLD, SIMILAR_REASONS, SIMILAR_THRESHOLD, TemplateIndex, TemplateScores, best_template, template_rows,
    word_ngrams)

MAX_TEMPLATES = 5000  # more are matched by the exact joins
OUTPUT_SCHEMA = "message_id long, max_similarity double, matched_category string, reasons array<string>"


@lru_cache(maxsize=1 << 16)
def _word_ids(word: str) -> tuple[int, ...]:
    return tuple(map(xxhash.xxh64_intdigest, word_ngrams(word)))


def ngram_ids(normalized: str) -> Counter:
    """Counts of hashed word-bounded character n-grams (same n-grams as the exact matcher)."""
    return Counter(chain.from_iterable(map(_word_ids, filter(None, normalized.split(" ")))))


def _reasons(s: float) -> list[str]:
    if s >= HIGHLY_SIMILAR_THRESHOLD:
        return list(SIMILAR_REASONS)
    if s >= SIMILAR_THRESHOLD:
        return SIMILAR_REASONS[:1]
    return []


@lru_cache(maxsize=8)
def _index_for(spec: tuple[tuple[int, str, str], ...]) -> TemplateScores:
    """One index per template set and Python worker, reused across batches."""
    return TemplateScores(list(spec), ngram_ids)


def approximate_best_template(messages: DataFrame, templates: DataFrame, text_col: str = "content",
                              limit: int = MAX_TEMPLATES) -> DataFrame:
    """(message_id, max_similarity, matched_category, reasons) per message, scored batch by batch."""
    spec = template_rows(templates, limit)
    if spec is None:
        return best_template(messages, TemplateIndex(templates), text_col).drop("matched_template_idx")

    def score(batches):
        index = _index_for(spec)
        for pdf in batches:
            res = [index.best(t or "") for t in pdf["normalized"]]
            sims = [r[0] for r in res]
            yield pd.DataFrame({
                "message_id": pdf["message_id"],
                "max_similarity": sims,
                "matched_category": [r[2] for r in res],
                "reasons": [_reasons(s) for s in sims],
            })

    texts = messages.select("message_id", normalize_text(F.col(text_col)).alias("normalized"))
    return texts.mapInPandas(score, OUTPUT_SCHEMA)


def template_tier(templates: DataFrame, limit: int = MAX_TEMPLATES) -> dict[str, Callable]:
    """The argument that turns on the template tier of ``detect``: a scorer in the row, or joins above ``limit`` templates."""
    spec = template_rows(templates, limit)
    if spec is None:
        index = TemplateIndex(templates)
        return {"template_match": lambda messages: best_template(messages, index)}
    return {"template_scorer": _scorer(spec)}


def _scorer(spec: tuple[tuple[int, str, str], ...]) -> Callable[[Column], Column]:
    """Column function: normalised text -> struct<max_similarity, matched_category>, null for null input.

    Used inside the detection projection on the gated rows only (others pass
    null), so the template tier needs no join and no second pass over messages.
    """
    @F.pandas_udf("struct<max_similarity double, matched_category string>")
    def score(texts: pd.Series) -> pd.DataFrame:
        index = _index_for(spec)
        sims, cats = [], []
        for t in texts:
            if t is None:
                sims.append(None)
                cats.append(None)
            else:
                s, _, c = index.best(t)
                sims.append(s)
                cats.append(c)
        return pd.DataFrame({"max_similarity": sims, "matched_category": cats})

    return score
