"""Compute-once fence for expensive derived columns.

Catalyst pushes a filter below the projection that computes the filtered
column and substitutes the column's expression into the filter; filters get no
common-subexpression elimination, so a condition on, say, a rule score would
re-run the text normalisation once per lexicon phrase.  Emitting the rows
through a one-element ``inline`` generator makes the derived values plain
attributes of the generator's output, which filters cannot be pushed below.
The generator is narrow (no shuffle) and keeps whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """Same rows and columns; derived columns are evaluated once, before any later filter."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
