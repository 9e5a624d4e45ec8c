"""Small DataFrames with the declared table schemas, built row by row in tests."""

from __future__ import annotations

import datetime as dt

from modsift.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 9, 1, 12, 0, 0)


def table(spark, name, rows):
    """Rows as dicts (missing fields null) in the declared schema of ``name``."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def message(i, text, **kw):
    """A chat message row with sensible defaults (made up for the test)."""
    row = dict(message_id=i, guild_id=100, channel_id=7, author_id=1000 + i, author_is_bot=False,
               author_username=f"user{i}", author_created_at=T0 - dt.timedelta(days=400), content=text,
               mentions_everyone=False, mention_ids=[], attachment_count=0, created_at=T0, received_at=T0)
    row.update(kw)
    return row


def values(df, col, key="message_id"):
    return {r[key]: r[col] for r in df.collect()}
