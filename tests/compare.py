"""Compare a Spark result with a DuckDB result as multisets of rows (floats to 6 places, times in UTC)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "chat_messages", "guild_members", "guild_commands", "bot_settings", "phrase_lexicon", "scam_templates",
    "classifier_scores", "feedback_events", "report_stream", "delete_attempts", "labelled_messages",
    "legacy_feedback",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def diff(left, right, limit=5):
    """Rows only in left, rows only in right (multiset difference), at most ``limit`` each."""
    a, b = Counter(left), Counter(right)
    only_a = sorted((a - b).elements(), key=_key)[:limit]
    only_b = sorted((b - a).elements(), key=_key)[:limit]
    return only_a, only_b
