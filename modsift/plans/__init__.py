"""Query functions: each takes ``(spark, base_dir)`` and returns a DataFrame.

Beside them, the ``*_sql`` modules restate in plain DuckDB SQL what many of
the queries return, as top-level constants ``<QUERY>_SQL`` over the raw
tables registered as views under their own names.  The tests run both and
compare; they are checks, not the implementation.
"""

from __future__ import annotations

import importlib

SQL_MODULES = ["messages_sql", "config_sql", "detection_sql", "feedback_sql", "dataset_sql", "evaluation_sql",
               "templates_sql", "streams_sql"]


def oracle_statements() -> dict[str, str]:
    """Map of query name to its SQL restatement."""
    out = {}
    for name in SQL_MODULES:
        try:
            mod = importlib.import_module(f"{__name__}.{name}")
        except ModuleNotFoundError:
            continue
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                out[attr[: -len("_SQL")].lower()] = value
    return out
