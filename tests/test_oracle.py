"""Each query with an SQL restatement returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import importlib

import pytest

from modsift.plans import oracle_statements
from tests.compare import diff, duck, duck_rows, spark_rows

PLAN_MODULES = ["messages", "config", "detection", "feedback", "dataset", "evaluation", "templates", "ingest", "streams"]


def _query(name):
    for m in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"modsift.plans.{m}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name) and callable(getattr(mod, name)):
            return getattr(mod, name)
    raise KeyError(name)


CASES = sorted(oracle_statements())
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    df = _query(name)(spark, base)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(duck(base), oracle_statements()[name], cols)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"{name}: spark-only {only_spark}\nsql-only {only_sql}"
    assert len(got) == len(want)
