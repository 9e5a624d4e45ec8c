"""Tables written once to the shared folder, so that later steps neither recompute them nor depend on one executor."""

from __future__ import annotations

import atexit
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from modsift.session import checkpoint_root

_written: list[tuple[SparkSession, str]] = []
_opened = threading.local()  # tables of the thread's innermost ``temporary_tables``


def _remove(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is not None:  # a session that has already ended keeps its folders
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def _remove_written() -> None:
    """Remove the folders that this process wrote."""
    while _written:
        _remove(*_written.pop())


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Tables stored inside are removed at the end, for jobs that run on: results must be written by then."""
    outer, _opened.tables = getattr(_opened, "tables", None), []
    try:
        yield
    finally:
        for table in _opened.tables:
            _written.remove(table)
            _remove(*table)
        _opened.tables = outer


atexit.register(_remove_written)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back; removed when the process ends.

    A stored table has a known size, so the planner can broadcast it when it
    is small and split its hot partitions when it is not.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _written.append((spark, path))
    if getattr(_opened, "tables", None) is not None:
        _opened.tables.append(_written[-1])
    return spark.read.schema(df.schema).parquet(path)
