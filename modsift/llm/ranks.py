"""Row numbers inside groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BIN = 5_000


def numbered(rows: DataFrame, group: str, key: str, name: str, rows_per_bin: int = ROWS_PER_BIN) -> DataFrame:
    """``rows`` plus ``name``: 0, 1, 2 ... without gaps inside each value of ``group`` (an integer column, not null).

    A group is dealt over bins by a hash of ``key``; rows are numbered inside
    a bin and shifted by the counts of the group's earlier bins, so a group
    that holds a third of all rows spans many tasks.  ``rows`` is read twice
    and should be a stored table.  Equal keys get different numbers.
    """
    bins = max(1, -(-rows.count() // rows_per_bin))
    binned = rows.withColumn("_bin", F.pmod(F.xxhash64(key), F.lit(bins)).cast("int"))
    earlier = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    shift = binned.groupBy(group, "_bin").agg(F.count("*").alias("_rows")).select(
        group, "_bin", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_shift"))
    inside = F.row_number().over(Window.partitionBy(group, "_bin").orderBy(key))
    return binned.withColumn("_inside", inside).join(shift, [group, "_bin"]) \
        .withColumn(name, (F.col("_shift") + F.col("_inside") - 1).cast("bigint")) \
        .drop("_bin", "_shift", "_inside")
