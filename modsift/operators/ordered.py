"""Global ranks and running totals without pulling all rows into one task.

A window with no ``partitionBy`` (or one partitioned by a two-valued label)
moves every row into one or two tasks.  Here the frame is range-partitioned
by the sort key, totals run inside each partition, and each partition adds
the total of all earlier partitions (one small row per partition, broadcast
back).  The order must be total (end with a unique column) for repeatable
ranks.

The partition number of each row is kept and the tagged rows are
stored under the shared checkpoint folder before they are used twice: two separately planned range exchanges would each sample their
own bounds, and the per-partition totals would not line up with the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modsift.sources.stored import stored


def range_tagged(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned by ``order`` with its partition number stored in ``_part``, materialised once."""
    spread = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return stored(spread.withColumn("_part", F.spark_partition_id()))


def running_totals(df: DataFrame, order: list[Column], values: dict[str, Column],
                   partitions: int | None = None) -> DataFrame:
    """``df`` plus, per name, the sum of its value over all rows up to and including this one in ``order``."""
    tmp = {name: "_v_" + name for name in values}
    tagged = range_tagged(df.withColumns({tmp[n]: v for n, v in values.items()}), order, partitions)
    frame = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumns({"_l_" + n: F.sum(tmp[n]).over(frame) for n in values})
    sizes = tagged.groupBy("_part").agg(*[F.sum(tmp[n]).alias("_n_" + n) for n in values])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", *[F.coalesce(F.sum("_n_" + n).over(before), F.lit(0)).alias("_o_" + n)
                                      for n in values])
    out = local.join(F.broadcast(offsets), "_part")
    out = out.withColumns({n: F.col("_o_" + n) + F.col("_l_" + n) for n in values})
    return out.drop("_part", *tmp.values(), *["_l_" + n for n in values], *["_o_" + n for n in values])


def running_total(df: DataFrame, order: list[Column], value: Column, name: str,
                  partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name`` = sum of ``value`` over all rows up to and including this one in ``order``."""
    return running_totals(df, order, {name: value}, partitions)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` plus a 1-based rank following ``order`` across the whole frame."""
    out = running_total(df, order, F.lit(1).cast("bigint"), name, partitions)
    return out.withColumn(name, F.col(name).cast("bigint"))


def carry_forward(df: DataFrame, key: str, order: str, value: str, name: str,
                  partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name`` = the last non-null ``value`` among rows of the same ``key`` up to this row by ``order``.

    An as-of lookup that does not put a hot key into one task: rows are
    range-partitioned by (key, order), so a key with a third of all rows
    spans several partitions.  Inside a partition a window over (partition,
    key) carries values forward.  Across partitions only the first key of a
    partition can continue from earlier ones; its carried-in value is the
    last value seen for that key at the end of earlier partitions, found in
    a summary with one row per partition (broadcast back).  ``order`` must
    be unique within a key.
    """
    k, o, v = F.col(key), F.col(order), F.col(value)
    tagged = range_tagged(df, [k, o], partitions)
    frame = Window.partitionBy("_part", key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_local", F.last(v, ignorenulls=True).over(frame))
    summary = local.groupBy("_part").agg(
        F.min(k).alias("_first_key"),
        F.max(k).alias("_last_key"),
        F.max_by(F.col("_local"), F.struct(k, o)).alias("_last_val"),
    )
    ends = summary.select("_part", F.col("_last_key").alias("_k"), F.lit(1).alias("_kind"),
                          F.col("_last_val").alias("_v"))
    starts = summary.select("_part", F.col("_first_key").alias("_k"), F.lit(0).alias("_kind"),
                            F.lit(None).cast(ends.schema["_v"].dataType).alias("_v"))
    before = Window.partitionBy("_k").orderBy("_part", "_kind").rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)
    carry = starts.unionByName(ends).withColumn("_carry", F.last("_v", ignorenulls=True).over(before)) \
        .where(F.col("_kind") == 0).select(F.col("_part").alias("_cpart"), F.col("_k").alias("_ckey"), "_carry")
    out = local.join(F.broadcast(carry), (F.col("_part") == F.col("_cpart")) & (k == F.col("_ckey")), "left")
    return out.withColumn(name, F.coalesce(F.col("_local"), F.col("_carry"))).drop(
        "_part", "_local", "_cpart", "_ckey", "_carry")
