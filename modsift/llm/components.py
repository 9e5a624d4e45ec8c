"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modsift.sources.stored import stored


def _hung_on_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Every node's neighbours linked to the smallest of them and itself: those above it, or else those below it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else links
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    near = both.join(lowest, "a")
    if upward:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    moved = near.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b with b < a); the component is its smallest node.

    Neighbours are hung on the smallest node around in turns, which makes every
    component a star after a number of turns that grows with the logarithm of
    its size.  Links never grow in number, and the driver only sees their count
    and a checksum.
    """
    state, before = stored(links.select("a", "b").distinct()), None
    while True:
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        before = now
        state = stored(_hung_on_smallest(_hung_on_smallest(state, upward=True), upward=False))
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
