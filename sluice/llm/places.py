"""Places of rows in an order that no single task sorts, and joins that match null keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import settled

_IN_PARTITION = 33  # bits that monotonically_increasing_id keeps for the rows of a partition


def numbered(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with ``place``: 0, 1, 2, ... in the given order.

    The rows are sorted by ranges. What the earlier ranges hold is added to a row's place in its own,
    so only one number for each range meets in one task.
    """
    dealt = settled(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", _IN_PARTITION)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    held = dealt.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = held.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (dealt.withColumn("_part", part).join(offsets, "_part")
            .withColumn("place", F.col("_offset") + F.col("_at").bitwiseAND((1 << _IN_PARTITION) - 1))
            .drop("_part", "_offset", "_at"))


def matched(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Rows of ``left`` with the other columns of their row in ``right``; null keys match each other."""
    named = right.select(*(F.col(c).alias(f"_{c}") if c in keys else F.col(c) for c in right.columns))
    on = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    return left.join(named, on).drop(*(f"_{k}" for k in keys))
