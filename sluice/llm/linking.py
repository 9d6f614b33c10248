"""Classes of linked items: connected components by repeated joins, nothing gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import settled


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """``u``, ``v`` and the least neighbour ``low`` of each ``u`` (or itself, if less)."""
    lows = edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return edges.join(lows, "u")


def _tangled(edges: DataFrame) -> bool:
    """Whether some id hangs on two others, or hangs on one and carries one itself."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                         F.struct(F.col("v").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    sums = ends.groupBy("id").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return not sums.where("up > 1 or (up > 0 and down > 0)").isEmpty()


def linked_classes(links: DataFrame) -> DataFrame:
    """``id`` and ``class_id`` (the least id of its component) for every id in ``links`` (``a``, ``b``).

    Each round hangs the larger neighbours of every id on its least one, then the smaller
    neighbours too, until all ids of a component hang on its least id. Rounds grow with the
    logarithm of the longest chain; links that already hang so need none. Ids without a link
    don't appear.
    """
    edges = settled(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while _tangled(edges):
        both = edges.union(edges.select("v", "u"))
        large = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        hung = F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))
        edges = settled(_least_neighbour(large).select(F.inline(hung)).where("u <> v").distinct())
    return edges.select(F.col("u").alias("id"), F.col("v").alias("class_id")).union(edges.select("v", "v").distinct())
