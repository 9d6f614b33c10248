"""Hierarchies of rows that name their parent: where each one stands, and what lies beneath it.

Chains are followed by doubling: each round joins the steps taken so far with themselves, so the
number of rounds grows with the logarithm of the longest chain, and no round makes a row for each
pair of a row and its ancestor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import settled


def _followed(steps: DataFrame) -> DataFrame:
    """``steps`` (``id``, ``at``, ``level``) taken until every ``at`` is a top or lies on a cycle.

    A top leads to itself in 0 levels. Once another round reaches as many different ids as the one
    before, each of them is reached from among themselves, which only tops and cycles are.
    """
    before, reached, taken = None, steps.count(), steps
    while reached != before:
        ahead = taken.select(F.col("id").alias("at"), F.col("at").alias("next"), F.col("level").alias("more"))
        taken = settled(taken.join(ahead, "at").select("id", F.col("next").alias("at"), (F.col("level") + F.col("more")).alias("level")))
        before, reached = reached, taken.select("at").distinct().count()
    return taken


def _cycle_names(cycles: DataFrame) -> DataFrame:
    """``id`` and ``cycle`` (its least id) for ids that all lie on cycles and lead to ``at``."""
    named, changed = cycles.select("id", "at", F.least("id", "at").alias("cycle")), not cycles.isEmpty()
    while changed:
        ahead = named.select(F.col("id").alias("at"), F.col("at").alias("next"), F.col("cycle").alias("other"))
        wider = settled(named.join(ahead, "at").select("id", F.col("next").alias("at"), F.least("cycle", "other").alias("cycle"),
                                                       (F.col("other") < F.col("cycle")).alias("changed")))
        named, changed = wider.drop("changed"), not wider.where("changed").isEmpty()
    return named.select("id", "cycle")


def _beneath(forest: DataFrame, shared: DataFrame) -> DataFrame:
    """``forest`` (``node``, its parent ``at``, ``members``, ``items``) with the counts of all nodes beneath added.

    ``shared`` has the ``item`` and ``node`` of items that several nodes have. Such an item counts once
    wherever chains from its nodes meet, so these items alone are carried up one by one.
    """
    while True:
        moving = forest.where("at is not null")
        if moving.isEmpty():
            break
        arriving = moving.groupBy(F.col("at").alias("node")).agg(F.sum("members").alias("more"), F.sum("items").alias("more_items"))
        carried = shared.join(moving.select("node", "at"), "node").select("item", F.col("at").alias("node"))
        shared = settled(shared.union(carried).distinct())
        ahead = forest.select(F.col("node").alias("at"), F.col("at").alias("next"))
        forest = settled(forest.join(arriving, "node", "left").join(ahead, "at", "left").select(
            "node", F.col("next").alias("at"), (F.col("members") + F.coalesce("more", F.lit(0))).alias("members"),
            (F.col("items") + F.coalesce("more_items", F.lit(0))).alias("items")))
    met = shared.groupBy("node").agg(F.count(F.lit(1)).alias("met"))
    return forest.join(met, "node", "left").select("node", "members", (F.col("items") + F.coalesce("met", F.lit(0))).alias("items"))


def rolled_up(parents: DataFrame, items: DataFrame) -> DataFrame:
    """``id``, ``top``, ``level``, ``beneath`` and ``items`` for every ``id`` of ``parents`` (``id``, ``parent``).

    ``top`` is the last id of the chain of parents and ``level`` the steps to it; both are null if the
    chain runs into a cycle. A parent that is null or not an ``id`` itself ends the chain. ``beneath``
    counts the other ids whose chains contain this one, ``items`` the different items (``id``, ``item``)
    of all these and its own. Null ids and items count nowhere; of a repeated id the greatest parent holds.
    """
    rows = parents.where("id is not null").groupBy("id").agg(F.max("parent").alias("parent"))
    known = rows.select(F.col("id").alias("at"))
    steps = settled(rows.join(known, F.col("parent") == F.col("at"), "left").select(
        "id", F.coalesce("at", "id").alias("at"), F.col("at").isNotNull().cast("long").alias("level")))
    ends = _followed(steps)
    names = settled(_cycle_names(settled(steps.where("level = 1").join(ends.select(F.col("at").alias("id")).distinct(), "id", "left_semi"))))

    reached = names.select(F.col("id").alias("at"), F.col("cycle").alias("at_cycle"))
    members = settled(steps.join(names, "id", "left").join(reached, "at", "left").select(
        "id", F.coalesce("cycle", "id").alias("node"),
        F.when(F.col("cycle").isNull() & (F.col("level") == 1), F.coalesce("at_cycle", "at")).alias("at")))
    held = settled(items.where("item is not null").distinct().join(members, "id").select("item", "node").distinct())
    owners = settled(held.groupBy("item").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("nodes")))
    own = owners.where("nodes = 1").groupBy("node").agg(F.count(F.lit(1)).alias("items"))
    shared = held.join(owners.where("nodes > 1").select("item"), "item", "left_semi").select("item", "node")
    forest = settled(members.groupBy("node").agg(F.max("at").alias("at"), F.count(F.lit(1)).alias("members"))
                     .join(own, "node", "left").select("node", "at", "members", F.coalesce("items", F.lit(0)).alias("items")))

    places = ends.join(reached, "at", "left").select("id", F.when(F.col("at_cycle").isNull(), F.col("at")).alias("top"),
                                                     F.when(F.col("at_cycle").isNull(), F.col("level")).alias("level"))
    return (places.join(members.select("id", "node"), "id").join(_beneath(forest, shared), "node")
            .select("id", "top", "level", (F.col("members") - 1).alias("beneath"), "items"))
