"""Mixing the sources of a corpus to target weights, in Spark's own functions throughout.

1. Each source gets a target number of words: its share by weight, at most a few times what it has.
2. The mix is cut into blocks of equal length. Sources get whole numbers of blocks by the method of
   Sainte-Laguë (each next block goes to the highest quotient ``votes / (2 * blocks so far + 1)``), and
   each source's blocks go to its shards in the same way.
3. A shard lays its documents round a ring in seeded order. Its blocks follow each other from a seeded
   start, so a document's part in the mix is the overlap of two ranges, and no row stands for a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.places import matched, numbered
from sluice.session import settled

BLOCK_WORDS = 16
SHARD_ROWS = 1 << 13
COPIES_AT_ONCE = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_sizes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents without their texts, words of each source).

    Rows that are equal in ``doc_id``, ``source`` and ``size`` stand together as one with their number
    in ``copies``; of very many, each ``COPIES_AT_ONCE`` form a row, so that they spread over shards.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    alike = docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("n"))
    sized = settled(alike.select("doc_id", "source", "size", "n", F.explode(F.expr(f"sequence(0, (n - 1) div {COPIES_AT_ONCE})")).alias("batch"))
                    .select("doc_id", "source", "size", "batch", F.least(F.lit(COPIES_AT_ONCE), F.expr(f"n - batch * {COPIES_AT_ONCE}")).alias("copies")))
    return sized, sized.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"),
                                              F.sum("copies").alias("source_rows"))


def with_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target``: words that the mix takes from each.

    Together they are ``share`` times all words, split by weight. A target stops at ``most`` times its
    source's size, and what is left over goes to the others by weight. All open targets are the weight
    times one level, which rises until no further source is full.
    """
    cap, weight = F.col("source_size") * most, F.col("weight")
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, n_full, before = 0.0, 0, None
    while n_full != before:
        full, before = weight * level > cap, n_full
        taken, open_weight = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(~full, weight).otherwise(0))).first()
        level = max(level, (wanted - taken) / open_weight) if open_weight else level
        n_full = sources.where(weight * level > cap).count()
    return sources.withColumn("target", F.least(cap, weight * level).cast("double"))


def apportion(claims: DataFrame, group: str, name: str) -> DataFrame:
    """``claims`` with ``won``: how many of its group's ``seats`` each gets by the highest quotients.

    A claim has ``votes`` and may hold up to ``most`` seats; seats that nobody may take stay free.
    Most seats follow from the votes at once. Only the last few of each claim are put in order, in all
    about three for each claim, and equal quotients go by name.
    """
    sums = claims.groupBy(group).agg(F.sum("votes").alias("all_votes"), F.count(F.lit(1)).alias("n"))
    share = F.when(F.col("all_votes") > 0, F.col("votes") / F.col("all_votes")).otherwise(0.0)
    sure = F.floor(share * F.greatest(F.col("seats") - F.col("n") / 2, F.lit(0.0)) + 0.5)
    sure = F.when(F.col("seats") > F.col("n") / 2, F.least("most", sure)).otherwise(0)
    held = settled(matched(claims, sums, group).withColumn("sure", sure.cast("long"))
                   .withColumn("last", F.least(F.col("most"), F.col("sure") + F.ceil(share * F.col("n") * 2) + 2).cast("long")))
    left = held.groupBy(group).agg((F.first("seats") - F.sum("sure")).alias("left"))
    offers = (held.where("last > sure and votes > 0")
              .select(group, name, "votes", F.explode(F.expr("sequence(sure, last - 1)")).alias("_seat"))
              .withColumn("quotient", F.col("votes") / (2 * F.col("_seat") + 1)))
    ranked = settled(numbered(offers, group, F.desc("quotient"), name, "_seat"))
    first = ranked.groupBy(group).agg(F.min("place").alias("first"))
    more = matched(matched(ranked, first, group), left, group).where("place - first < left").groupBy(group, name).agg(F.count(F.lit(1)).alias("more"))
    more = more.select(F.col(group).alias("_group"), F.col(name).alias("_name"), "more")
    on = F.col(group).eqNullSafe(F.col("_group")) & F.col(name).eqNullSafe(F.col("_name"))
    return (held.join(more, on, "left").withColumn("won", F.col("sure") + F.coalesce("more", F.lit(0)))
            .drop("_group", "_name", "more", "sure", "last", "all_votes", "n"))


def _overlap(start: Column, end: Column, upto: Column) -> Column:
    """How much of ``start`` to ``end`` lies between 0 and ``upto``."""
    return F.greatest(F.lit(0), F.least(end, upto) - F.least(start, upto))


def mix_to_targets(sized: DataFrame, targets: DataFrame, most: float, seed: int = 0, block_words: int = BLOCK_WORDS,
                   shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``taken`` for every document: how many of its words the mix holds, repeats counted.

    ``sized`` comes from ``source_sizes``, ``targets`` from ``with_targets``. No document is taken more
    than ``most`` times; the same rows and seed give the same mix. Documents without words give none,
    and repeated rows are documents of their own.
    """
    wanted = targets.agg(F.sum("target")).first()[0] or 0.0
    quotas = apportion(settled(targets.select("source", "source_size", "source_rows", "target", F.lit(0).alias("mix"), F.col("target").alias("votes"),
                                      F.lit(round(wanted / block_words)).cast("long").alias("seats"),
                                      F.ceil(F.col("source_size") * most / block_words).alias("most"))), "mix", "source")
    quotas = quotas.select("source", "source_size", "source_rows", "target", F.col("won").alias("seats"))

    draw = F.xxhash64(F.lit(seed), "doc_id", "size", "batch")
    shard = F.pmod(draw, F.ceil(F.col("source_rows") / shard_rows))
    dealt = matched(sized, quotas.select("source", "source_rows"), "source").select(
        "doc_id", "source", "size", "copies", "batch", shard.alias("shard"), F.xxhash64(draw).alias("draw"))
    shards = dealt.groupBy("source", "shard").agg(F.sum(F.col("size") * F.col("copies")).alias("ring"))
    shards = apportion(matched(shards, quotas, "source").withColumn("votes", F.col("ring").cast("double"))
                       .withColumn("most", F.ceil(F.col("ring") * most / block_words)), "source", "shard")
    chosen = F.least(F.col("won") * block_words, F.floor(F.col("ring") * most)).cast("long")
    blocks = F.greatest(F.ceil(F.col("ring") / block_words), F.lit(1))
    shards = shards.select("source", "shard", "source_size", "target", "ring", chosen.alias("chosen"),
                           (F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), blocks) * block_words).alias("begin"))

    before = Window.partitionBy("source", "shard").orderBy("draw", "doc_id", "size", "batch").rowsBetween(Window.unboundedPreceding, -1)
    laid = dealt.withColumn("start", F.coalesce(F.sum(F.col("size") * F.col("copies")).over(before), F.lit(0)))
    laid = (matched(laid, shards, "source", "shard").withColumn("copy", F.explode(F.expr("sequence(0, copies - 1)")))
            .withColumn("start", F.col("start") + F.col("copy") * F.col("size")))
    start, end, ring = F.col("start"), F.col("start") + F.col("size"), F.greatest("ring", F.lit(1))
    passes, stop = F.floor(F.col("chosen") / ring), F.col("begin") + F.pmod("chosen", ring)
    taken = (passes * F.col("size") + _overlap(start, end, stop) - _overlap(start, end, F.col("begin"))
             + _overlap(start, end, stop - ring))
    return laid.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
