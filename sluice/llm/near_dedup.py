"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Every shingle of a document sends out a Poisson process whose rate is the shingle's weight.
Each arrival falls on a random register, and a register keeps the shingle of its earliest
arrival. Two documents agree in a register with the probability Jaccard similarity of their
weighted shingles. A process ends once it is later than all registers of its document. All
distinct shingles weigh the same, as in the similarity that is verified in the end.

Documents that agree in a whole band of registers may be near duplicates. In each band
bucket they are compared with one central member, so a group of n copies costs n comparisons.
Buckets that this leaves with several classes are compared whole: dealt into blocks, with all
texts of two blocks side by side, so that large buckets neither make a row for each pair nor
land in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.linking import linked_classes
from sluice.llm.shingles import MAX_BROADCAST_IDS, distinct_shingles, similar_pairs, text_key
from sluice.llm.textblocks import BASE, mix, text_blocks
from sluice.session import settled, ship_library

SIMILARITY = 0.8
BANDS, ROWS = 25, 5  # two documents of similarity 0.8 miss each other in all bands in 1 of 20,000 cases
REGISTERS = BANDS * ROWS
SLACK = 0.11         # three standard deviations of a similarity that 125 registers estimate
ARRIVALS_AT_ONCE = 1 << 17
SKETCH_LONGS = 8     # four bits of each register
BLOCK_MEMBERS = 100  # on average, of a bucket that is compared whole
SHINGLES_AT_ONCE = 4096

_LOW_BITS = 0x1111111111111111


def prob_min_hash(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    """Signatures (``rows`` by ``REGISTERS``) of weighted shingles; rows without shingles stay 0."""
    time = np.full(rows * REGISTERS, np.inf)
    winner = np.zeros(rows * REGISTERS, np.uint64)
    now, turn = np.zeros(len(row)), 0
    while len(row):
        steps = int(np.clip(ARRIVALS_AT_ONCE // len(row), 1, 64))
        draws = mix(shingle[:, None] + np.arange(turn + 1, turn + steps + 1, dtype=np.uint64) * np.uint64(BASE))
        waits = -np.log((draws >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / weight[:, None]
        arrivals = now[:, None] + np.cumsum(waits, axis=1)
        register = (mix(draws) % np.uint64(REGISTERS)).astype(np.int64) + row[:, None] * REGISTERS
        early = arrivals < time[register]
        when, where = arrivals[early], register[early]
        latest_first = np.argsort(-when)  # of several arrivals at a register the last one written stays
        time[where[latest_first]] = when[latest_first]
        winner[where[latest_first]] = np.broadcast_to(shingle[:, None], early.shape)[early][latest_first]
        now, turn = arrivals[:, -1], turn + steps
        going = now < time.reshape(rows, REGISTERS).max(axis=1)[row]
        row, shingle, weight, now = row[going], shingle[going], weight[going], now[going]
    return winner.reshape(rows, REGISTERS)


def document_signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, a ``digest`` of the text, ``bands`` (a hash for each band) and ``sketch`` of every row.

    How often a shingle occurs in its document doesn't matter. Texts without words have neither
    bands nor sketch.
    """
    ship_library(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                row, shingle, _ = distinct_shingles(block)
                signature = mix(prob_min_hash(row, shingle, np.ones(len(row)), block.rows))
                bands = np.tile(np.arange(BANDS, dtype=np.uint64), (block.rows, 1))
                for k in range(ROWS):
                    bands = mix(bands * np.uint64(BASE) + signature[:, k::ROWS])
                nibbles = np.zeros((block.rows, SKETCH_LONGS * 16), np.uint64)
                nibbles[:, :REGISTERS] = signature & np.uint64(15)
                sketch = (nibbles.reshape(block.rows, SKETCH_LONGS, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(axis=2)
                empty = np.ones(block.rows, bool)
                empty[row] = False
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(block.first, block.rows) for c in batch.columns[:2]),
                     _lists(bands, empty), _lists(sketch.astype(np.uint64), empty)],
                    names=["doc_id", "digest", "bands", "sketch"])

    chosen = docs.select("doc_id", F.md5("text").alias("digest"), "text")
    return chosen.mapInArrow(sign, f"doc_id {chosen.schema[0].dataType.simpleString()}, digest string, bands array<long>, sketch array<long>")


def _lists(table: np.ndarray, missing: np.ndarray) -> pa.ListArray:
    """Each row of ``table`` as a list of 64-bit integers, or null."""
    offsets = pa.array(np.arange(0, table.size + 1, table.shape[1]), pa.int32(), mask=np.append(missing, False))
    return pa.ListArray.from_arrays(offsets, pa.array(table.reshape(-1).view(np.int64)))


def _may_be_similar(one: str, other: str, similarity: float) -> Column:
    """Whether enough registers agree, four bits of each compared."""
    differ = F.lit(0)
    for k in range(SKETCH_LONGS):
        x = F.col(one)[k].bitwiseXOR(F.col(other)[k])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        differ = differ + F.bit_count(x.bitwiseAND(F.lit(_LOW_BITS)))
    return differ <= (1 - similarity + SLACK) * REGISTERS


def _compared_with_leaders(members: DataFrame, known: DataFrame, similarity: float) -> DataFrame:
    """Promising pairs (``a``, ``b``) of one leader and the other members of each bucket.

    The leader is the member that meets most others in all buckets, as it stands closest to the
    text that all were copied from.
    """
    placed = members.join(known, "id")
    leaders = (placed.groupBy("bucket").agg(F.max_by(F.struct("id", "sketch"), F.struct("met", "id")).alias("leader"))
               .select("bucket", F.col("leader.id").alias("other"), F.col("leader.sketch").alias("other_sketch")))
    return (placed.join(leaders, "bucket").where(F.col("id") != F.col("other"))
            .where(_may_be_similar("sketch", "other_sketch", similarity))
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())


def _undecided(members: DataFrame, known: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """``bucket`` and ``id`` of members that may be similar to a member of another class in their bucket."""
    placed = members.join(known, "id").join(classes, "id", "left").select("bucket", "id", "sketch", F.coalesce("class_id", "id").alias("class_id"))
    mixed = placed.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low <> high")
    placed = settled(placed.join(mixed.select("bucket"), "bucket"))
    others = placed.select(F.col("bucket").alias("other_bucket"), F.col("class_id").alias("other_class"), F.col("sketch").alias("other_sketch"))
    return placed.join(others, (F.col("bucket") == F.col("other_bucket")) & (F.col("class_id") != F.col("other_class"))
                       & _may_be_similar("sketch", "other_sketch", similarity), "left_semi").select("bucket", "id")


def first_similar(texts: pa.Array, similarity: float) -> np.ndarray:
    """For each text the first one that a chain of similar pairs connects with it."""
    row, hashes, _ = distinct_shingles(next(text_blocks(texts, chunk_bytes=1 << 62)))
    n = len(texts)
    size = np.bincount(row, minlength=n)
    _, column, held = np.unique(hashes, return_inverse=True, return_counts=True)
    common = held[column] > 1
    row, column = row[common], (np.cumsum(held > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((n, n), np.float32)
    for k in range(0, int(column.max(initial=-1)) + 1, SHINGLES_AT_ONCE):
        some = slice(*np.searchsorted(column, [k, k + SHINGLES_AT_ONCE]))
        table = np.zeros((n, SHINGLES_AT_ONCE), np.float32)
        table[row[some], column[some] - k] = 1
        both += table @ table.T
    near = both / np.maximum(size[:, None] + size - both, 1) >= similarity
    np.fill_diagonal(near, True)
    first = np.arange(n)
    while True:
        lower = np.where(near, first, n).min(axis=1)
        if (lower == first).all():
            return first
        first = lower


def _links_within(undecided: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) of all members of each bucket that a chain of similar pairs in two blocks connects."""
    sizes = undecided.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    dealt = (undecided.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 or block <> other")
             .select("bucket", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "id"))
    ids = undecided.select(F.col("id").alias("doc_id")).distinct()
    ids = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    named = texts.join(ids, "doc_id", "left_semi").select(F.col("doc_id").alias("id"), "text")

    def link(group: pa.Table) -> pa.Table:
        first = first_similar(group.column("text").combine_chunks(), similarity)
        linked = np.flatnonzero(first != np.arange(len(first)))
        member = group.column("id")
        return pa.table({"a": member.take(pa.array(first[linked])), "b": member.take(pa.array(linked))})

    kind = undecided.schema["id"].dataType.simpleString()
    return dealt.join(named, "id").groupBy("bucket", "one", "two").applyInArrow(link, f"a {kind}, b {kind}")


def near_duplicate_links(signatures: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) that join the documents of ``texts`` which a chain of similar pairs connects.

    Members of a bucket meet its leader first. Those that may still be similar to a member of
    another class are then compared with all others of their bucket.
    """
    members = settled(signatures.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
                      .withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).where("size > 1"))
    known = settled(members.groupBy("id").agg(F.sum("size").alias("met"))
                    .join(signatures.select(F.col("doc_id").alias("id"), "sketch"), "id"))
    links = settled(similar_pairs(settled(_compared_with_leaders(members, known, similarity)), texts, similarity))
    undecided = settled(_undecided(members, known, settled(linked_classes(links)), similarity))
    return links.union(settled(_links_within(undecided, texts, similarity)))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` for every row of ``docs``.

    Documents are in one class if a chain of pairs connects them in which each pair shares at
    least ``similarity`` of its distinct five-word shingles, or is equal. The class carries its
    least ``doc_id``. Null texts and texts without words are alone, unless a ``doc_id`` repeats.
    Equal texts are reduced to one before anything is compared.
    """
    signed = settled(document_signatures(docs))
    copies = signed.where("bands is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = signed.join(copies.select("digest", F.col("first_id").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    classes = linked_classes(near_duplicate_links(firsts, docs.select("doc_id", "text"), similarity))
    placed = copies.join(classes, copies["first_id"] == classes["id"], "left").select(
        "digest", F.coalesce("class_id", "first_id").alias("class_id"))
    alone = F.when(F.col("bands").isNotNull(), F.col("digest"))
    return (signed.select("doc_id", alone.alias("digest")).join(placed, "digest", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class of near duplicates, the one with the least ``doc_id``; its row is unchanged.

    Different texts under one ``doc_id`` are documents of their own. Of rows that are equal in both,
    null texts included, one stays.
    """
    keyed = docs.withColumn("_key", text_key())
    classes = settled(near_duplicate_classes(docs.select(text_key().alias("doc_id"), "text"), similarity).where("doc_id = class_id")
                      .groupBy(F.col("doc_id").alias("_key")).agg(F.count(F.lit(1)).alias("_rows")))
    kept = keyed.join(classes, "_key")
    again = kept.where("_rows > 1").dropDuplicates(["_key"])  # only these rows are shuffled whole
    return kept.where("_rows = 1").unionByName(again).select(*(F.col(f"`{c}`") for c in docs.columns))
