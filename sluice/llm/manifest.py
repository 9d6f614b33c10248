"""A Merkle manifest of a dataset: a digest for every row, one for each source and one for all.

The place of a row among those of its source comes from bitmaps of ids: each 64 neighbouring ids are
a word with a bit for every id that occurs. A directory holds how many rows stand before each word, and
the bits below a row's own give the rest, so nothing is sorted. Rows then go to blocks of
``3**LEVELS`` neighbours. A block puts its rows in an array by their places and reduces it level by
level; the blocks' digests are the rows of the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.places import matched, numbered
from sluice.session import settled, ship_library

FANOUT = 3
LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SPAN = 20  # bits of a word's number in which a window adds up
_STEP = "tree long, place long, subroot string, root string, before array<string>, after array<string>"
_PROOF = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def leaf_digest(**changed: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its value, or ``-`` where it is null."""
    texts = [changed.get(f, F.col(f)).cast("string") for f in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _before(words: DataFrame) -> DataFrame:
    """``words`` (``source``, ``word``, ``n``) with ``before``: the rows of the source in earlier words.

    Sums run over at most ``2**_SPAN`` words, then over as many such spans, then over those.
    """
    def running(rows: DataFrame, at: str, upto: str | None, name: str) -> DataFrame:
        earlier = Window.partitionBy("source", *([upto] if upto else [])).orderBy(F.asc_nulls_first(at))
        return rows.withColumn(name, F.coalesce(F.sum("n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    words = words.withColumn("span", F.shiftright("word", _SPAN)).withColumn("range", F.shiftright("word", 2 * _SPAN))
    spans = words.groupBy("source", "range", "span").agg(F.sum("n").alias("n"))
    ranges = running(spans.groupBy("source", "range").agg(F.sum("n").alias("n")), "range", None, "before_range").drop("n")
    spans = matched(running(spans, "span", "range", "before_span").drop("n"), ranges, "source", "range").drop("range")
    return (matched(running(words, "word", "span", "before_word"), spans, "source", "span")
            .withColumn("before", F.col("before_word") + F.col("before_span") + F.col("before_range"))
            .drop("span", "range", "before_word", "before_span", "before_range"))


def _crowded(rows: DataFrame) -> DataFrame:
    """Places of rows in words where an id occurs more than once: by id, then by digest.

    Equal rows are counted first and numbered afterwards. An id with very many different rows is added
    up by the first digits of their digests.
    """
    keys = ["source", "tree", "total", "before", "word", "doc_id"]
    alike = (rows.withColumn("digits", F.substring("leaf", 1, 3))
             .groupBy(*keys, "digits", "leaf", "tampered").agg(F.count(F.lit(1)).alias("n")))
    alike = settled(alike)
    inside = Window.partitionBy("source", "doc_id", "digits").orderBy("leaf", "tampered").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("source", "word").orderBy("doc_id", "digits").rowsBetween(Window.unboundedPreceding, -1)
    groups = (alike.groupBy("source", "word", "doc_id", "digits").agg(F.sum("n").alias("n"))
              .withColumn("earlier", F.coalesce(F.sum("n").over(across), F.lit(0))).drop("n", "word"))
    first = F.col("before") + F.col("earlier") + F.coalesce(F.sum("n").over(inside), F.lit(0))
    batches = (matched(alike, groups, "source", "doc_id", "digits").withColumn("first", first)
               .withColumn("batch", F.explode(F.expr("sequence(0, (n - 1) div 4096)"))).repartition("source", "doc_id", "leaf", "batch"))
    return (batches.withColumn("k", F.explode(F.expr("sequence(batch * 4096, least(n, (batch + 1) * 4096) - 1)")))
            .select("tree", "total", (F.col("first") + F.col("k")).alias("place"), "doc_id", "leaf", "tampered"))


def placed_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``source``, ``doc_id``, ``leaf``, ``tampered``) with the number of their source's ``tree``,
    its ``total`` of leaves and their ``place`` in it; sources ascend bytewise, null first."""
    leaves = (leaves.withColumn("word", F.shiftright("doc_id", 6))
              .withColumn("bit", F.expr("cast(coalesce(doc_id, 0) & 63 as int)")))
    words = settled(leaves.groupBy("source", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.count(F.lit(1)).alias("n")))
    trees = numbered(words.groupBy("source").agg(F.sum("n").alias("total")), F.asc_nulls_first("source")).withColumnRenamed("place", "tree")
    directory = settled(matched(_before(words), trees, "source"))
    rows = matched(leaves, directory, "source", "word")
    single = F.col("n") == F.bit_count("bits")
    plain = rows.where(single).select("tree", "total", (F.col("before") + F.bit_count(F.expr("bits & ~shiftleft(-1L, bit)"))).alias("place"),
                                      "doc_id", "leaf", "tampered")
    return plain.unionByName(_crowded(rows.where(~single)))


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(rows: pa.Table, column: str, height: int) -> list[list[str]]:
    """The digests of a block by their places, and each level above them up to the block's own digest."""
    slots: list[str] = [""] * rows.num_rows
    for place, digest in zip(rows["place"].to_pylist(), rows[column].to_pylist()):
        slots[place % FANOUT ** height] = digest
    levels, total = [slots], rows["total"][0].as_py()
    while total > 1 and len(levels) <= height:
        below = levels[-1]
        levels.append([_digest("".join(below[k:k + FANOUT])) for k in range(0, len(below), FANOUT)])
        total = -(-total // FANOUT)
    return levels


def _siblings(levels: list[list[str]], slot: int) -> tuple[list[str], list[str]]:
    """What stands before and after the way up from ``slot``, for each level of a block."""
    before, after = [], []
    for level in levels[:-1]:
        run = slot - slot % FANOUT
        before.append("".join(level[run:slot]))
        after.append("".join(level[slot + 1:run + FANOUT]))
        slot //= FANOUT
    return before, after


def _reduced(nodes: DataFrame, column: str, height: int) -> DataFrame:
    """One node for each block of ``nodes``."""
    def reduce(rows: pa.Table) -> pa.Table:
        top, size = _levels(rows, column, height)[-1][0], FANOUT ** height
        return pa.table({"tree": rows["tree"][:1], "total": pa.array([-(-rows["total"][0].as_py() // size)], pa.int64()),
                         "place": pa.array([rows["place"][0].as_py() // size], pa.int64()), "digest": [top]})

    rows = nodes.select("tree", "total", "place", column)
    return settled(rows.groupBy("tree", _block(height)).applyInArrow(reduce, "tree long, total long, place long, digest string"))


def _block(height: int) -> Column:
    return F.floor(F.col("place") / FANOUT ** height).alias("block")


def _joined(nodes: DataFrame, paths: DataFrame, height: int, combine, schema: str) -> DataFrame:
    """``combine`` for each block of ``nodes`` with the path that leads up from it."""
    paths = paths.select(*(F.col(c).alias(c) for c in paths.columns))  # they may derive from the same table
    return (nodes.groupBy("tree", _block(height)).cogroup(paths.groupBy("tree", F.col("place").alias("block")))
            .applyInArrow(combine, schema))


def _paths(nodes: DataFrame, height: int) -> DataFrame:
    """``subroot``, ``root`` and the siblings on the way up for each of ``nodes``."""
    size = nodes.agg(F.max("total"), F.count(F.lit(1))).first()
    if (size[0] or 0) > 1:
        def extend(rows: pa.Table, path: pa.Table) -> pa.Table:
            levels, up = _levels(rows, "digest", height), path.to_pylist()[0]
            ways = [_siblings(levels, place % FANOUT ** height) for place in rows["place"].to_pylist()]
            one = pa.array([0] * rows.num_rows)
            return pa.table({"tree": rows["tree"], "place": rows["place"], "subroot": path["subroot"].take(one), "root": path["root"].take(one),
                             "before": [b + up["before"] for b, _ in ways], "after": [a + up["after"] for _, a in ways]})

        return settled(_joined(nodes, _paths(_reduced(nodes, "digest", height), height), height, extend, _STEP))
    none = F.expr("cast(array() as array<string>)")
    if size[1] <= 1:
        return nodes.select("tree", "place", F.col("digest").alias("subroot"), F.col("digest").alias("root"), none.alias("before"), none.alias("after"))
    # each tree has come down to its root, and these form one more tree
    forest = nodes.select(F.lit(0).cast("long").alias("tree"), F.lit(size[1]).cast("long").alias("total"), F.col("tree").alias("place"), "digest")
    above = _paths(forest, height).select(F.col("place").alias("tree"), "root", "before", "after")
    return nodes.join(above, "tree").select("tree", "place", F.col("digest").alias("subroot"), "root", "before", "after")


def merkle_proofs(docs: DataFrame, tampered: Column | None = None, height: int = LEVELS) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` and ``folded_root`` for every row of ``docs``.

    The proof is the digest of all siblings on the way from the leaf to the root. ``tampered`` is a
    text to fold up with these siblings in place of the row's own; a null keeps the row as it is.
    ``folded_root`` equals ``root`` just where the row is untouched. Null ids come first in their source, and
    rows that share an id follow each other by digest. An empty table gives no rows. A task reduces
    blocks of ``height`` levels.
    """
    ship_library(docs.sparkSession)
    other = F.lit(None).cast("string") if tampered is None else F.when(tampered.isNotNull(), leaf_digest(text=tampered))
    leaves = settled(docs.select("source", F.col("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("leaf"), other.alias("tampered")))
    placed = settled(placed_leaves(leaves))

    def prove(rows: pa.Table, path: pa.Table) -> pa.Table:
        levels, up = _levels(rows, "leaf", height), path.to_pylist()[0]
        proofs, folded = [], []
        for place, digest in zip(rows["place"].to_pylist(), pc.coalesce(rows["tampered"], rows["leaf"]).to_pylist()):
            before, after = _siblings(levels, place % FANOUT ** height)
            siblings = [*zip(before, after), *zip(up["before"], up["after"])]
            proofs.append(_digest("".join(b + a for b, a in siblings)))
            for b, a in siblings:
                digest = _digest(b + digest + a)
            folded.append(digest)
        one = pa.array([0] * rows.num_rows)
        return pa.table({"doc_id": rows["doc_id"], "leaf": rows["leaf"], "subroot": path["subroot"].take(one), "root": path["root"].take(one),
                         "proof_sha256": proofs, "folded_root": folded})

    return _joined(placed, _paths(_reduced(placed, "leaf", height), height), height, prove, _PROOF)
