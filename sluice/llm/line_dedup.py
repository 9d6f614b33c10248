"""Lines that repeat across documents, equal or within a few edits.

Two lines within ``EDITS`` edits share at least one of the ``EDITS + 1`` segments into which
the shorter is cut, near its old place. So every line files its segments under their length,
number and text, and probes for the segments that a line of its length or up to ``EDITS``
bytes less could share with it. Candidates are verified by an edit distance of which only
the band around the diagonal is kept, as bits. Edits count bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.linking import linked_classes
from sluice.llm.shingles import MAX_BROADCAST_IDS, PAIRS_AT_ONCE, jaccard, text_key
from sluice.llm.textblocks import BASE, SPACE, Block, Hasher, Spans, lines, mix, text_blocks
from sluice.session import settled, ship_library

EDITS = 2
MIN_BYTES = 20      # shorter lines must be equal: two edits would make other words of them
WHOLE_COPY = 0.5    # a document that repeats to more than this part may be a copy itself
SIMILARITY = 0.8    # of a copy's shingles and its original's


def trimmed_lines(block: Block) -> tuple[Spans, np.ndarray]:
    """Lines with a word, without white space at their ends, and their numbers in their texts from 0."""
    line = lines(block)
    number = np.arange(len(line.row)) - np.searchsorted(line.row, line.row)
    solid = np.append(np.flatnonzero(~SPACE[block.data]), len(block.data))
    start = solid[np.searchsorted(solid, line.start)]
    full = start < line.end
    end = solid[np.searchsorted(solid, line.end[full]) - 1] + 1
    return Spans(start[full], end, line.row[full]), number[full]


def bigram_maps(block: Block, line: Spans) -> np.ndarray:
    """64 bits for each line: whether it holds an odd number of the byte pairs of each kind. An edit changes four at most."""
    data = np.append(block.data, 0).astype(np.uint64)
    pair = np.uint64(1) << (mix(data[:-1] * np.uint64(257) + data[1:]) >> np.uint64(58))
    pair = np.append(pair, np.uint64(0))
    edges = np.column_stack([line.start, np.maximum(line.end - 1, line.start + 1)]).reshape(-1)
    return np.bitwise_xor.reduceat(pair, edges)[::2] if len(edges) else np.zeros(0, np.uint64)


def _segment(length: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Where segment ``k`` of a line of ``length`` begins, and its size; later ones take the remainder."""
    parts = EDITS + 1
    size, rest = length // parts, length % parts
    longer = np.maximum(k - (parts - rest), 0)
    return k * size + longer, size + (k >= parts - rest)


def line_keys(hashes: Hasher, start: np.ndarray, length: np.ndarray) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """(filed, indexes of lines, keys): the segments that lines file, and those that they only probe for."""
    for less in range(EDITS + 1):
        other = length - less
        for k in range(EDITS + 1):
            at, size = _segment(other, k)
            label = mix(other.astype(np.uint64) * np.uint64(64) + np.uint64(k))
            for shift in range(max(-k, less - (EDITS - k)), min(k, less + EDITS - k) + 1):
                fits = np.flatnonzero((other >= MIN_BYTES) & (at + shift >= 0) & (at + shift + size <= length))
                begin = (start + at + shift)[fits]
                yield less == shift == 0, fits, mix(hashes(begin, begin + size[fits]) ^ label[fits])


def within_edits(left: list[bytes], right: list[bytes], edits: int = EDITS) -> np.ndarray:
    """Whether the edit distance of each pair is at most ``edits``.

    Bit k of ``reach[e]`` says that e edits suffice to match the first j + k - edits bytes on the
    left with the first j on the right. All pairs advance together, byte by byte.
    """
    a, b = np.array([len(x) for x in left]), np.array([len(x) for x in right])
    found = np.zeros(len(left), bool)
    width, mask = int(max(a.max(initial=0), b.max(initial=0))), (1 << (2 * edits + 1)) - 1
    table = lambda texts, before, fill: np.frombuffer(b"".join(fill * before + x.ljust(width + edits, fill) for x in texts),
                                                      np.uint8).reshape(len(texts), -1)
    one, other = table(left, edits, b"\n"), table(right, 0, b"\r")  # neither is inside a line's trimmed text
    reach = [np.full(len(left), sum(1 << (edits + k) for k in range(e + 1))) for e in range(edits + 1)]
    for j in range(width + 1):
        if j:
            equal = sum((one[:, j - 1 + k] == other[:, j - 1]).astype(np.int64) << k for k in range(2 * edits + 1))
            moved = [reach[0] & equal]
            for e in range(1, edits + 1):
                moved.append(((reach[e] & equal) | reach[e - 1] | (reach[e - 1] >> 1) | (moved[e - 1] << 1)) & mask)
            reach = moved
        ends = b == j
        found[ends] = ((reach[edits] >> np.clip(a - b + edits, 0, 62)) & 1)[ends] == 1
    return found & (np.abs(a - b) <= edits)


def document_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0), ``line`` (a hash), ``bytes`` and ``grams`` of each line with a word."""
    ship_library(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                line, number = trimmed_lines(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows).take(pa.array(line.row)), pa.array(number.astype(np.int32)),
                     pa.array(Hasher(block.data)(line.start, line.end).view(np.int64)), pa.array((line.end - line.start).astype(np.int32)),
                     pa.array(bigram_maps(block, line).view(np.int64))], names=["doc_id", "line_no", "line", "bytes", "grams"])

    chosen = docs.select("doc_id", "text")
    return chosen.mapInArrow(scan, f"doc_id {chosen.schema[0].dataType.simpleString()}, line_no int, line long, bytes int, grams long")


def segment_index(docs: DataFrame) -> DataFrame:
    """``key``, ``line`` and ``filed`` for all segments that lines file or probe for; a task names each line once."""
    ship_library(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                line, _ = trimmed_lines(block)
                hashes = Hasher(block.data)
                names, first = np.unique(hashes(line.start, line.end), return_index=True)
                new = ~np.isin(names, seen)
                seen = np.concatenate([seen, names[new]])
                names, start, length = names[new].view(np.int64), line.start[first[new]], (line.end - line.start)[first[new]]
                for filed, which, keys in line_keys(hashes, start, length):
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(names[which]), pa.array(np.full(len(which), filed))],
                                                     names=["key", "line", "filed"])

    return docs.select("text").mapInArrow(scan, "key long, line long, filed boolean")


def _close(one: str, other: str) -> Column:
    """Whether lengths and byte pairs allow for so few edits."""
    return ((F.abs(F.col(f"{one}.bytes") - F.col(f"{other}.bytes")) <= EDITS)
            & (F.bit_count(F.col(f"{one}.grams").bitwiseXOR(F.col(f"{other}.grams"))) <= 4 * EDITS))


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those pairs of line structs ``a`` and ``b`` that are within ``EDITS`` edits, as hashes ``a``, ``b``."""
    pairs = settled(pairs.select("a", "b").distinct())
    places = pairs.select(F.explode(F.array("a", "b")).alias("x")).select("x.*").distinct().groupBy("doc_id").agg(
        F.collect_list(F.struct("line_no", "line")).alias("wanted"))
    places = F.broadcast(places) if pairs.count() <= MAX_BROADCAST_IDS // 10 else places
    texts = (docs.select("doc_id", "text").join(places, "doc_id")
             .select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("x"))
             .select("x.line", F.col("lines")[F.col("x.line_no")].cast("binary").alias("text")).dropDuplicates(["line"]))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([t.strip(b" \t\n\r\v\f") for t in c.to_pylist()] for c in batch.columns[2:])
            order = np.argsort([len(t) for t in left], kind="stable")
            for k in range(0, len(order), 500):
                some = order[k:k + 500]
                near = some[within_edits([left[i] for i in some], [right[i] for i in some])]
                yield batch.select(["a", "b"]).take(pa.array(near))

    sides = [texts.select(F.col("line").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b")]
    return (pairs.select(F.col("a.line").alias("a"), F.col("b.line").alias("b")).join(sides[0], "a").join(sides[1], "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long"))


def near_line_classes(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """``id`` and ``class_id`` (hashes) of lines that a chain of near-equal lines connects.

    Under each key all lines are first compared with one filed line; what is then still in
    different classes is compared directly.
    """
    key = Window.partitionBy("key")
    shared = (segment_index(docs).withColumn("leader", F.min(F.when(F.col("filed"), F.col("line"))).over(key))
              .withColumn("low", F.min("line").over(key)).withColumn("high", F.max("line").over(key))
              .where("low <> high and leader is not null").select("key", "line", "filed", "leader"))
    shared = settled(shared)
    known = distinct_lines.select("line", F.struct("line", "bytes", "grams", "doc_id", "line_no").alias("x"))
    named = lambda rows, column, name: rows.join(known.select(F.col("line").alias(column), F.col("x").alias(name)), column)
    ordered = lambda one, other: [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]
    first = named(named(shared.where("line <> leader").select("line", "leader").distinct(), "line", "one"), "leader", "other")
    links = settled(_verified(first.where(_close("one", "other")).select(*ordered("one", "other")), docs))

    placed = named(shared.join(linked_classes(links), F.col("line") == F.col("id"), "left")
                   .select("key", "line", "filed", F.coalesce("class_id", "line").alias("class")), "line", "one")
    mixed = placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high").select("key")
    left = placed.join(mixed, "key").where(F.col("filed")).select("key", "one", "class")
    right = placed.join(mixed, "key").select("key", F.col("one").alias("other"), F.col("class").alias("other_class"))
    rest = left.join(right, (left["key"] == right["key"]) & (F.col("class") != F.col("other_class")) & _close("one", "other"))
    return linked_classes(links.union(_verified(rest.select(*ordered("one", "other")), docs)))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Each line that also stands elsewhere: ``doc_id``, ``line_no``, ``bytes``, ``first_doc``, ``first_line``.

    Lines are numbered from 0 and compared without white space at their ends. ``first_doc`` and
    ``first_line`` name the first line of the class, which is itself listed too. Lines without
    a word, and null and empty texts, never appear.
    """
    found = settled(document_lines(docs))
    place = F.struct("doc_id", "line_no")
    distinct_lines = settled(found.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.first("bytes").alias("bytes"), F.first("grams").alias("grams"))
                             .select("line", "first.*", "last", "bytes", "grams"))
    classes = near_line_classes(docs, distinct_lines)
    placed = (distinct_lines.join(classes, F.col("line") == F.col("id"), "left")
              .select("line", F.coalesce("class_id", "line").alias("class_id"), place.alias("first"), "last"))
    repeated = placed.groupBy("class_id").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first <> last")
    return (found.join(placed.join(repeated.select("class_id", F.col("first").alias("origin")), "class_id")
                       .select("line", "origin"), "line")
            .select("doc_id", "line_no", "bytes", F.col("origin.doc_id").alias("first_doc"), F.col("origin.line_no").alias("first_line")))


def _copies(candidates: DataFrame, originals: DataFrame, similarity: float) -> DataFrame:
    """``doc_id`` of the ``candidates`` whose ``copy`` has enough of the shingles of their original's ``kept`` text."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, PAIRS_AT_ONCE):
                some = batch.slice(k, PAIRS_AT_ONCE)
                yield some.select(["doc_id"]).filter(pa.array(jaccard(some.column(1), some.column(2)) >= similarity))

    wanted = candidates.select(F.col("original").alias("doc_id")).distinct()
    kept = originals.join(wanted, "doc_id", "left_semi").select(F.col("doc_id").alias("original"), "kept")
    return (candidates.join(kept, "original").select("doc_id", "copy", "kept")
            .mapInArrow(check, f"doc_id {candidates.schema['doc_id'].dataType.simpleString()}").distinct())


def drop_repeated_lines(docs: DataFrame, whole_copy: float = WHOLE_COPY, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without lines that an earlier document has, or that stand earlier in the same one.

    Of a document that repeats to more than ``whole_copy`` and is a near copy of one other
    document, the lines that it has from there stay, for a later step to keep or drop whole
    documents; both lose the same other lines, so they stay alike. Other columns stay. Different texts
    under one ``doc_id`` are documents of their own; rows equal in both count as one and stay alike.
    """
    texts = docs.select(text_key().alias("doc_id"), "text")
    later = settled(repeated_lines(texts).where("doc_id <> first_doc or line_no <> first_line"))
    original = (later.where("doc_id <> first_doc").groupBy("doc_id", "first_doc").agg(F.sum("bytes").alias("shared"))
                .groupBy("doc_id").agg(F.max_by("first_doc", F.struct("shared", "first_doc")).alias("original")))
    dropped = settled(later.join(original, "doc_id", "left").groupBy("doc_id").agg(
        F.first("original").alias("original"), F.sum("bytes").alias("repeated"), F.collect_set("line_no").alias("lines"),
        F.collect_set(F.when(F.col("first_doc") == F.col("original"), F.col("line_no"))).alias("shared")))
    without = lambda lines: F.array_join(F.filter(F.split("text", "\n"), lambda _, k: ~F.array_contains(lines, k)), "\n")
    others = F.array_except("lines", "shared")
    texts = texts.join(dropped, "doc_id", "left")
    candidates = (texts.where(F.col("original").isNotNull() & (F.col("repeated") > whole_copy * F.octet_length("text")))
                  .select("doc_id", "original", without(others).alias("copy")))
    originals = texts.select("doc_id", F.when(F.col("lines").isNull(), F.col("text")).otherwise(without(F.col("lines"))).alias("kept"))
    copies = settled(_copies(candidates, originals, similarity))
    unwanted = (dropped.join(copies.withColumn("copied", F.lit(True)), "doc_id", "left")
                .select(F.col("doc_id").alias("_key"), F.when(F.col("copied"), others).otherwise(F.col("lines")).alias("_dropped")))
    return (docs.withColumn("_key", text_key()).join(unwanted, "_key", "left")
            .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(without(F.col("_dropped"))))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))
