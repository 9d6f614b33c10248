"""Passages that repeat across documents, also when some of their words differ.

Seeds are four-word runs, as passages with every fifth word changed have no longer ones in common.
Half of all hashes count as seeds, in every document the same ones, so that copies keep theirs
whatever changes beside them; where eight neighbouring runs have none, the least is one.
Occurrences of a seed are matched with its first one, and with the last one before that has the
same next seed: the first ones of common phrases are scattered over many documents. So a passage
in n documents gives 2n matches a seed, not n squared. The matches of two documents are chained
in order: a Fenwick tree over places in the source holds the best chain that ends before each,
and gaps cost. Around chains of two
separate seeds or more the texts are aligned word by word, as far as
most words align. Passages that are linked, directly or through others, form a class: it holds
the pairs that were not compared because both are linked to a third.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import lt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.linking import linked_classes
from sluice.llm.shingles import with_texts
from sluice.llm.textblocks import Hasher, aligned_places, lists, text_blocks, window_hashes, words
from sluice.session import settled, ship_library

SEED_WORDS = 4
SEED_HASHES = 1 << 63  # hashes below this are seeds
WINDOW = 8
BLOCK_BYTES = 1 << 16  # of texts read at once: their sums then fit a core's cache
GAP_COST = 0.08      # of a skipped word on either side, against 1 for a matched word
MIN_WORDS = 40       # of a passage
MIN_SIMILARITY = 0.8


class Chain(NamedTuple):
    """Word ranges of a passage in a document and in its source, ends excluded."""

    start: int
    end: int
    source_start: int
    source_end: int


def seeds(docs: DataFrame) -> DataFrame:
    """``seed``, ``doc_id``, ``place`` (a word number) and ``next`` (half the bits of the seed that follows, or null) of all seeds."""
    ship_library(docs.sparkSession)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                word = words(block)
                grams, first = window_hashes(Hasher(block.data)(word.start, word.end), word.row, SEED_WORDS)
                if not len(grams):
                    continue
                row = word.row[first]
                ahead = np.lib.stride_tricks.sliding_window_view(np.append(grams, np.full(WINDOW - 1, ~np.uint64(0))), WINDOW)
                seed = grams < np.uint64(SEED_HASHES)
                before = np.append(0, np.cumsum(seed))
                bare = np.flatnonzero(before[np.minimum(np.arange(len(grams)) + WINDOW, len(grams))] == before[:-1])
                least = bare + ahead[bare].argmin(axis=1)
                inside = (least < len(grams)) & (row[np.minimum(least, len(grams) - 1)] == row[bare])
                seed[least[inside]] = True
                chosen = np.flatnonzero(seed)
                begins = np.searchsorted(word.row, np.arange(block.rows))[row[chosen]]
                last = np.append(row[chosen][1:] != row[chosen][:-1], True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[chosen].view(np.int64)), batch.column(0).slice(block.first, block.rows).take(pa.array(row[chosen])),
                     pa.array((first[chosen] - begins).astype(np.int32)),
                     pa.array((np.roll(grams[chosen], -1) >> np.uint64(32)).astype(np.uint32).view(np.int32), mask=last)], names=["seed", "doc_id", "place", "next"])

    chosen = docs.select("doc_id", "text")
    return chosen.mapInArrow(sample, f"seed long, doc_id {chosen.schema[0].dataType.simpleString()}, place int, next int")


def whole_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows in order of their first two columns, cut between pairs of these only, and where each pair begins."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        held = batch if held is None else pa.concat_batches([held, batch])
        changes = [pc.not_equal(c.slice(1), c.slice(0, len(c) - 1)).to_numpy(zero_copy_only=False) for c in held.columns[:2]]
        begins = np.append(0, np.flatnonzero(changes[0] | changes[1]) + 1)
        if len(begins) > 1:
            yield held.slice(0, begins[-1]), begins[:-1]
            held = held.slice(begins[-1])
    if held is not None:
        yield held, np.zeros(1, np.int64)


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """The hashes of each text's words; equal texts are read once."""
    coded, found = texts.dictionary_encode(null_encoding="encode"), []
    for block in text_blocks(coded.dictionary, chunk_bytes=BLOCK_BYTES):
        word = words(block)
        found += np.split(Hasher(block.data)(word.start, word.end), np.searchsorted(word.row, np.arange(1, block.rows)))
    return [found[k] for k in coded.indices.to_pylist()]


def chains(places: list[int], source_places: list[int]) -> list[Chain]:
    """The best collinear chains through seed matches, each match in one chain at most."""
    keys = [(x << 32) - y for x, y in zip(places, source_places)]
    order = sorted(range(len(places)), key=keys.__getitem__)
    ahead = [source_places[i] for i in order]
    # where the source's places rise too, every match can follow all before it: one leaf holds the best
    rising = all(map(lt, ahead, ahead[1:]))
    rank = dict.fromkeys(ahead, 1) if rising else {y: k + 1 for k, y in enumerate(sorted(set(ahead)))}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (2 if rising else len(rank) + 1)
    score, previous = [0.0] * len(places), [-1] * len(places)
    for i in order:
        x, y = places[i], source_places[i]
        k, best = rank[y] - (not rising), (-np.inf, -1)
        while k > 0:
            if tree[k] > best:
                best = tree[k]
            k &= k - 1
        # a chain's value in the tree has its later gap costs added beforehand
        joined = best[0] - GAP_COST * (x + y)
        score[i] = SEED_WORDS + max(joined, 0.0)
        previous[i] = best[1] if joined > 0 else -1
        entry, k = (score[i] + GAP_COST * (x + y), i), rank[y]
        while k < len(tree):
            if entry > tree[k]:
                tree[k] = entry
            k += k & -k
    found, used = [], set()
    for i in sorted(order, key=score.__getitem__, reverse=True):
        last = first = i
        if i in used:
            continue
        while i >= 0 and i not in used:
            used.add(i)
            first, i = i, previous[i]
        found.append(Chain(places[first], places[last] + SEED_WORDS, source_places[first], source_places[last] + SEED_WORDS))
    return found


def stretches(places: np.ndarray, source_places: np.ndarray, min_words: int, similarity: float) -> list[tuple[int, int]]:
    """First and last of the aligned words of each stretch in which ``similarity`` of the words align.

    The widest stretch comes first, then the widest of what is left on either side of it. An end
    in which fewer words align than not is cut off.
    """
    way = np.append(0, np.cumsum(np.maximum(np.diff(places), np.diff(source_places))))
    number = np.arange(len(way))
    surplus, lead = number - similarity * way, 2 * number - way
    found, parts = [], [(0, len(way))]
    while parts:
        low, high = parts.pop()
        if high <= low or way[high - 1] - way[low] + 1 < min_words:
            continue
        least = np.minimum.accumulate(surplus[low:high])
        begin = low + np.searchsorted(-least, -(surplus[low:high] + 1 - similarity + 1e-9))
        last = int(np.argmax(way[low:high] - way[begin]))
        first, last = int(begin[last]), low + last
        if way[last] - way[first] + 1 < min_words:
            continue
        last -= int(np.argmax(lead[first:last + 1][::-1]))
        first += int(np.argmin(lead[first:last + 1]))
        found.append((first, last))
        parts += [(low, first), (last + 1, high)]
    return found


def aligned(chain: Chain, text: np.ndarray, source: np.ndarray, min_words: int, similarity: float) -> list[tuple[Chain, float]]:
    """The passages in and around a chain, and the share of their words that align.

    A chain can go on over words that don't align; what lies on either side is then a passage of
    its own. Passages that come near the ends of the compared words are looked for further out.
    """
    reach, near = min_words, min_words // 2
    while True:
        start, source_start = max(chain.start - reach, 0), max(chain.source_start - reach, 0)
        end, source_end = min(chain.end + reach, len(text)), min(chain.source_end + reach, len(source))
        x, y = aligned_places(text[start:end], source[source_start:source_end])
        found = []
        # common words can align beyond the end of a passage instead of in it, until it is drawn out
        for first, last in stretches(x, y, near, similarity):
            a, b, c, d = x[first] + start, x[last] + start + 1, y[first] + source_start, y[last] + source_start + 1
            common = last - first + 1
            while a > start and c > source_start and text[a - 1] == source[c - 1]:
                a, c, common = a - 1, c - 1, common + 1
            while b < end and d < source_end and text[b] == source[d]:
                b, d, common = b + 1, d + 1, common + 1
            found.append((Chain(int(a), int(b), int(c), int(d)), float(common / max(b - a, d - c))))
        before = start and source_start and any(p.start - start < near or p.source_start - source_start < near for p, _ in found)
        after = end < len(text) and source_end < len(source) and any(end - p.end < near or source_end - p.source_end < near for p, _ in found)
        if not before and not after:
            return [(p, share) for p, share in found if p.end - p.start >= min_words and share >= similarity]
        reach *= 2


def passages(found: list[Chain], text: np.ndarray, source: np.ndarray, min_words: int, similarity: float) -> list[tuple[Chain, float]]:
    """The passages around all chains of two texts, each once."""
    kept: list[tuple[Chain, float]] = []
    for chain in found:
        if not any(p.start <= chain.start and chain.end <= p.end and p.source_start <= chain.source_start and chain.source_end <= p.source_end for p, _ in kept):
            kept += [(q, share) for q, share in aligned(chain, text, source, min_words, similarity)
                     if not any(q.start < p.end and p.start < q.end and q.source_start < p.source_end and p.source_start < q.source_end for p, _ in kept)]
    return kept


def with_classes(found: DataFrame, min_words: int) -> DataFrame:
    """``found`` with ``first_id`` and ``first_word``: document and first word of the first passage that each is linked to.

    Spans of one document that share half a passage or more are one passage.
    """
    here, there = ("doc_id", "start_word", "end_word"), ("source_id", "source_start", "source_end")
    span = lambda names: F.struct(*(F.col(name).alias(to) for name, to in zip(names, ("doc_id", "begin", "end"))))
    spans = found.select(F.inline(F.array(span(here), span(there)))).distinct()
    order = Window.partitionBy("doc_id").orderBy("begin", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.coalesce(reach - F.col("begin") < min_words // 2, F.lit(True)), F.col("begin"))
    placed = spans.withColumn("opens", opens).withColumn("passage", F.struct("doc_id", F.last("opens", True).over(order).alias("word")))
    for names, to in ((here, "a"), (there, "b")):
        ends = placed.select(*(F.col(c).alias(name) for c, name in zip(("doc_id", "begin", "end"), names)), F.col("passage").alias(to))
        found = found.join(ends, list(names))
    linked = settled(found)
    classes = linked_classes(linked.select("a", "b"))
    return (linked.join(classes, F.col("a") == F.col("id"))
            .select("doc_id", "source_id", *here[1:], *there[1:], "similarity", F.col("class_id.doc_id").alias("first_id"), F.col("class_id.word").alias("first_word")))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row for each passage of a document that an earlier document (by ``doc_id``) has too.

    ``start_word`` to ``end_word`` (from 0, end excluded) is its place in ``doc_id``,
    ``source_start`` to ``source_end`` that in ``source_id``; ``similarity`` is the share of
    words that align. A passage that several earlier documents have can appear with more than
    one of them; ``first_id`` and ``first_word`` name the first passage of its class, which are
    the same for all documents that have it. Equal documents repeat as a whole. Null, empty and short texts have no
    passages; passages that repeat only inside one document don't count.
    """
    same, alike = Window.partitionBy("seed"), Window.partitionBy("seed", "next").orderBy("doc_id", "place")
    place = F.struct("doc_id", "place")
    # one exchange by seed serves both windows
    before = F.when(F.col("next").isNotNull(), F.lag(place).over(alike))
    # most seeds occur in one document only: they are left out before anything is built for them
    other = F.when(~F.col("before").eqNullSafe(F.col("first")), F.col("before"))
    matches = (seeds(docs).repartition("seed").withColumn("before", before).withColumn("first", F.min(place).over(same))
               .where("doc_id <> first.doc_id or doc_id <> before.doc_id")
               .select("doc_id", "place", F.explode(F.array("first", other)).alias("source"))
               .where("doc_id <> source.doc_id")
               .select("doc_id", F.col("source.doc_id").alias("source_id"), "place", F.col("source.place").alias("source_place"))
               .repartition("doc_id", "source_id").sortWithinPartitions("doc_id", "source_id"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = "start_word int, end_word int, source_start int, source_end int"

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, begins in whole_pairs(batches):
            places, source_places = (c.to_numpy() for c in batch.columns[2:])
            # a single common run of words is no sign of a passage, nor are seeds that share words
            wide = np.flatnonzero(np.maximum.reduceat(places, begins) - np.minimum.reduceat(places, begins) >= SEED_WORDS)
            ends = np.append(begins[1:], batch.num_rows)
            found = [[n for c in chains(places[a:b].tolist(), source_places[a:b].tolist()) if c.end - c.start >= 2 * SEED_WORDS for n in c]
                     for a, b in zip(begins[wide].tolist(), ends[wide].tolist())]
            some = pa.array([k for k, c in zip(begins[wide].tolist(), found) if c], pa.int64())
            yield pa.RecordBatch.from_arrays([*(c.take(some) for c in batch.columns[:2]), pa.array([c for c in found if c], pa.list_(pa.int32()))],
                                             names=["doc_id", "source_id", "chains"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, shares = [], [], []
            for k in range(0, batch.num_rows, 100):
                sides = map(word_hashes, batch.slice(k, 100).columns[3:])
                for i, (places, text, source) in enumerate(zip(lists(batch.column(2).slice(k, 100)), *sides)):
                    chained = [Chain(*places[n:n + 4]) for n in range(0, len(places), 4)]
                    for passage, share in passages(chained, text, source, min_words, similarity):
                        rows.append(k + i)
                        found.append(passage)
                        shares.append(share)
            table = np.array(found, np.int32).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(rows, pa.int32())) for c in batch.columns[:2]), *map(pa.array, table.T.copy()), pa.array(shares, pa.float64())],
                names=["doc_id", "source_id", "start_word", "end_word", "source_start", "source_end", "similarity"])

    chained = matches.mapInArrow(chain, f"doc_id {kind}, source_id {kind}, chains array<int>")
    found = (with_texts(settled(chained), docs.select("doc_id", "text"), ("doc_id", "source_id"))
             .select("doc_id", "source_id", "chains", "text_doc_id", "text_source_id")
             .mapInArrow(align, f"doc_id {kind}, source_id {kind}, {shape}, similarity double"))
    return with_classes(settled(found), min_words)
