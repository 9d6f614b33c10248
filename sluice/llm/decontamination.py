"""Benchmark decontamination: documents that hold a benchmark item, word for word or reworded.

Passages are compared in latent spaces, one for every few hundred items, so that a large benchmark
is told apart as well as a small one. Term weights come from all documents; a space is spanned by
the leading singular vectors of its items' TF-IDF passages, found by randomised subspace iteration
over distributed partial products. Every document is searched in overlapping windows by cosine.
Close windows are held against the item by their longest common subsequence; where that alone
leaves doubt, the item's rarest words, its answer, must be there. Items that stand word for word
are also looked up by the hash of all their words, which misses none, however short.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sluice.llm.textblocks import Hasher, common_subsequence, plain_words, text_blocks
from sluice.session import ship_library

RANK = 160
ITERATIONS = 3
STEP, STEPS = 16, 3   # a window is three steps of sixteen words
MIN_COSINE = 0.6
SURE, DOUBTFUL = 0.75, 0.6   # shares of an item's words found in order
ANSWER_WORDS, ANSWER_SHARE = 0.25, 0.75
COMMON = 0.1          # of all documents and of all items: terms beyond both tell nothing
MIN_ITEM_WORDS = 8          # shorter items are found word for word only
MIN_DROP_WORDS = 4          # shorter ones are ordinary phrases: reported, but no reason to drop a document
OPENING_WORDS = 8           # by which places of whole items are found
ITEMS_AT_ONCE, BYTES_AT_ONCE = 20_000, 16 << 20   # that travel to the executors
ITEMS_IN_SPACE = 500
PARTS = 4                   # products of a space that are added up at a time


class Space(NamedTuple):
    """The latent space of some items."""

    items: np.ndarray           # their numbers in the benchmark
    places: np.ndarray          # for each of the benchmark's terms its row in ``directions``; one more for other words
    directions: np.ndarray      # terms by RANK, weighted; the last row, for terms of other items, is 0
    latent: np.ndarray          # items by RANK, unit length


class Benchmark(NamedTuple):
    """A block of items: their words, the terms they are made of, and their latent spaces."""

    ids: list
    words: list[np.ndarray]     # term numbers of each item in order
    terms: np.ndarray           # sorted hashes
    weights: np.ndarray         # inverse document frequencies
    spaces: list[Space]

    def numbers(self, values: np.ndarray) -> np.ndarray:
        """The number of the term that each hash stands for, or -1."""
        at = np.minimum(np.searchsorted(self.terms, values), len(self.terms) - 1)
        return np.where(self.terms[at] == values, at, -1)


class WholeItems:
    """Finds items that stand word for word: places with the opening words of any item, then all words by their hash."""

    def __init__(self, items: list[np.ndarray]):
        sizes = np.array([len(item) for item in items])
        start = np.cumsum(sizes) - sizes
        hashes = Hasher(np.concatenate(items))
        opening = np.minimum(sizes, OPENING_WORDS)
        whole = hashes(start, start + sizes)
        self.order = np.argsort(whole, kind="stable")
        self.whole = whole[self.order]
        self.openings = {int(n): (np.unique(hashes(start, start + opening)[opening == n]), np.unique(sizes[opening == n])) for n in np.unique(opening)}

    def places(self, row: np.ndarray, term: np.ndarray) -> Iterator[tuple[int, int]]:
        """(index of the first word, item) for every place of every item; ``row`` is the text of each word."""
        hashes, end = Hasher(term), np.searchsorted(row, row, "right")
        for opening, (known, sizes) in self.openings.items():
            at = np.flatnonzero((end - np.arange(len(row)) >= opening) & (term >= 0))
            at = at[np.isin(hashes(at, at + opening), known)]
            for size in sizes.tolist():
                fits = at[at + size <= end[at]]
                found = hashes(fits, fits + size)
                first, last = np.searchsorted(self.whole, found), np.searchsorted(self.whole, found, "right")
                for k in np.flatnonzero(last > first):
                    for item in self.order[first[k]:last[k]].tolist():
                        yield int(fits[k]), item


def _item_words(items: list[Row]) -> list[np.ndarray]:
    block = next(text_blocks(pa.array([r["text"] or "" for r in items]), chunk_bytes=1 << 62))
    word, values = plain_words(block)
    return np.split(values, np.searchsorted(word.row, np.arange(1, len(items))))


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted ``terms`` stands."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms), np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                word, values = plain_words(block)
                at = np.minimum(np.searchsorted(terms, values), len(terms) - 1)
                known = terms[at] == values
                places = np.unique(word.row[known] * len(terms) + at[known])
                totals += np.bincount(places % len(terms), minlength=len(terms))
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], names=["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(len(terms), np.int64)
    found[rows["term"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return found


def _vectors(items: list[np.ndarray], weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """TF-IDF passages times ``basis``; each passage has unit length before."""
    out = np.zeros((len(items), basis.shape[1]))
    for k, item in enumerate(items):
        term, count = np.unique(item, return_counts=True)
        value = count * weights[term]
        out[k] = (value / max(np.linalg.norm(value), 1e-12)) @ basis[term]
    return out


def latent_basis(passages: DataFrame, weights: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors of TF-IDF ``passages`` (``numbers``: term numbers of each).

    Starts from random directions; each round multiplies them by the matrix and its transpose,
    a partial product for each task, and makes them orthogonal again.
    """
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((len(weights), min(rank, len(weights)))))[0]
    for _ in range(ITERATIONS):
        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                items = [np.array(x, np.int64) for x in batch.column(0).to_pylist()]
                for item, vector in zip(items, _vectors(items, weights, basis)):
                    term, count = np.unique(item, return_counts=True)
                    value = count * weights[term]
                    total[term] += np.outer(value / max(np.linalg.norm(value), 1e-12), vector)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

        product = sum(np.frombuffer(r["part"]).reshape(basis.shape) for r in passages.mapInArrow(multiply, "part binary").toLocalIterator())
        basis = np.linalg.qr(product)[0]
    return basis


def learn_benchmark(docs: DataFrame, items: list[Row], rank: int = RANK) -> Benchmark:
    """The latent spaces of a block of items, weighted by what all of ``docs`` hold."""
    values = _item_words(items)
    terms = np.unique(np.concatenate(values))
    words = [np.searchsorted(terms, v) for v in values]
    total, held = docs.count(), document_frequencies(docs, terms)
    in_items = np.bincount(np.concatenate([np.unique(w) for w in words]), minlength=len(terms))
    common = (held > COMMON * total) & (in_items > COMMON * len(items))
    weights = np.where(common, 0.0, np.log1p(total / np.maximum(held, 1)))
    long = np.array([k for k, item in enumerate(words) if len(item) >= MIN_ITEM_WORDS], np.int64)
    spaces = [_space(docs.sparkSession, some, words, weights, rank)
              for some in np.array_split(long, -(-len(long) // ITEMS_IN_SPACE))] if len(long) else []
    return Benchmark([r["item_id"] for r in items], words, terms, weights, spaces)


def _space(spark: SparkSession, items: np.ndarray, words: list[np.ndarray], weights: np.ndarray, rank: int) -> Space:
    known = np.unique(np.concatenate([words[k] for k in items]))
    own = [np.searchsorted(known, words[k]) for k in items]
    numbers = pa.array([w.tolist() for w in own], pa.list_(pa.int64()))  # as Arrow data they need no Python workers of their own
    passages = spark.createDataFrame(pa.table({"numbers": numbers})).coalesce(PARTS)
    basis = latent_basis(passages, weights[known], rank)
    latent = _vectors(own, weights[known], basis)
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
    directions = np.vstack([basis * weights[known][:, None], np.zeros((1, basis.shape[1]))])
    places = np.full(len(weights) + 1, len(known), np.int32)
    places[known] = np.arange(len(known))
    return Space(items, places, directions.astype(np.float32), latent.astype(np.float32))


def close_windows(row: np.ndarray, number: np.ndarray, term: np.ndarray, space: Space) -> Iterator[tuple[int, int]]:
    """(index of a window's first word, item) wherever the two are close in the latent space."""
    step = np.flatnonzero(number % STEP == 0)
    of_word = np.searchsorted(step, np.arange(len(row)), "right") - 1
    grid = np.full((len(step), STEP), len(space.directions) - 1)
    grid[of_word, number % STEP] = space.places[term]
    sums = np.zeros((len(step) + STEPS, space.directions.shape[1]), np.float32)
    for column in grid.T:
        sums[:len(step)] += space.directions[column]
    window, owner = sums[:len(step)].copy(), np.append(row[step], np.full(STEPS, -1))
    for k in range(1, STEPS):
        window += sums[k:len(step) + k] * (owner[k:len(step) + k] == owner[:len(step)])[:, None]
    window /= np.maximum(np.linalg.norm(window, axis=1, keepdims=True), 1e-12)
    near = np.nonzero(window @ space.latent.T >= MIN_COSINE)
    yield from zip(step[near[0]].tolist(), space.items[near[1]].tolist())


def share_in_order(item: np.ndarray, passage: np.ndarray, weights: np.ndarray) -> float:
    """The share of an item's words that a passage has in order; 0 if that is too little or the answer is missing."""
    share = common_subsequence(item, passage) / len(item)
    if share < DOUBTFUL:
        return 0.0
    if share < SURE:
        distinct = np.unique(item)
        answer = distinct[np.argsort(-weights[distinct], kind="stable")[:max(1, int(ANSWER_WORDS * len(distinct)))]]
        if np.isin(answer, passage).mean() < ANSWER_SHARE:
            return 0.0
    return share


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 1) -> DataFrame:
    """``doc_id``, ``item_id``, ``start_word`` and ``share`` for each benchmark item that a document holds.

    ``share`` is the part of the item's words found in order. ``start_word`` is where an item that
    stands word for word begins, for others where the best window does. Items of fewer than
    ``MIN_ITEM_WORDS`` words are found word for word only, those of fewer than ``min_words`` are left
    out; so are null texts on either side. Case and punctuation don't count. Documents that share an
    id or repeat give rows of their own; items that repeat give one row for each different id.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs, benchmark = docs.select("doc_id", "text"), benchmark.select("item_id", "text").where("text is not null").distinct()
    kinds = [d.schema[0].dataType.simpleString() for d in (docs, benchmark)]
    shape = f"doc_id {kinds[0]}, item_id {kinds[1]}, start_word int, share double"
    n, size = benchmark.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(-(-n // ITEMS_AT_ONCE), -(-size // BYTES_AT_ONCE))
    found = spark.range(0).select(*(F.lit(None).cast(c).alias(name) for name, c in zip(("doc_id", "item_id", "start_word", "share"), (*kinds, "int", "double"))))
    for k in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        items = [r for r, w in zip(items, _item_words(items)) if len(w) >= max(min_words, 1)] if items else []
        if items:
            found = found.union(_search(docs, learn_benchmark(docs, items), shape))
    return found


def _search(docs: DataFrame, bench: Benchmark, shape: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(bench)  # of about ITEMS_AT_ONCE items and BYTES_AT_ONCE bytes at most
    item_type = pa.int64() if "item_id bigint" in shape else None

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = shared.value
        whole = WholeItems(bench.words)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                word, values = plain_words(block)
                term = bench.numbers(values)
                begins = np.searchsorted(word.row, word.row)
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for space in bench.spaces:
                    for at, item in close_windows(word.row, np.arange(len(term)) - begins, term, space):
                        row = int(word.row[at])
                        size = len(bench.words[item])
                        passage = term[max(begins[at], at - size):at + STEP * STEPS + size]
                        passage = passage[:np.searchsorted(word.row, row, "right") - max(begins[at], at - size)]
                        share = share_in_order(bench.words[item], passage, bench.weights)
                        if share:
                            best[row, item] = max(best.get((row, item), (0.0, 0)), (share, int(begins[at] - at)))
                exact: dict[tuple[int, int], tuple[float, int]] = {}
                for at, item in whole.places(word.row, term):
                    key = int(word.row[at]), item
                    exact[key] = max(exact.get(key, (0.0, 0)), (1.0, int(begins[at] - at)))
                best |= exact
                rows = [row for row, _ in best]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows).take(pa.array(rows, pa.int32())),
                     pa.array([bench.ids[item] for _, item in best], item_type),
                     pa.array([-at for _, at in best.values()], pa.int32()), pa.array([share for share, _ in best.values()], pa.float64())],
                    names=["doc_id", "item_id", "start_word", "share"])

    return docs.mapInArrow(search, shape)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark item of ``MIN_DROP_WORDS`` words or more; their rows are unchanged."""
    return docs.join(find_leaks(docs, benchmark, MIN_DROP_WORDS).select("doc_id").distinct(), "doc_id", "left_anti")
