"""Word shingles of texts, and the exact similarity of pairs of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.textblocks import Block, Hasher, mix, text_blocks, window_hashes, words

WORDS = 5
PAIRS_AT_ONCE = 100
MAX_BROADCAST_IDS = 1_000_000


def text_key() -> Column:
    """Names a document by its ``doc_id`` and its text, as ids may repeat."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def distinct_shingles(block: Block, size: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, count) of each distinct run of ``size`` words in each text.

    A text of fewer words is one shingle; a text without words has none.
    """
    word = words(block)
    values = Hasher(block.data)(word.start, word.end)
    hashes, first = window_hashes(values, word.row, size)
    row = word.row[first]
    held = np.bincount(word.row, minlength=block.rows)
    for n in range(1, size):
        short, at = window_hashes(values, word.row, n)
        at_short = held[word.row[at]] == n
        hashes, row = np.concatenate([hashes, short[at_short]]), np.concatenate([row, word.row[at[at_short]]])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(new)
    return row[begin], hashes[begin], np.diff(np.append(begin, len(row)))


def jaccard(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Jaccard similarity of the shingle sets of two columns, row by row; 0 where both are empty."""
    sides = []
    for texts in (left, right):
        block = next(text_blocks(texts, chunk_bytes=1 << 62))
        row, hashes, _ = distinct_shingles(block)
        sides.append((row, hashes))
    row, hashes = (np.concatenate(x) for x in zip(*sides))
    order = np.argsort(mix(hashes + row.astype(np.uint64)), kind="stable")
    row, hashes = row[order], hashes[order]
    both = np.bincount(row[1:][(row[1:] == row[:-1]) & (hashes[1:] == hashes[:-1])], minlength=len(left))
    either = np.bincount(row, minlength=len(left)) - both
    return both / np.maximum(either, 1)


def with_texts(pairs: DataFrame, texts: DataFrame, columns: tuple[str, str], max_ids: int = MAX_BROADCAST_IDS) -> DataFrame:
    """``pairs`` with ``text_<column>`` for each of two id columns, from ``texts`` (``doc_id``, ``text``).

    The ids in question are broadcast to the scan of the texts while they are few enough to
    count as small; otherwise the scan is joined to them by a shuffle.
    """
    a, b = columns
    ids = pairs.select(F.explode(F.array(a, b)).alias("doc_id")).distinct()
    ids = F.broadcast(ids) if ids.count() <= max_ids else ids
    named = texts.join(ids, "doc_id", "left_semi")
    for column in columns:
        pairs = pairs.join(named.select(F.col("doc_id").alias(column), F.col("text").alias(f"text_{column}")), column)
    return pairs


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose texts have a Jaccard similarity of at least ``similarity``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, PAIRS_AT_ONCE):
                some = batch.slice(k, PAIRS_AT_ONCE)
                near = pa.array(jaccard(some.column(2), some.column(3)) >= similarity)
                yield some.select(["a", "b"]).filter(near)

    kind = pairs.schema["a"].dataType.simpleString()
    return with_texts(pairs, texts, ("a", "b")).select("a", "b", "text_a", "text_b").mapInArrow(check, f"a {kind}, b {kind}")
