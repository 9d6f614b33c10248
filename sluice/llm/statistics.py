"""Counts that describe a document, computed over whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.textblocks import SPACE, Block, Hasher, lines, repeated, text_blocks, window_hashes, words
from sluice.session import ship_library

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_letters", "n_upper", "n_digits", "n_marks")

# Shares that classifiers read; a text without words has 0 in all of them.
SHARES = {
    "log_words": lambda c: np.log1p(c["n_words"]),
    "word_length": lambda c: c["word_chars"] / c["words"],
    "symbol_rate": lambda c: c["n_symbols"] / c["words"],
    "mark_rate": lambda c: c["n_marks"] / c["words"],
    "digit_rate": lambda c: c["n_digits"] / c["words"],
    "upper_share": lambda c: c["n_upper"] / np.maximum(c["n_letters"], 1),
    "distinct_share": lambda c: c["n_distinct_words"] / c["words"],
    "repeat_share": lambda c: c["n_repeat_words"] / c["words"],
    "dup_line_share": lambda c: c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
    "words_per_line": lambda c: c["n_words"] / np.maximum(c["n_lines"], 1),
}


def _bytes_in(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(chars.encode(), np.uint8)] = True
    return table


_CLASSES = {
    "n_symbols": _bytes_in(SYMBOLS),
    "n_letters": _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    "n_upper": _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_digits": _bytes_in("0123456789"),
    "n_marks": _bytes_in("!?.,;:"),
    # every byte that begins a character and is not white space
    "word_chars": ~SPACE & ((np.arange(256) & 0xC0) != 0x80),
}


def count_block(block: Block) -> dict[str, np.ndarray]:
    """``COUNTS`` for each text of a block.

    word_chars counts characters inside words, n_dup_lines the lines with a word that
    equal an earlier line, n_repeat_words the words inside eight-word windows that occur
    twice or more in the text.
    """
    out = {}
    for name, table in _CLASSES.items():
        sums = np.zeros(len(block.data) + 1, np.int32 if len(block.data) < 2**31 else np.int64)
        np.cumsum(table[block.data], out=sums[1:])
        out[name] = (sums[block.offsets[1:]] - sums[block.offsets[:-1]]).astype(np.int64)

    per_row = lambda row: np.bincount(row, minlength=block.rows).astype(np.int64)
    hashes, word = Hasher(block.data), words(block)
    values = hashes(word.start, word.end)
    out["n_words"] = per_row(word.row)
    out["n_distinct_words"] = per_row(word.row[~repeated(word.row, values)[1]])

    grams, first = window_hashes(values, word.row, REPEAT_WINDOW)
    again = first[repeated(word.row[first], grams)[0]]
    depth = np.zeros(len(values) + 1, np.int32)
    depth[again] += 1  # windows have distinct first words
    depth[again + REPEAT_WINDOW] -= 1
    out["n_repeat_words"] = per_row(word.row[np.cumsum(depth[:-1]) > 0])

    line = lines(block)
    seen = np.zeros(len(block.data) + 1, np.int64)
    seen[word.start + 1] = 1
    seen = np.cumsum(seen)
    full = seen[line.end] > seen[line.start]
    out["n_lines"] = per_row(line.row[full])
    out["n_dup_lines"] = per_row(line.row[full][repeated(line.row[full], hashes(line.start[full], line.end[full]))[1]])
    return out


def shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of ``SHARES`` for each document."""
    counts = counts | {"words": np.maximum(counts["n_words"], 1)}
    return np.column_stack([f(counts) for f in SHARES.values()]).astype(np.float64)


def document_statistics(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``COUNTS`` (long) and ``SHARES`` (double) for every row of ``docs``.

    Null texts count as empty and have 0 everywhere; other columns are not read, so their
    names may clash; repeated rows give repeated results.
    """
    ship_library(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                counts = count_block(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), *(pa.array(counts[c]) for c in COUNTS),
                     *(pa.array(x) for x in shares(counts).T)], names=[key, *COUNTS, *SHARES])

    chosen = docs.select(F.col(key), F.col(text))
    columns = [f"`{key}` {chosen.schema[0].dataType.simpleString()}", *(f"{c} long" for c in COUNTS),
               *(f"{c} double" for c in SHARES)]
    return chosen.mapInArrow(count, ", ".join(columns))
