"""Vectorised scanning of Arrow text columns: words, lines and their 64-bit hashes.

A batch of texts is read as one byte buffer. Words are maximal runs of bytes that are
not ASCII white space, lines are what ``\\n`` separates, and neither crosses a text's
end. Hashes come from prefix sums of ``byte * BASE**position`` (modulo 2**64), so any
byte range is hashed in constant time, and equal ranges hash alike in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Words without their marks: only ASCII letters and digits and all other characters count.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWERED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_tables: dict[str, np.ndarray] = {}


class Block(NamedTuple):
    """Neighbouring texts of a batch: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray      # bytes of all texts
    offsets: np.ndarray   # where each text begins, and the end

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Spans(NamedTuple):
    """Byte ranges in a block with the number of the text that each lies in."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def text_blocks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Block]:
    """Cut a string or binary column into blocks of about ``chunk_bytes``; null reads as empty.

    A text is never cut: one that is longer than a block has a block of its own.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def words(block: Block, separators: np.ndarray = SPACE) -> Spans:
    """The words of a block in order: runs of bytes that the table ``separators`` doesn't mark."""
    inside = ~separators[block.data]
    n = len(inside)
    edge = np.zeros(n + 1, bool)
    edge[block.offsets] = True
    before, after = np.empty(n, bool), np.empty(n, bool)
    if n:
        before[0], before[1:] = False, inside[:-1]
        after[-1], after[:-1] = False, inside[1:]
        before[edge[:-1]] = False
        after[edge[1:]] = False
    start = np.flatnonzero(inside & ~before)
    return Spans(start, np.flatnonzero(inside & ~after) + 1, row_of(block, start))


def lines(block: Block) -> Spans:
    """What ``\\n`` separates in each text; an empty text is one empty line."""
    breaks = np.flatnonzero(block.data == 10)
    start = np.concatenate([block.offsets[:-1], breaks + 1])
    end = np.concatenate([breaks, block.offsets[1:]])
    row = np.concatenate([np.arange(block.rows), row_of(block, breaks)])
    order = np.lexsort((start, row))
    start, row = start[order], row[order]
    last = np.concatenate([row_of(block, breaks), np.arange(block.rows)])
    return Spans(start, end[np.lexsort((end, last))], row)


def plain_words(block: Block) -> tuple[Spans, np.ndarray]:
    """Words without marks, and hashes that ignore the case of ASCII letters."""
    word = words(block, MARKS)
    return word, Hasher(LOWERED[block.data])(word.start, word.end)


def row_of(block: Block, position: np.ndarray) -> np.ndarray:
    """The text that holds the byte at each position."""
    return np.searchsorted(block.offsets, position, "right") - 1


def _powers(name: str, base: int, n: int) -> np.ndarray:
    if name not in _tables or len(_tables[name]) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _tables[name] = np.multiply.accumulate(table)
    return _tables[name][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hasher:
    """Hashes of byte ranges of one buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers("powers", BASE, len(data)), out=self.sums[1:])
        self.inverse = _powers("inverse", pow(BASE, -1, 1 << 64), len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def window_hashes(values: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``size`` neighbouring values of one text: (hashes, index of each run's first value)."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(row[:n] == row[size - 1:])
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + values[first + k]
    return mix(total), first


def repeated(row: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags: (the value occurs again or before in its row, it occurs before in its row)."""
    order = np.argsort(mix(values + row.astype(np.uint64) * np.uint64(BASE)), kind="stable")
    same = (values[order[1:]] == values[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    any_, later = np.zeros(len(values), bool), np.zeros(len(values), bool)
    any_[order[1:][same]] = any_[order[:-1][same]] = True
    later[order[1:][same]] = True
    return any_, later


def strings(texts: pa.Array) -> list[str]:
    """A text column as Python strings: null as empty, bytes that are not UTF-8 as U+FFFD."""
    return [t.decode("utf-8", "replace") for t in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()]


def lists(column: pa.ListArray) -> list[list[int]]:
    """A column of number lists without nulls as Python lists."""
    values, ends = column.flatten().to_numpy(zero_copy_only=False).tolist(), column.offsets.to_numpy()
    ends = (ends - ends[0]).tolist()
    return [values[a:b] for a, b in zip(ends, ends[1:])]


def portions(batch: pa.RecordBatch, column: int, size: int = 2 * CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of a batch with about ``size`` bytes in ``column``, so that results stay small."""
    for block in text_blocks(batch.column(column), size):
        yield batch.slice(block.first, block.rows)


def common_subsequence(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence; the bits of one integer are a row of its table."""
    places: dict[int, int] = {}
    for k, value in enumerate(left.tolist()):
        places[value] = places.get(value, 0) | 1 << k
    full = (1 << len(left)) - 1
    row = full
    for value in right.tolist():
        if at := row & places.get(value, 0):
            row = ((row + at) | (row - at)) & full
    return len(left) - row.bit_count()


def _compared_places(left: list[int], right: list[int], every: int) -> list[tuple[int, int]]:
    """The places of ``aligned_places``, from a whole table.

    The bits of one integer are a row of it. Only one row in ``every`` is kept; the way back
    computes those between again.
    """
    places: dict[int, int] = {}
    for k, value in enumerate(left):
        places[value] = places.get(value, 0) | 1 << k
    full = (1 << len(left)) - 1

    def rows(row: int, some: list[int]) -> list[int]:
        found = [row]
        for value in some:
            if at := row & places.get(value, 0):
                row = ((row + at) | (row - at)) & full
            found.append(row)
        return found

    kept = [full]
    for k in range(0, len(right) - every, every):
        kept.append(rows(kept[-1], right[k:k + every])[-1])
    pairs, i = [], len(left)
    for k in reversed(range(0, len(right), every)):
        table = rows(kept[k // every], right[k:k + every])
        j = len(table) - 1
        while i and j:
            if table[j] >> (i - 1) & 1:
                i -= 1
                continue
            j -= 1
            if table[j] >> (i - 1) & 1:
                i -= 1
                pairs.append((i, k + j))
    return pairs[::-1]


def aligned_places(left: np.ndarray, right: np.ndarray, every: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``left`` and in ``right`` of a longest common subsequence, the earliest where there are several.

    Values that one side lacks are left out. A run that both sides have is aligned as it stands if
    it follows what is aligned already, or if more of its values occur once on either side than
    there are values skipped before it: whatever leaves such a run out loses more than it can gain,
    so every longest common subsequence has it. Only what lies between these runs is compared.
    """
    if np.array_equal(left, right):
        return np.arange(len(left)), np.arange(len(left))
    values, number = np.unique(np.concatenate([left, right]), return_inverse=True)
    x, y = number[:len(left)], number[len(left):]
    in_x, in_y = np.bincount(x, minlength=len(values)), np.bincount(y, minlength=len(values))
    at_x, at_y = np.flatnonzero(in_y[x]), np.flatnonzero(in_x[y])
    x, y = x[at_x], y[at_y]
    place = np.zeros(len(values), np.int64)
    place[y] = np.arange(len(y))
    partner = np.where((in_x[x] == 1) & (in_y[x] == 1), place[x], -1)  # of each value that occurs once on either side
    single = np.append(0, np.cumsum(partner >= 0)).tolist()
    x, y, partner = x.tolist(), y.tolist(), partner.tolist()
    found_x, found_y = [], []
    i = j = k = 0  # all before i and j is aligned, runs are looked for from k on

    def compare(x_end: int, y_end: int) -> None:
        if i < x_end and j < y_end:
            for a, b in _compared_places(x[i:x_end], y[j:y_end], every):
                found_x.append(i + a)
                found_y.append(j + b)

    while k < len(x) and j < len(y):
        begin = j if k == i and x[i] == y[j] else partner[k]
        if begin < j:
            k += 1
            continue
        size, most = 1, min(len(x) - k, len(y) - begin)
        while size < most and x[k + size] == y[begin + size]:
            size += 1
        skipped = max(k - i, begin - j)
        if not skipped or single[k + size] - single[k] > skipped:
            compare(k, begin)
            found_x += range(k, k + size)
            found_y += range(begin, begin + size)
            i, j = k + size, begin + size
        k += size
    compare(len(x), len(y))
    return at_x[np.array(found_x, np.int64)], at_y[np.array(found_y, np.int64)]
