"""Byte-level BPE: documents to token ids and back, by a file of token ranks.

A text is cut by a split pattern. Within a cut, a segment tree over the byte positions holds
the rank of the pair that begins at each live position; its root is the leftmost pair of
the lowest rank. A merge changes that position and its two neighbours, each in logarithmic time.
Cuts of like length go through their merges side by side as rows of numpy arrays.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.textblocks import portions, strings
from sluice.session import ship_library

# English contractions, letters, numbers, other marks, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED_BYTES = 32 << 20  # of cuts of text and their ids, which a task keeps until it ends
MERGED_AT_ONCE = 1 << 18  # tree leaves

_BITS = 31  # of a leaf, for the position; the rank stands above them
_NONE = np.int64(1 << 62)


class BytePairEncoder:
    """Encodes and decodes texts by a file of ranks, and remembers the ids of each cut of text."""

    def __init__(self, ranks_file: bytes, pattern: str):
        lines = (line.split() for line in ranks_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.size = max(self.tokens) + 1
        self.cuts = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.held = 0

    @cached_property
    def bytes(self) -> np.ndarray:
        """The token of each single byte."""
        return np.array([self.ranks[bytes([b])] for b in range(256)])

    @cached_property
    def merges(self) -> np.ndarray:
        """Pairs of tokens in order, and the rank of what each pair makes; decoding needs neither."""
        pairs = sorted((self.ranks[token[:k]] * self.size + self.ranks[token[k:]], rank)
                       for token, rank in self.ranks.items() for k in range(1, len(token))
                       if token[:k] in self.ranks and token[k:] in self.ranks)
        return np.array(pairs).T.copy()

    def leaf(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        """What the tree holds for a pair of tokens: rank, then position; ``_NONE`` where none joins them."""
        pairs, joined = self.merges
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
        return np.where(pairs[at] == pair, (joined[at] << _BITS) | position, _NONE)

    def merge(self, cuts: list[bytes], leaves: int) -> list[bytes]:
        """Packed ids of cuts of 2 to ``leaves`` bytes; every step makes the next merge of each of them."""
        n = np.array([len(c) for c in cuts])
        raw = np.frombuffer(b"".join(c.ljust(leaves + 2, b"\0") for c in cuts), np.uint8)
        width = leaves + 2
        token = self.bytes[raw]
        place = np.tile(np.arange(width), len(cuts))
        after, before, live = place + 1, place - 1, place < np.repeat(n, width)
        tree = np.full((len(cuts), 2 * leaves), _NONE)
        grid = token.reshape(-1, width)
        tree[:, leaves:] = np.where(np.arange(1, leaves + 1) < n[:, None],
                                    self.leaf(grid[:, :leaves], grid[:, 1:leaves + 1], np.arange(leaves)), _NONE)
        k = leaves
        while k > 1:
            tree[:, k // 2:k] = np.minimum(tree[:, k:2 * k:2], tree[:, k + 1:2 * k:2])
            k //= 2
        tree = tree.reshape(-1)

        rows = np.arange(len(cuts))
        while True:
            least = tree[rows * (2 * leaves) + 1]
            rows, least = rows[least < _NONE], least[least < _NONE]
            if not len(rows):
                break
            start, root = rows * width, rows * (2 * leaves)
            i = least & ((1 << _BITS) - 1)
            middle = after[start + i]
            stop = after[start + middle]
            token[start + i] = least >> _BITS
            after[start + i], before[start + stop], live[start + middle] = stop, i, False
            left = before[start + i]
            first = left < 0
            left = np.where(first, i, left)
            right_pair = np.where(stop < n[rows], self.leaf(token[start + i], token[start + stop], i), _NONE)
            left_pair = np.where(first, right_pair, self.leaf(token[start + left], token[start + i], left))
            at = np.stack([middle, left, i]) + leaves
            tree[root + at[0]] = _NONE
            tree[root + at[1]] = left_pair
            tree[root + at[2]] = right_pair
            while at[0, 0] > 1:
                at >>= 1
                tree[root + at] = np.minimum(tree[root + 2 * at], tree[root + 2 * at + 1])
        packed = token[live].astype("<u4").tobytes()
        ends = (4 * np.cumsum(live.reshape(-1, width).sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def learn(self, cuts: set[str]) -> None:
        """Work out the ids of all ``cuts``, those of like length together."""
        by_leaves: dict[int, list[str]] = defaultdict(list)
        for cut in cuts:
            text = cut.encode()
            if text in self.ranks:
                self.known[cut] = self.ranks[text].to_bytes(4, "little")
            else:
                by_leaves[1 << (len(text) - 1).bit_length()].append(cut)
        for leaves, alike in by_leaves.items():
            step = max(1, MERGED_AT_ONCE // leaves)
            for k in range(0, len(alike), step):
                some = alike[k:k + step]
                self.known.update(zip(some, self.merge([c.encode() for c in some], leaves)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        if self.held > REMEMBERED_BYTES:
            self.known, self.held = {}, 0
        cut = [self.cuts(text) for text in texts]
        new = set(chain.from_iterable(cut)).difference(self.known)
        self.learn(new)
        self.held += sum(200 + 2 * len(text) for text in new)  # two Python objects and their place in a dictionary
        return [b"".join(map(self.known.__getitem__, c)) for c in cut]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(packed).cast("I")))


def _map_column(rows: DataFrame, ranks_path: str, pattern: str, source: str, target: str, convert) -> DataFrame:
    ship_library(rows.sparkSession)
    with open(ranks_path, "rb") as file:
        ranks_file = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(ranks_file, pattern)  # its memory is free again when the task ends
        for batch in (part for batch in batches for part in portions(batch, batch.num_columns - 1)):
            values = convert(encoder, batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.binary())], names=[*batch.schema.names, target])

    kept = [c for c in rows.columns if c not in (source, target)]
    chosen = rows.select(*(F.col(f"`{c}`") for c in kept), source)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema)
    return chosen.mapInArrow(run, f"{fields}, {target} binary")


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``ids``: the token ids of ``text``, packed as little-endian unsigned 32-bit numbers.

    Null and empty texts have no ids, and texts of any length are encoded whole. A column of ``docs``
    that is named ``ids`` is replaced, and by ``decode_documents`` one that is named ``decoded``.
    """
    return _map_column(docs, ranks_path, pattern, "text", "ids",
                       lambda encoder, column: encoder.encode(strings(column)))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that ``ids`` stand for; null ids give no bytes."""
    return _map_column(encoded, ranks_path, SPLIT_PATTERN, "ids", "decoded",
                       lambda encoder, column: [encoder.decode(i or b"") for i in column.to_pylist()])
