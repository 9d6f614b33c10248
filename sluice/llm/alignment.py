"""Aligning the tokens of two tokenizers over a corpus, and counting which ones go together.

Both token sequences of a text cover the same bytes. Where a token of each ends at one byte, the text
is cut; tokens between two cuts form a group. Most groups are one to one, so the end positions of both
sides agree over long stretches at a fixed shift between the indices. Stretches of doubled length are
compared until one differs; the irregular group there is walked token by token, which gives the next
shift.

How often two ids are linked is known only when all texts have been read. Texts are gathered into
bundles with a list of the bundle's different links. The lists are summed over the corpus and each
bundle gets the counts of its own links back, so no task and no broadcast holds the counts of all.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.byte_bpe import SPLIT_PATTERN
from sluice.llm.textblocks import portions, strings
from sluice.session import settled, ship_library

LINKS_IN_BUNDLE = 1 << 22
SPACE_MARK = "▁"

_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class ByteTokens:
    """A byte-level BPE vocabulary from its JSON file; special strings in a text are plain text."""

    def __init__(self, model: bytes):
        model = json.loads(model)["model"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the file
        plain = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(shown)))}
        ranks = {bytes(map(plain.__getitem__, token)): i for token, i in model["vocab"].items()}
        self.length = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.length[i] = len(token)
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(text)


class PieceTokens:
    """A SentencePiece vocabulary with the bytes of each piece."""

    def __init__(self, model: bytes):
        self.model = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        self.bytes = [bytes([int(x[3:5], 16)]) if p.is_byte(i) else x.replace(SPACE_MARK, " ").encode() for i, x in enumerate(pieces)]
        self.length = np.array(list(map(len, self.bytes)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; none where they don't spell a space and the text."""
        found = self.model.encode(texts, num_threads=1)
        return [ids if b"".join(map(self.bytes.__getitem__, ids)) == b" " + text.encode() else [] for text, ids in zip(texts, found)]


def _agreeing(a: list[int], i: int, b: list[int], j: int) -> int:
    """How many ends agree from ``i`` and ``j`` on, of which the first two do: double the stretch while it agrees,
    then halve the rest."""
    length, step = 1, 1
    while i + length < len(a) and a[i + length:i + length + step] == b[j + length:j + length + step]:
        length += step
        step *= 2
    while step > 1:
        step //= 2
        if a[i + length:i + length + step] == b[j + length:j + length + step]:
            length += step
    return min(length, len(a) - i)


def align(a: list[int], b: list[int]) -> np.ndarray:
    """Linked tokens as runs: first token of ``a``, first of ``b``, length, and whether each link of it closes a group.

    ``a`` and ``b`` are the ends of the tokens in bytes, both up to the same byte.
    """
    runs: list[int] = []
    i, j, n = 0, 0, len(a)
    while i < n:
        end_a, end_b = a[i], b[j]
        if end_a == end_b:
            length = _agreeing(a, i, b, j)
            runs += (i, j, length, 1)
            i += length
            j += length
            continue
        while end_a != end_b:  # an irregular group: whichever token ends first makes way for the next
            runs += (i, j, 1, 0)
            if end_a < end_b:
                i += 1
                end_a = a[i]
            else:
                j += 1
                end_b = b[j]
        runs += (i, j, 1, 1)
        i += 1
        j += 1
    return np.array(runs, np.int64).reshape(-1, 4)


def expanded(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token of ``a``, token of ``b``, whether its group ends) for every link."""
    i, j, length, closes = runs.T
    along = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return np.repeat(i, length) + along, np.repeat(j, length) + along, np.repeat(closes, length) > 0


class GroupSpeller:
    """Writes groups of ids as text: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, n_a: int, n_b: int):
        self.first_b = 2 * n_a
        self.names = [f"{i}{mark}" for n, last in ((n_a, "|"), (n_b, ";")) for i in range(n) for mark in (",", last)]

    def spell(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """``last_a`` and ``last_b`` are the places of each group's last tokens."""
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        written = np.empty(len(a) + len(b), np.int64)
        # a token stands behind those of its own side and those of the other side's groups that are done
        place_a = np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a)
        place_b = np.arange(len(b)) + np.repeat(last_a + 1, size_b)
        written[place_a], written[place_b] = 2 * a, self.first_b + 2 * b
        written[place_a[last_a]] += 1
        written[place_b[last_b]] += 1
        return "".join(map(self.names.__getitem__, written.tolist()))[:-1]


class Bundle:
    """Texts that are aligned, with their links as numbers in one list."""

    def __init__(self, name: int):
        self.name, self.rows, self.links, self.size = name, [], [], 0

    def add(self, doc_id: int | None, n_a: int, n_b: int, n_groups: int, groups: str, links: np.ndarray) -> None:
        self.rows.append((doc_id, n_a, n_b, n_groups, len(links), sha256(groups.encode()).hexdigest() if groups else ""))
        self.links.append(links)
        self.size += len(links)

    def batch(self, schema: pa.Schema) -> pa.RecordBatch:
        """One row for each text; the first also has the bundle's different links and how many texts hold each."""
        sizes = list(map(len, self.links))
        at, pairs = pd.factorize(np.concatenate(self.links))
        holders = pd.unique(at * len(sizes) + np.repeat(np.arange(len(sizes)), sizes)) // len(sizes)
        ends = np.cumsum([0, *sizes])
        packed = at.astype("<i4")
        columns = [pa.array(x, field.type) for x, field in zip(zip(*self.rows), schema)]
        rest = [None] * (len(sizes) - 1)
        return pa.RecordBatch.from_arrays([
            *columns, pa.array([self.name] * len(sizes), pa.int64()),
            pa.array([packed[x:y].tobytes() for x, y in zip(ends, ends[1:])], pa.binary()),
            pa.array([pairs, *rest], pa.list_(pa.int64())),
            pa.array([np.bincount(holders, minlength=len(pairs)), *rest], pa.list_(pa.int64()))], schema=schema)


_ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                      ("groups_sha256", pa.string()), ("bundle", pa.int64()), ("links", pa.binary()),
                      ("pairs", pa.list_(pa.int64())), ("holders", pa.list_(pa.int64()))])


def _bundled(docs: DataFrame, byte_model: bytes, piece_model: bytes, links_in_bundle: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = ByteTokens(byte_model), PieceTokens(piece_model)
        speller = GroupSpeller(len(left.length), len(right.length))
        bundle = Bundle(TaskContext.get().partitionId() << 32)
        for batch in (part for batch in batches for part in portions(batch, 1)):
            texts = strings(batch.column(1))
            for doc_id, text, b in zip(batch.column(0).to_pylist(), texts, right.encode(texts)):
                if not text or not b:
                    bundle.add(doc_id, 0, 0, 0, "", np.zeros(0, np.int64))
                    continue
                a, b = np.array(left.encode(" " + text)), np.array(b)
                link_a, link_b, closes = expanded(align(np.cumsum(left.length[a]).tolist(), np.cumsum(right.length[b]).tolist()))
                groups = speller.spell(a, b, link_a[closes], link_b[closes])
                bundle.add(doc_id, len(a), len(b), int(closes.sum()), groups, a[link_a] * len(right.length) + b[link_b])
                if bundle.size >= links_in_bundle:
                    yield bundle.batch(_ALIGNED)
                    bundle = Bundle(bundle.name + 1)
        if bundle.rows:
            yield bundle.batch(_ALIGNED)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"{_DOCUMENT}, bundle long, links binary, pairs array<long>, holders array<long>")


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, links_in_bundle: int = LINKS_IN_BUNDLE) -> DataFrame:
    """Every row of ``docs`` aligned between a byte-level BPE (A, of a space and the text) and a SentencePiece model (B).

    ``n_a``, ``n_b``: tokens; ``n_groups``: between shared ends; ``n_links``: pairs of tokens that overlap;
    ``groups_sha256``: digest of the groups' ids. A pair of ids counts once for each row that links it:
    ``count_sum`` adds up these counts over the links, and ``n_best`` is how many links have the highest
    count of their A id. Null and empty texts, and those that B's pieces don't spell, have zeros
    and an empty digest. Repeated rows count as rows of their own.
    """
    ship_library(docs.sparkSession)
    with open(byte_path, "rb") as a, open(piece_path, "rb") as b:
        byte_model, piece_model = a.read(), b.read()
    n_pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    bundled = settled(_bundled(docs, byte_model, piece_model, links_in_bundle))
    own = (bundled.where("pairs is not null").select("bundle", F.posexplode(F.arrays_zip("pairs", "holders")).alias("k", "x"))
           .select("bundle", "k", F.col("x.pairs").alias("pair"), F.col("x.holders").alias("holders")))
    same_a = Window.partitionBy(F.expr(f"pair div {n_pieces}"))
    counts = own.groupBy("pair").agg(F.sum("holders").alias("n")).withColumn("best", F.col("n") == F.max("n").over(same_a))
    answers = own.join(counts, "pair").select(F.col("bundle").alias("bundle"), "k", "n", "best")

    def count(rows: pa.Table, known: pa.Table) -> pa.Table:
        n, best = np.zeros(known.num_rows, np.int64), np.zeros(known.num_rows, np.int64)
        k = known["k"].to_numpy()
        n[k], best[k] = known["n"].to_numpy(), known["best"].to_numpy()
        links = [np.frombuffer(x, "<i4") for x in rows["links"].to_pylist()]
        return (rows.drop_columns(["bundle", "links"]).append_column("n_best", pa.array([int(best[x].sum()) for x in links], pa.int64()))
                .append_column("count_sum", pa.array([int(n[x].sum()) for x in links], pa.int64())))

    return (bundled.drop("pairs", "holders").groupBy("bundle").cogroup(answers.groupBy("bundle"))
            .applyInArrow(count, f"{_DOCUMENT}, n_best long, count_sum long"))
