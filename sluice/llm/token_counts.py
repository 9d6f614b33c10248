"""Token counts of documents under a SentencePiece BPE model, without producing any ids.

Neighbouring symbols of a text stand in a linked list and every pair that the vocabulary
joins waits in a heap. Popping the best pair joins it and offers the two pairs it now forms
with its neighbours. The count is the number of symbols at the start less the joins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.textblocks import portions, strings
from sluice.session import ship_library

SPACE_MARK = "▁"
MAX_REMEMBERED = 1_000_000


class PieceCounter(dict):
    """Token counts by word, each worked out when it is first asked for.

    A word is what follows a space mark up to the next one. Vocabularies in which a piece
    runs on past a later space mark have no such words, and then a text is one word.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        scores = {p.id_to_piece(i): p.get_score(i) for i in range(p.get_piece_size())
                  if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i))}
        self.order = {piece: -score for piece, score in scores.items()}
        self.known = {piece for piece in scores if len(piece) == 1}
        self.splits = not any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in scores)

    def __missing__(self, word: str) -> int:
        count = self[word] = self.count_symbols(SPACE_MARK + word)
        return count

    def count_text(self, text: str) -> int:
        text = self.processor.normalize(text)
        if not text:
            return 0
        if self.splits and text[0] == SPACE_MARK and SPACE_MARK * 2 not in text and text[-1] != SPACE_MARK:
            return sum(map(self.__getitem__, text[1:].split(SPACE_MARK)))
        if self.splits:
            parts = re.findall(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+", text)
            return sum(self[x[1:]] if x[0] == SPACE_MARK else self.count_symbols(x) for x in parts)
        return self.count_symbols(text)

    def count_symbols(self, text: str) -> int:
        order, n = self.order.get, len(text)
        end = list(range(1, n + 1))  # where the symbol that begins here ends; 0 once it has been joined to another
        before = list(range(-1, n))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := order(text[i:i + 2])) is not None]
        heapify(heap)
        joins = 0
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of its symbols has changed since
            end[i], end[middle], before[stop] = stop, 0, i
            joins += 1
            left = before[i]
            if left >= 0 and (rank := order(text[left:stop])) is not None:
                heappush(heap, (rank, left, stop))
            if stop < n and (rank := order(text[i:end[stop]])) is not None:
                heappush(heap, (rank, i, end[stop]))
        if self.known.issuperset(text):
            return n - joins
        # a character without a piece of its own stands as its bytes
        return n - joins + sum(len(c.encode()) - 1 for i, c in enumerate(text) if end[i] == i + 1 and c not in self.known)


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row; null texts count as empty.

    The model file is read once where the job starts and travels with the tasks. Workers
    remember the counts of ``MAX_REMEMBERED`` words and then start afresh.
    """
    ship_library(docs.sparkSession)
    with open(model_path, "rb") as file:
        model = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in (part for batch in batches for part in portions(batch, 2)):
            totals = []
            for text in strings(batch.column(2)):
                if len(counter) > MAX_REMEMBERED:
                    counter.clear()
                totals.append(counter.count_text(text))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(totals, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    chosen = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return chosen.mapInArrow(count, f"doc_id {chosen.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long")
