"""Chat transcripts without reliable structure, parsed into turns and rendered in one form.

Each line of a transcript shows a symbol: which speaker its marker names, if any, and what the
line looks like. A hidden Markov model whose states are the roles, each beginning or going on,
explains the symbols; its counts come from transcripts with known roles. The Viterbi path tells
where turns begin and whose they are, also where markers are missing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.textblocks import strings
from sluice.session import ship_library

ROLES = ("system", "user", "assistant")
STATES = 2 * len(ROLES)  # role r begins a turn in state 2r and goes on in state 2r + 1

# What transcripts call each role.
NAMES = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "prompter", "q"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "model", "a"),
}
MARKER = re.compile(r"^\s*(?:#{1,4}\s*|<\|?|\[|\*\*)?(%s)(?:\|?>|\]|\*\*)?\s*(?::\s*(?:\*\*)?|(?<=[>\]*])|$)\s*"
                    % "|".join(n for names in NAMES.values() for n in names), re.IGNORECASE)
SHAPES = 8  # short or long, question or not, after an empty line or not
SYMBOLS = (len(ROLES) + 1) * SHAPES
SHORT_LINE = 80

_ROLE_OF = {name: k for k, role in enumerate(ROLES) for name in NAMES[role]}


def read_lines(text: str) -> tuple[list[str], list[int]]:
    """The lines of a transcript that hold text, without markers, and the symbol that each shows.

    A marker on a line of its own belongs to the line below it.
    """
    kept, symbols, speaker, gap = [], [], 0, True
    for line in text.split("\n"):
        found = MARKER.match(line)
        if found:
            speaker, line = _ROLE_OF[found[1].lower()] + 1, line[found.end():]
        if not line.strip():
            gap = True
            continue
        shape = (len(line) < SHORT_LINE) + 2 * line.rstrip().endswith("?") + 4 * gap
        kept.append(line.strip())
        symbols.append(speaker * SHAPES + shape)
        speaker, gap = 0, False
    return kept, symbols


class RoleModel(NamedTuple):
    """Log-probabilities of first states, of changes of state, and of symbols by state."""

    start: np.ndarray
    change: np.ndarray
    shows: np.ndarray

    def path(self, symbols: list[int]) -> list[int]:
        """The likeliest states behind ``symbols`` (Viterbi); of equal ones the lower state."""
        score, back = self.start + self.shows[:, symbols[0]], []
        for symbol in symbols[1:]:
            ways = score[:, None] + self.change
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + self.shows[:, symbol]
        states = [int(score.argmax())]
        for step in reversed(back):
            states.append(int(step[states[-1]]))
        return states[::-1]


def fit_roles(turns: DataFrame) -> RoleModel:
    """Count states and symbols in transcripts with known roles: ``text`` and ``turn_roles``.

    ``turn_roles`` lists a role for each line that holds text, with "+" before it where a turn
    begins. All counts start from a prior: turns rarely begin without a marker or an empty line
    before them, markers tell the truth, and users and assistants take turns.
    """
    ship_library(turns.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((STATES + 1, STATES + SYMBOLS), np.int64)
        for batch in batches:
            for text, roles in zip(strings(batch.column(0)), batch.column(1).to_pylist()):
                before = STATES
                for role, symbol in zip(roles or (), read_lines(text)[1]):
                    if role and role.lstrip("+") in ROLES:
                        state = 2 * ROLES.index(role.lstrip("+")) + (role[0] != "+")
                        seen[before, state] += 1
                        seen[state, STATES + symbol] += 1
                        before = state
        where = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([*map(pa.array, where), pa.array(seen[where])], names=["i", "j", "n"])

    total = prior_counts()
    counted = turns.select("text", "turn_roles").mapInArrow(count, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n").alias("n"))
    for i, j, n in counted.collect():  # one row for each cell at most
        total[i, j] += n
    logs = lambda x: np.log(x / x.sum(axis=-1, keepdims=True))
    return RoleModel(logs(total[STATES, :STATES]), logs(total[:STATES, :STATES]), logs(total[:STATES, STATES:]))


def prior_counts() -> np.ndarray:
    """What ``fit_roles`` starts from: rows are states (last: the start), columns next states, then symbols."""
    prior = np.full((STATES + 1, STATES + SYMBOLS), 0.01)
    prior[STATES, [0, 2, 4]] = 1, 1, 0.2
    for role in range(len(ROLES)):
        begins, goes_on = 2 * role, 2 * role + 1
        following = {0: 2, 1: 4, 2: 2}[role]
        prior[[begins, goes_on], following] += 1
        prior[[begins, goes_on], goes_on] += 1
        for shape in range(SHAPES):
            prior[begins, STATES + (role + 1) * SHAPES + shape] += 2
            prior[begins, STATES + shape] += 0.3 if shape >= 4 else 0.05
            prior[goes_on, STATES + shape] += 1
    return prior


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """``transcripts`` with ``turns``: an array of ``role`` and ``text`` in order.

    Markers and empty lines are left out of the texts. Null and empty transcripts have no
    turns. Other columns stay, but for one that is named ``turns``.
    """
    ship_library(transcripts.sparkSession)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = []
            for text in strings(batch.column(batch.num_columns - 1)):
                lines, symbols = read_lines(text)
                turns: list[dict] = []
                for line, state in zip(lines, model.path(symbols) if symbols else ()):
                    role = ROLES[state // 2]
                    if state % 2 and turns and turns[-1]["role"] == role:
                        turns[-1]["text"].append(line)
                    else:
                        turns.append({"role": role, "text": [line]})
                parsed.append([t | {"text": "\n".join(t["text"])} for t in turns])
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parsed, kind)], names=[*batch.schema.names, "turns"])

    kept = transcripts.select(*(F.col(f"`{c}`") for c in transcripts.columns if c not in ("text", "turns")), "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(parse, f"{fields}, turns array<struct<role: string, text: string>>")


def rendered(turns: str = "turns") -> Column:
    """The canonical text of parsed turns: role, text and end mark of each."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>"))), "\n")
