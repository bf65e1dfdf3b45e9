"""Recover who speaks in raw transcripts, and render them as canonical turns.

Transcripts name speakers in many ways, or not at all on some lines. A hidden
Markov model reads a transcript line by line. Its states are the roles, each
beginning a turn or going on with it. It sees what marker begins the line and
what the line is like (blank line before, question, length, case). Transition
and emission counts come from transcripts with known roles, counted by Spark
over all of them. The most likely sequence of states (Viterbi) gives the turns.

Only speaker markers are taken out of the text. A marker goes where the model
lets a turn begin, if its name says a role, has a time before it, or
begins several paragraphs of a transcript whose roles aren't all named. So a
"Note:", a link or a line of code stays.

Null and empty transcripts have no turns. Columns of the input stay; one that
has the result's name is replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.llm.common import per_text

ROLES = ("system", "user", "assistant")
# Speaker names that say the role, lower case.
NAMES = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "q", "question", "me", "customer", "prompter"),
    "assistant": ("assistant", "ai", "bot", "a", "answer", "agent", "model"),
}
_ROLE_OF = {name: role for role, names in NAMES.items() for name in names}
# A name of up to three words and a colon, perhaps after a time, in brackets or as a heading. No word goes on after the colon.
MARKER = re.compile(r"^\s*(\[\d{1,2}:\d{2}(?::\d{2})?\]\s*)?(?:#{1,4}\s*|\*\*|<\|?|\[)?(\w+(?: \w+){0,2})(?:\*\*:?|\|?>:?|\]:?|:(?:\*\*)?(?=\s|$))\s*")
MARKERS = ("none", *ROLES, "other, first", "other, second", "other, later")
N_STATES = 2 * len(ROLES)
# Marker, blank line before, ends as a question, long, first line.
N_SYMBOLS = len(MARKERS) * 16
SMOOTHING = 0.1
COUNTS = "kind string, a int, b int, n long"
TURNS = "turns array<struct<role: string, text: string>>, rendered string"


class Line(NamedTuple):
    """A line that isn't blank: as it stands, where its marker ends, the marker's name, and the blank lines before it."""

    text: str
    marked: int
    name: str | None
    timed: bool
    blanks: int


def read_lines(text: str | None) -> tuple[list[Line], np.ndarray]:
    """The lines that aren't blank, and the symbol the model sees for each."""
    lines, symbols, blanks, others = [], [], 0, {}
    for line in (text or "").split("\n"):
        if not line.strip():
            blanks += 1
            continue
        marked = MARKER.match(line)
        name = marked[2].lower() if marked else None
        if name is None:
            marker = 0
        elif name in _ROLE_OF:
            marker = 1 + ROLES.index(_ROLE_OF[name])
        else:
            marker = 4 + min(others.setdefault(name, len(others)), 2)
        end = marked.end() if marked else 0
        symbols.append(marker * 16 + 8 * (blanks > 0) + 4 * line.rstrip().endswith("?") + 2 * (len(line) - end > 200) + (not lines))
        lines.append(Line(line, end, name, bool(marked and marked[1]), blanks))
        blanks = 0
    return lines, np.array(symbols, np.int64)


def speaker_names(lines: list[Line]) -> set[str]:
    """The names that stand for speakers in a transcript: those that say a role, and others if they must be meant."""
    named = {_ROLE_OF.get(line.name) for line in lines}
    found = set(_ROLE_OF) | {line.name for line in lines if line.timed}
    if not {"user", "assistant"} <= named:
        begun = Counter(line.name for k, line in enumerate(lines) if line.name and (line.blanks or not k))
        found |= {name for name, times in begun.items() if times > 1}
    return found


def role_counts(labelled: DataFrame, text: str = "text", roles: str = "roles") -> DataFrame:
    """Counts (kind, a, b, n) of first states, transitions and symbols in transcripts with known roles.

    roles has, for each line that isn't blank, its role, in upper case where
    the line begins a turn. Other transcripts are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, moves, seen = np.zeros(N_STATES, int), np.zeros((N_STATES, N_STATES), int), np.zeros((N_STATES, N_SYMBOLS), int)
        for batch in batches:
            for said, known in zip(*(c.to_pylist() for c in batch.columns)):
                symbols = read_lines(said)[1]
                if not len(symbols) or len(symbols) != len(known):
                    continue
                states = np.array([2 * ROLES.index(r.lower()) + r.islower() for r in known])
                starts[states[0]] += 1
                np.add.at(moves, (states[:-1], states[1:]), 1)
                np.add.at(seen, (states, symbols), 1)
        rows = [("start", s, 0, n) for s, n in enumerate(starts.tolist())]
        rows += [(kind, a, b, int(m[a, b])) for kind, m in (("move", moves), ("see", seen)) for a, b in np.argwhere(m).tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["kind", "a", "b", "n"]).cast(
            pa.schema([("kind", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])
        )

    known = labelled.select(F.col(text), F.col(roles)).where(F.col(text).isNotNull() & F.col(roles).isNotNull())
    return known.mapInArrow(count, COUNTS).groupBy("kind", "a", "b").agg(F.sum("n").alias("n"))


class RoleModel:
    """Log probabilities of a hidden Markov model over roles, from its counts."""

    def __init__(self, counts: list[tuple[str, int, int, int]]):
        tables = {"start": np.zeros((N_STATES, 1)), "move": np.zeros((N_STATES, N_STATES)), "see": np.zeros((N_STATES, N_SYMBOLS))}
        for kind, a, b, n in counts:
            tables[kind][a, b] = n
        share = lambda table, axis: np.log((table + SMOOTHING) / (table + SMOOTHING).sum(axis=axis, keepdims=True))
        self.start = share(tables["start"], 0)[:, 0]
        # A turn goes on only in its own role.
        allowed = np.array([[b % 2 == 0 or a // 2 == b // 2 for b in range(N_STATES)] for a in range(N_STATES)])
        self.move = np.where(allowed, share(tables["move"], 1), -np.inf)
        # Markers and the other features are taken as independent, so that rare mixtures are judged by their parts.
        markers = tables["see"].reshape(N_STATES, len(MARKERS), 16)
        self.see = (share(markers.sum(axis=2), 1)[:, :, None] + share(markers.sum(axis=1), 1)[:, None, :]).reshape(N_STATES, -1)

    def states(self, symbols: np.ndarray) -> list[int]:
        """The most likely states; the lowest state wins a tie."""
        if not len(symbols):
            return []
        score = np.where(np.arange(N_STATES) % 2 == 0, self.start, -np.inf) + self.see[:, symbols[0]]
        came = np.zeros((len(symbols), N_STATES), np.int8)
        for at in range(1, len(symbols)):
            paths = score[:, None] + self.move
            came[at] = paths.argmax(axis=0)
            score = paths.max(axis=0) + self.see[:, symbols[at]]
        out = [int(score.argmax())]
        for at in range(len(symbols) - 1, 0, -1):
            out.append(int(came[at, out[-1]]))
        return out[::-1]

    def turns(self, text: str | None) -> list[dict[str, str]]:
        """The turns of a transcript: all lines as they stand, without markers. Neighbouring turns of one role are joined."""
        lines, symbols = read_lines(text)
        speakers = speaker_names(lines)
        out: list[dict] = []
        for line, state in zip(lines, self.states(symbols)):
            role, begins = ROLES[state // 2], state % 2 == 0
            said = line.text[line.marked :] if begins and line.name in speakers else line.text
            if out and out[-1]["role"] == role:
                out[-1]["text"] += [""] * line.blanks + [said]
            else:
                out.append({"role": role, "text": [said]})
        return [{"role": t["role"], "text": "\n".join(t["text"])} for t in out]


def render(turns: list[dict[str, str]]) -> str:
    """Turns in the canonical form."""
    return "".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in turns)


def fit_roles(labelled: DataFrame, text: str = "text", roles: str = "roles") -> RoleModel:
    """A model from all labelled transcripts; its table of counts has a few hundred rows."""
    return RoleModel([tuple(r) for r in role_counts(labelled, text, roles).collect()])


def format_transcripts(transcripts: DataFrame, model: RoleModel, text: str = "text", into: str = "chat") -> DataFrame:
    """Add a struct with the turns of each transcript and their canonical form."""

    def compute(texts: list) -> dict:
        turns = [model.turns(t) for t in texts]
        return {"turns": turns, "rendered": list(map(render, turns))}

    return transcripts.withColumn(into, per_text(TURNS, compute)(F.col(text)))
