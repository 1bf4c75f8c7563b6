"""Chat transcripts as plain text, parsed into turns and rendered in one form.

Every line is an observation: the speaker that a marker at its start names, if any,
and its length and ending.  The hidden states are a role and whether the line begins
a turn.  Viterbi's algorithm finds the likeliest states of the whole transcript, so
a turn without a marker still gets the role that its place and lines suggest.

How often markers are missing and how lines of each role look is counted with Spark
over all transcripts, from the lines whose speaker a marker names.

Defined results: a null or blank transcript has no turns and renders as an empty
text; blank lines stay within their turn; a marker in the middle of a line is text.

A long chat can be given in parts.  Each part then begins with some lines of the one
before, which help to find its speakers and appear in none of its turns.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.llm.tables import shared, without
from newsframe.operators.common import widen

ROLES = ("system", "user", "assistant")
SPEAKERS = {
    "system": ("system", "instructions", "instruction", "context"),
    "user": ("user", "human", "customer", "client", "question", "prompt", "me", "q"),
    "assistant": ("assistant", "ai", "bot", "chatbot", "agent", "model", "response", "answer", "a"),
}
_ROLE_OF = {name: k for k, role in enumerate(ROLES) for name in SPEAKERS[role]}
_NAMES = "|".join(sorted(_ROLE_OF, key=len, reverse=True))
# "User: ...", "**User:** ...", "### User", "[user] ...", "<user> ..."
MARKER = re.compile(
    rf"\s*(?:#{{1,6}}\s*({_NAMES})\s*:?\s*$|[*_]{{0,2}}({_NAMES})[*_]{{0,2}}\s*:[*_]{{0,2}}\s?|[\[<(]\s*({_NAMES})\s*[\]>)]:?\s?)",
    re.IGNORECASE)

NO_MARKER = len(ROLES)
LENGTHS = (1, 40, 80, 160, 320, 640, 1280)
LOOKS = 2 * (len(LENGTHS) + 1)
TURNS = "turns array<struct<role: string, text: string>>, rendered string"


def observe(line: str) -> tuple[int, int, int]:
    """Role that the line's marker names, the marker's end, and the look of the rest."""
    found = MARKER.match(line)
    role = _ROLE_OF[(found[1] or found[2] or found[3]).lower()] if found else NO_MARKER
    end = found.end() if found else 0
    rest = line[end:].rstrip()
    return role, end, 2 * int(np.searchsorted(LENGTHS, len(rest), side="right")) + rest.endswith("?")


def _with_context(text_col: str, context_col: str | None) -> list[Column]:
    context = F.coalesce(F.col(context_col).cast("int"), F.lit(0)) if context_col else F.lit(0)
    return [F.col(text_col).alias("_text"), context.alias("_context")]


def count_looks(transcripts: DataFrame, text_col: str = "text", context_col: str | None = None) -> np.ndarray:
    """How often lines of each role look each way, at the beginning of a turn and later."""
    def run(batches):
        for batch in batches:
            seen = Counter()
            for text, context in zip(*(x.to_pylist() for x in batch.columns)):
                speaker = NO_MARKER
                for at, line in enumerate((text or "").split("\n")):
                    role, _, look = observe(line)
                    speaker = role if role != NO_MARKER else speaker
                    if speaker != NO_MARKER and at >= context:
                        seen[2 * speaker + (role == NO_MARKER), look] += 1
            if seen:
                states, looks = zip(*seen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(states, pa.int64()), pa.array(looks, pa.int64()), pa.array(seen.values(), pa.int64())],
                    names=["state", "look", "n"])

    counted = widen(transcripts.select(*_with_context(text_col, context_col))).mapInArrow(run, "state long, look long, n long")
    table = np.ones((2 * len(ROLES), LOOKS))
    for row in counted.groupBy("state", "look").agg(F.sum("n").alias("n")).collect():
        table[row["state"], row["look"]] += row["n"]
    return table


class Speakers:
    """The hidden Markov model; state ``2 * role`` begins a turn and the next one continues it."""

    def __init__(self, looks: np.ndarray, missing: float = 0.15, wrong: float = 0.01):
        n = len(ROLES)
        self.looks = np.log(looks / looks.sum(1, keepdims=True))
        begins = looks[0::2].sum() / looks.sum()
        # Rows: role before; columns: role that speaks next.
        turns = np.array([[0.05, 0.90, 0.05], [0.02, 0.08, 0.90], [0.02, 0.90, 0.08]])
        moves = np.zeros((2 * n, 2 * n))
        for role in range(n):
            moves[2 * role : 2 * role + 2, 0::2] = begins * turns[role]
            moves[2 * role : 2 * role + 2, 2 * role + 1] = 1 - begins
        markers = np.full((2 * n, n + 1), 1e-4)
        markers[1::2, NO_MARKER] = 1 - n * 1e-4
        for role in range(n):
            markers[2 * role, :n] = wrong / n
            markers[2 * role, role] = 1 - missing - wrong
            markers[2 * role, NO_MARKER] = missing
        self.first = np.log(np.array([0.3, 1e-9, 0.6, 1e-9, 0.1, 1e-9]))
        with np.errstate(divide="ignore"):
            self.moves, self.markers = np.log(moves), np.log(markers)

    def states(self, markers: list[int], looks: list[int]) -> list[int]:
        """Likeliest state of every line."""
        emitted = (self.markers[:, markers] + self.looks[:, looks]).T
        best, back = self.first + emitted[0], []
        for given in emitted[1:]:
            reached = best[:, None] + self.moves
            back.append(reached.argmax(0))
            best = reached.max(0) + given
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    def turns(self, text: str | None, context: int = 0) -> list[dict[str, str]]:
        """Turns of the text after its first ``context`` lines."""
        if not (text or "").strip():
            return []
        lines = text.split("\n")
        markers, ends, looks = zip(*map(observe, lines))
        out: list[tuple[int, list[str]]] = []
        states = self.states(list(markers), list(looks))
        for line, end, state in zip(lines[context:], ends[context:], states[context:]):
            if state % 2 == 0 or not out:
                out.append((state // 2, [line[end:]]))
            else:
                out[-1][1].append(line)
        return [{"role": ROLES[role], "text": "\n".join(part).strip()} for role, part in out]


def render(turns: list[dict[str, str]]) -> str:
    return "".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in turns)


def format_transcripts(transcripts: DataFrame, text_col: str = "text", context_col: str | None = None) -> DataFrame:
    """Add ``turns`` (role and text) and ``rendered`` to every transcript.

    ``context_col`` holds the number of lines at the beginning that belong to an earlier part.
    """
    get = shared(transcripts.sparkSession, Speakers, count_looks(transcripts, text_col, context_col))
    source = widen(without(transcripts.select("*", *_with_context(text_col, context_col)), ["turns", "rendered"]))
    names = source.columns[:-2]
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches):
        speakers = get()
        for batch in batches:
            turns = [speakers.turns(*x) for x in zip(*(c.to_pylist() for c in batch.columns[-2:]))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(turns, kind), pa.array(map(render, turns), pa.string())],
                names=[*names, "turns", "rendered"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-2]]
    return source.mapInArrow(run, ", ".join([*fields, TURNS]))
