"""Chat transcripts as plain text, turned into turns with roles.

A hidden Markov model reads the lines. Its states are the speakers, each once as the first
line of a turn and once as a line that goes on. What a line shows is its speaker marker, if
any, and whether it asks a question. Viterbi finds the likeliest speakers, so lines with a
missing or unusual marker are settled by those around them. Turns are then written in one form.

Many lines begin with a word and a colon that names no speaker: notes, settings, choices. What
counts as a marker therefore depends on the whole transcript, and only markers are left out of the turns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROLES = ("system", "user", "assistant")
# Speaker names found in transcripts, by role.
MARKERS = {"system": 0, "instructions": 0, "user": 1, "human": 1, "customer": 1, "q": 1, "assistant": 2, "ai": 2, "bot": 2, "agent": 2, "a": 2}
MARKER = re.compile(r"^\s*[\[<*#]*\s*(" + "|".join(MARKERS) + r")\s*[\]>*]*\s*[:>\]]\s*", re.IGNORECASE)
OTHER_NAME = re.compile(r"^\s*(\w{1,20}):(?:\s+|$)")
# A speaker's name that says nothing of the role, and the role number that stands for this.
UNNAMED, ANY_ROLE = "speaker", -1
# States: 0-2 begin a turn of a role, 3-5 go on with it. Rows are from, columns to.
START = np.log(np.array([0.2, 0.7, 0.1, 1e-9, 1e-9, 1e-9]))
BEGIN = np.array([[0.01, 0.9, 0.09], [0.01, 0.04, 0.95], [0.01, 0.95, 0.04]])
STEP = np.log(np.vstack([np.hstack([BEGIN * 0.4, np.eye(3) * 0.6 + 1e-9])] * 2))


def find_markers(lines: list[str]) -> list[tuple[int, int] | None]:
    """For each line that begins with a speaker marker the role's number and where the text after it starts.

    Q and A are markers only where no longer name stands for the user or the assistant. Another
    name is one only if user and assistant are not both named, it has a capital letter, and it
    comes back after somebody else spoke.
    """
    known = [MARKER.match(line) for line in lines]
    names = {found[1].lower() for found in known if found}
    if any(len(name) > 1 and MARKERS[name] for name in names):
        known = [found if found and len(found[1]) > 1 else None for found in known]
    roles = [MARKERS[found[1].lower()] if found else None for found in known]
    others = [None if found else OTHER_NAME.match(line) for found, line in zip(known, lines)]
    speakers = [role if role is not None else other[1] for role, other in zip(roles, others) if role is not None or other and other[1][0].isupper()]
    spoke = Counter(name for name, _ in groupby(speakers))
    named = {1, 2} <= set(roles)
    markers = []
    for found, role, other in zip(known, roles, others):
        if found:
            markers.append((role, found.end()))
        elif other and (other[1].lower() == UNNAMED or not named and spoke[other[1]] > 1):
            markers.append((ANY_ROLE, other.end()))
        else:
            markers.append(None)
    return markers


def line_scores(line: str, marker: tuple[int, int] | None) -> np.ndarray:
    """Log-likelihood of a line in each state."""
    scores = np.full(6, 0.0)
    if marker is None:
        scores[:3], scores[3:] = np.log(0.05), np.log(0.9)
    elif marker[0] == ANY_ROLE:
        scores[:3], scores[3:] = np.log(0.6), np.log(0.05)
    else:
        scores[:] = np.log(0.001)
        scores[marker[0]] = np.log(0.95)
    if line.rstrip().endswith("?"):
        scores[[1, 4]] += np.log(2)
    return scores


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a transcript as (role, text). Blank lines belong to the turn they stand in."""
    lines = text.split("\n")
    full = [k for k, line in enumerate(lines) if line.strip()]
    if not full:
        return []
    markers = find_markers(lines)
    best, back = START + line_scores(lines[full[0]], markers[full[0]]), []
    for k in full[1:]:
        ways = best[:, None] + STEP
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + line_scores(lines[k], markers[k])
    states = [int(best.argmax())]
    for came_from in reversed(back):
        states.append(int(came_from[states[-1]]))
    state_of, turns = dict(zip(full, reversed(states))), []
    for k in range(full[0], full[-1] + 1):
        state = state_of.get(k, 5)
        if k == full[0] or state < 3:
            turns.append([ROLES[state % 3], [lines[k][markers[k][1]:] if markers[k] else lines[k]]])
        else:
            turns[-1][1].append(lines[k])
    return [(role, "\n".join(own).strip()) for role, own in turns]


def format_transcripts(transcripts: DataFrame) -> DataFrame:
    """`transcripts` (conv_id, text) as conv_id, roles, turns and `chat`, all turns as `<|role|>` and text. A null text has no turns."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [parse(text or "") for text in batch.column(1).to_pylist()]
            chats = ["\n".join(f"<|{role}|>\n{own}" for role, own in turns) for turns in parsed]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([[r for r, _ in turns] for turns in parsed], pa.list_(pa.string())),
                                              pa.array([[t for _, t in turns] for turns in parsed], pa.list_(pa.string())), pa.array(chats, pa.string())],
                                             ["conv_id", "roles", "turns", "chat"])

    return transcripts.selectExpr("cast(conv_id as bigint) conv_id", "text").mapInArrow(convert, "conv_id long, roles array<string>, turns array<string>, chat string")
