"""Line-first cleaning: drop lines that break a rule, then reject documents that lose too much text.

Rules per line: it must end like a sentence (or hold at least two that do), must not be a list of links or table cells,
and must not be a known boilerplate phrase. Each document is judged alone, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fraudscope.llm.textbatch import IS_SPACE, Texts, per_text, slices, word_hashes

# A line must end in one of these, closing quotes and brackets aside.
SENTENCE_ENDS = tuple(s.encode() for s in (".", "!", "?", "…", ":", ";", "。", "！", "？", "؟", "।"))
CLOSERS = "\"')]»”’".encode()
# Marks that separate links or table cells, and marks that decorate text.
SEPARATORS = re.compile(rb"[|<>]|\xc2\xbb|\xe2\x80\xa2")
DECORATION = re.compile(rb"[#*$%&]{2,}|!{2,}")
BOILERPLATE = re.compile(
    rb"\b(all rights reserved|privacy policy|terms of (use|service)|cookie|javascript|subscribe|sign in|log in"
    rb"|licensed under|is licensed|copyright)\b", re.IGNORECASE)
INNER_END = re.compile(rb"[.!?] ")
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("word_chars", pa.int64()),
                    ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
                    ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("n_lines_removed", pa.int64()),
                    ("share_removed", pa.float64()), ("cleaned", pa.string())])
COLUMNS = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, n_lines_removed long, share_removed double, cleaned string")


def line_fails(line: bytes) -> bool:
    """Whether a line with words breaks a rule."""
    words = line.count(b" ") + 1
    end = line.rstrip().rstrip(CLOSERS)
    if not end.endswith(SENTENCE_ENDS) and len(INNER_END.findall(line)) < 2:
        return True
    if len(SEPARATORS.findall(line)) * 4 >= words and SEPARATORS.search(line):
        return True
    return len(DECORATION.findall(line)) * 4 >= words and DECORATION.search(line) is not None \
        or BOILERPLATE.search(line) is not None


def repeated_words(hashes: np.ndarray) -> int:
    """Words of one text that lie in a three-word window found at least twice in it."""
    if len(hashes) < 4:
        return 0
    windows = hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(0x9E3779B1) + hashes[2:] * np.uint64(0xC2B2AE3D27D4EB4F)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(hashes), dtype=bool)
    found = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(3):
        twice[found + k] = True
    return int(twice.sum())


def _judge(texts: Texts, most_lost: float, with_text: bool) -> dict[str, list]:
    hashes, at = word_hashes(texts, lower=False)
    chars = per_text(~IS_SPACE[texts.data] & ((texts.data & 0xC0) != 0x80), texts.offsets)
    symbols = per_text(SYMBOLS[texts.data], texts.offsets)
    n_words = np.diff(at)
    out: dict[str, list] = {name: [] for name in SCHEMA.names[1:]}
    data = texts.data.tobytes()
    for k in range(len(texts)):
        text, seen, duplicates, stay, removed, lost = data[texts.offsets[k]:texts.offsets[k + 1]], set(), 0, [], 0, 0
        for line in text.split(b"\n"):
            if not line or not line.split(None, 1):
                stay.append(line)
                continue
            duplicates += line in seen
            seen.add(line)
            if line_fails(line):
                removed += 1
                lost += len(line)
            else:
                stay.append(line)
        repeats = repeated_words(hashes[at[k]:at[k + 1]])
        failed = bool(n_words[k] < 50 or 100 * repeats > 50 * n_words[k])
        share = lost / len(text) if text else 0.0
        for name, value in zip(SCHEMA.names[1:], (
                int(n_words[k]), int(chars[k]), int(symbols[k]), duplicates, repeats, failed,
                not failed and share <= most_lost, removed, share, b"\n".join(stay).decode() if with_text else None)):
            out[name].append(value)
    return out


def clean_lines(docs: DataFrame, most_lost: float = 0.5, with_text: bool = True) -> DataFrame:
    """One row per document with its counts, the verdict, and the text without failed lines (`cleaned`).

    `kept` is false below 50 words, if over half of the words repeat in three-word windows,
    or if more than `most_lost` of the text's bytes stood in removed lines. A null text
    counts as empty. `with_text` false leaves `cleaned` null, which saves carrying the texts.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for texts in slices(batch.column(1)):
                found = _judge(texts, most_lost, with_text)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(texts.first, len(texts)),
                     *(pa.array(found[f.name], type=f.type) for f in list(SCHEMA)[1:])], schema=SCHEMA)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(judge, COLUMNS)
