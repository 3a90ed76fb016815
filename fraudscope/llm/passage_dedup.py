"""Removing passages that an earlier document already has, byte for byte.

Every run of LENGTH bytes contains an anchor: the short string in it with the smallest
hash. Equal runs have equal anchors, so documents can share a run only where they share an
anchor. The stretch of runs that have one anchor is its context. Anchors found in one
document only are left out. A context that an earlier document has as a whole is repeated
in full. Only where an anchor has several contexts are the bytes of their first
occurrences read again, and a table of all their runs gives the earliest document of every
run. Each document then loses the bytes of runs that an earlier one has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.tables import keep, sized, text_hash
from fraudscope.llm.textbatch import Texts, prefix_hash, slices, span_hash

LENGTH, ANCHOR = 50, 20
# About so many bytes of text share a task that compares their anchors.
SHARD_BYTES = 8 << 20
# About so many distinct contexts share a task of the run table.
SHARD_CONTEXTS = 20_000
# A null doc_id comes after all others.
LAST = (1 << 63) - 1
# What is noted of a context. Half of the anchor's hash is enough: a chance match only means that more contexts are compared.
NOTE = {"doc": "long", "text_hash": "long", "start": "int", "runs": "int", "key": "int", "context": "long", "settled": "boolean"}
COMPARED = ["doc", "text_hash", "start", "runs", "context", "whole"]


def anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor its hash, and the first and last start of the runs that have it (in the slice's bytes)."""
    n, per_run = len(texts.data), LENGTH - ANCHOR + 1
    if n < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(n - ANCHOR + 1)
    hashes = span_hash(prefix_hash(texts.data), at, at + ANCHOR)
    low = np.uint64((1 << 28) - 1)
    least, span = (hashes & ~low) | at.astype(np.uint64), 1
    while span < per_run:
        step = min(span, per_run - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    starts = np.flatnonzero(owner[:n - LENGTH + 1] == owner[LENGTH - 1:])
    chosen = (least[starts] & low).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]])) if len(chosen) else np.zeros(0, np.int64)
    return hashes[chosen[new]], starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(new) else starts[new]


def _contexts(texts: Texts) -> tuple[np.ndarray, ...]:
    """For each anchor of a slice: its hash, its context's hash, the text's number, the first run's start in the text, the number of runs."""
    keys, first, last = anchors(texts)
    contexts = span_hash(prefix_hash(texts.data), first, last + LENGTH)
    own = np.searchsorted(texts.offsets, first, "right") - 1
    return keys.view(np.int64), contexts.view(np.int64), own, first - texts.offsets[own], last - first + 1


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for values in columns:
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _notes(docs: DataFrame, shards: int) -> DataFrame:
    """A note on every context, gathered in lists by slice of texts and shard of anchors.

    Within a slice only the lowest document with a context has to ask for earlier ones; for
    the others it is `settled` that the context is repeated. So a passage that very many
    documents have puts one note per slice into its shard, not one per document.
    """
    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            for texts in slices(batch.column(2)):
                keys, contexts, own, start, runs = _contexts(texts)
                doc, text = ids[texts.first + own], hashes[texts.first + own]
                order = np.lexsort((doc, contexts, keys))
                at = _heads(keys[order], contexts[order])
                settled = np.zeros(len(keys), dtype=bool)
                settled[order] = doc[order] > np.repeat(doc[order][at], np.diff(np.append(at, len(order))))
                shard = np.where(settled, text, keys) % shards
                order = np.lexsort((own, shard))
                at = _heads(shard[order])
                bounds = pa.array(np.append(at, len(order)).astype(np.int32))
                values = (doc, text, start.astype(np.int32), runs.astype(np.int32), keys.astype(np.int32), contexts, settled)
                yield pa.RecordBatch.from_arrays([pa.array(shard[order][at]), *(pa.ListArray.from_arrays(bounds, pa.array(v[order])) for v in values)],
                                                 ["shard", *NOTE])

    return docs.select("doc", "text_hash", "text").mapInArrow(note, "shard long, " + ", ".join(f"{name} array<{kind}>" for name, kind in NOTE.items()))


def _compare(shard: pd.DataFrame) -> pd.DataFrame:
    """The contexts that an earlier document has as a whole, and those of which it may have a part (`whole` false)."""
    notes = pd.DataFrame({name: np.concatenate(shard[name].tolist()) for name in NOTE})
    settled = notes[notes["settled"]].assign(whole=True)
    notes = notes[~notes["settled"]].sort_values(["key", "context", "doc"], ignore_index=True)
    if notes.empty:
        return settled[COMPARED]
    key, context, doc = (notes[name].to_numpy() for name in ("key", "context", "doc"))
    at = _heads(key, context)
    notes["whole"] = doc > np.repeat(doc[at], np.diff(np.append(at, len(doc))))
    at = _heads(key)
    sizes = np.diff(np.append(at, len(key)))
    last = at + sizes - 1
    several = (context[at] != context[last]) & (np.minimum.reduceat(doc, at) != np.maximum.reduceat(doc, at))
    return pd.concat([settled, notes[notes["whole"] | np.repeat(several, sizes)]])[COMPARED]


def _context_bytes(docs: DataFrame) -> DataFrame:
    """The bytes of the contexts that `wanted` lists for each document: doc, text_hash, start, key, found."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(3)
            for texts in slices(batch.column(2)):
                keys, contexts, own, start, runs = _contexts(texts)
                bounds = np.searchsorted(own, np.arange(len(texts) + 1))
                chosen = np.concatenate([a + np.flatnonzero(np.isin(contexts[a:b], np.asarray(wanted[texts.first + k].values)))
                                         for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))])
                first = (texts.offsets[own] + start)[chosen]
                data = texts.data.tobytes()
                found = [data[a:b] for a, b in zip(first.tolist(), (first + runs[chosen] + LENGTH - 1).tolist())]
                rows = pa.array(texts.first + own[chosen])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start[chosen].astype(np.int32)),
                                                  pa.array(keys[chosen].astype(np.int32)), pa.array(found, pa.binary())],
                                                 ["doc", "text_hash", "start", "key", "found"])

    return docs.select("doc", "text_hash", "text", "wanted").mapInArrow(cut, "doc long, text_hash long, start int, key int, found binary")


def _earlier_runs(shard: pd.DataFrame) -> pd.DataFrame:
    """The stretches of runs in a shard's contexts that an earlier document of the shard has."""
    found, doc = shard["found"].tolist(), shard["doc"].to_numpy()
    sizes = np.array([len(c) for c in found])
    runs = sizes - LENGTH + 1
    of = np.repeat(np.arange(len(found)), runs)
    place = np.arange(len(of)) - (np.cumsum(runs) - runs)[of]
    at = place + (np.cumsum(sizes) - sizes)[of]
    hashes = span_hash(prefix_hash(np.frombuffer(b"".join(found), dtype=np.uint8)), at, at + LENGTH)
    _, group = np.unique(hashes, return_inverse=True)
    first = np.full(group.max() + 1, LAST)
    np.minimum.at(first, group, doc[of])
    repeated = np.flatnonzero(first[group] < doc[of])
    head = _heads(repeated - np.arange(len(repeated)), of[repeated])
    begin = repeated[head]
    out = shard.iloc[of[begin]][["doc", "text_hash"]]
    return out.assign(start=shard["start"].to_numpy()[of[begin]] + place[begin], runs=np.diff(np.append(head, len(repeated))))


def _repeated_runs(docs: DataFrame) -> DataFrame:
    """All stretches of runs that an earlier document has: doc, text_hash, start, runs."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    compared = keep(_notes(docs, n_bytes // SHARD_BYTES + 1).groupBy("shard").applyInPandas(
        _compare, "doc long, text_hash long, start int, runs int, context long, whole boolean"), "compared-contexts")
    wanted = keep(compared.where("not whole").groupBy("doc", "text_hash").agg(F.collect_set("context").alias("wanted")), "contexts-by-document")
    found = keep(_context_bytes(docs.join(sized(wanted, 64 << 20), ["doc", "text_hash"])), "contexts")
    # Equal runs have equal anchors, so the anchor's shard holds all contexts that a run occurs in.
    shards = found.count() // SHARD_CONTEXTS + 1
    parts = (found.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards))).groupBy("shard")
             .applyInPandas(_earlier_runs, "doc long, text_hash long, start int, runs int"))
    return compared.where("whole").select("doc", "text_hash", "start", "runs").union(parts)


def _covered(spans: DataFrame) -> DataFrame:
    """The bytes that stretches of runs cover, as `begins` and `ends` of maximal stretches of bytes."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            runs = column.flatten()
            row = np.repeat(np.arange(len(column)), np.asarray(column.value_lengths()))
            # Texts are put 2^32 apart, more than any text is long, so that stretches of different texts never touch.
            begin = (row << 32) + np.asarray(runs.field("start"))
            order = np.argsort(begin)
            begin, end = begin[order], np.maximum.accumulate((begin + np.asarray(runs.field("runs")) + LENGTH - 1)[order])
            new = np.flatnonzero(np.append(True, begin[1:] > end[:-1])) if len(begin) else np.zeros(0, dtype=np.int64)
            begin, end = begin[new], end[np.append(new[1:], len(end)) - 1] if len(new) else end
            at = pa.array(np.searchsorted(begin >> 32, np.arange(len(column) + 1)).astype(np.int32))
            low = (1 << 32) - 1
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(
                pa.ListArray.from_arrays(at, pa.array((edge & low).astype(np.int32))) for edge in (begin, end))], ["doc", "text_hash", "begins", "ends"])

    return spans.select("doc", "text_hash", "spans").mapInArrow(merge, "doc long, text_hash long, begins array<int>, ends array<int>")


def remove_repeated(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, cleaned (the bytes that stay).

    A byte goes if a run of LENGTH bytes over it also starts in a document with a smaller
    doc_id; runs are judged on the texts as they came. Documents with one doc_id do not
    affect each other. A null text is empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
                       text_hash().alias("text_hash"), "text")
    spans = _repeated_runs(docs).groupBy("doc", "text_hash").agg(F.collect_set(F.struct("start", "runs")).alias("spans"))
    gone = keep(_covered(spans), "repeated-bytes")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, begins, ends in zip(*batch.columns[1:]):
                data, parts, at = (text.as_py() or "").encode(), [], 0
                begins, ends = begins.as_py() or [], ends.as_py() or []
                for begin, end in zip(begins, ends):
                    parts.append(data[at:begin])
                    at = end
                stays = b"".join([*parts, data[at:]])
                rows.append((len(data), len(data) - len(stays), len(begins), hashlib.sha256(stays).hexdigest(), stays))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(values, kind) for values, kind in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "cleaned"])

    return (docs.join(sized(gone), ["doc", "text_hash"], "left").select("doc_id", "text", "begins", "ends")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, cleaned binary"))
