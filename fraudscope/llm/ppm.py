"""Scoring texts with prediction by partial matching, learnt from a corpus.

The model is a trie of byte contexts: for each context of up to ORDER bytes it holds how
often each next byte followed. A byte that its longest known context has never been
followed by costs an escape, then the context one byte shorter predicts it, leaving out
the bytes that the longer one has already ruled out. A text's score is the sum of the
logarithms over its bytes and one end mark. Counts come from all training texts. Every task
holds the part of the trie with the most frequent contexts. Bytes after any other context are
sent to the rest of the trie, in shards, once for each block of texts, and their logarithms come back.

Next to it stands a plain word model, so that a score can be judged against a simple base.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudscope.llm.lookup import KeyTable
from fraudscope.llm.tables import keep
from fraudscope.llm.textbatch import LOWER, Texts, per_text, slices, word_hashes

ORDER = 5
# Entries (context and next byte) of the model, and words of the base that every task holds. Both are bounds on what is broadcast;
# the others are looked up where they are stored, so the scores do not depend on these numbers.
SHARED_ENTRIES = 1_000_000
SHARED_WORDS = 250_000
# About so many windows are looked up in one task and make up a block of texts, and so many that no training text had are scored in one.
SHARD_WINDOWS, SHARD_UNSEEN = 1_000_000, 500_000
# Windows are dealt to shards by their remainder after this prime.
PRIME = 1_000_003
# A task hands on its counts when it holds about this many entries.
HELD_COUNTS = 1_000_000
# Bytes that UTF-8 never uses: before a text's start, and its end.
BEFORE, END = 0xFE, 0xFF
SYMBOLS = 257
WORDS, BYTES = 0, 1


def byte_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and end mark of the texts with the ORDER bytes before it, packed into one number; and where each text begins."""
    lengths = np.diff(texts.offsets)
    row = np.arange(len(texts))
    data = np.full(len(texts.data) + len(texts) * (ORDER + 1), BEFORE, dtype=np.uint8)
    data[np.arange(len(texts.data)) + np.repeat(row * (ORDER + 1) + ORDER, lengths)] = LOWER[texts.data]
    data[texts.offsets[1:] + (row + 1) * (ORDER + 1) - 1] = END
    windows = np.zeros(len(data) - ORDER, dtype=np.uint64)
    for k in range(ORDER + 1):
        windows = (windows << np.uint64(8)) | data[k:k + len(windows)]
    return windows[data[ORDER:] != BEFORE], np.append(texts.offsets[:-1] + row, len(texts.data) + len(texts))


class _Counts:
    """Counts of keys, merged whenever many have gathered."""

    def __init__(self, kind: int) -> None:
        self.kind, self.keys, self.counts, self.held = kind, [], [], 0

    def add(self, keys: np.ndarray) -> None:
        found, counts = np.unique(keys, return_counts=True)
        self.keys.append(found)
        self.counts.append(counts)
        self.held += len(found)

    def merged(self) -> pa.RecordBatch:
        keys, where = np.unique(np.concatenate([*self.keys, np.zeros(0, np.uint64)]), return_inverse=True)
        counts = np.bincount(where, weights=np.concatenate([*self.counts, np.zeros(0)]), minlength=len(keys)).astype(np.int64)
        self.keys, self.counts, self.held = [], [], 0
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), self.kind, np.int32)), pa.array(keys.view(np.int64)),
                                           pa.array(counts)], ["kind", "key", "n"])


def count_corpus(texts: DataFrame) -> DataFrame:
    """Counts over all texts (one column): word hashes (kind WORDS) and byte windows (kind BYTES)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_counts, byte_counts = _Counts(WORDS), _Counts(BYTES)
        for batch in batches:
            for part in slices(batch.column(0)):
                word_counts.add(word_hashes(part)[0])
                byte_counts.add(byte_windows(part)[0])
                for counts in (word_counts, byte_counts):
                    if counts.held > HELD_COUNTS:
                        yield counts.merged()
        yield word_counts.merged()
        yield byte_counts.merged()

    return texts.mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def trie_entries(windows: DataFrame) -> DataFrame:
    """The whole trie. For each context length: level, key (context and next byte), n, and `total`, how often the context occurred."""
    levels = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.col("key").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1)).alias("part"))
                                 for k in range(ORDER + 1)]))
    entries = (windows.select("n", levels.alias("at")).groupBy("at.level", F.col("at.part").alias("key")).agg(F.sum("n").alias("n")))
    context = Window.partitionBy("level", F.shiftright("key", 8))
    return keep(entries.withColumn("total", F.sum("n").over(context)), "trie")


def least_shared(entries: DataFrame) -> float:
    """How often a context must have occurred to be held by every task, so that at most SHARED_ENTRIES entries are; 0 if all are.

    The number is the same at all levels, so with a context all shorter ones are held.
    """
    sizes = entries.groupBy(F.floor(F.log2("total") * 4).alias("power")).count().orderBy(F.desc("power")).collect()
    held, least = 0, 252
    for power, entries_here in sizes:
        held += entries_here
        if held > SHARED_ENTRIES:
            return 2.0 ** (least / 4)
        least = power
    return 0.0


@dataclass
class Trie:
    """The model as arrays: entries (context and next byte) and nodes (contexts), each with its logarithms."""

    entries: np.ndarray
    first: np.ndarray  # probability of the next byte when nothing is ruled out
    count: np.ndarray
    nodes: np.ndarray
    escape: np.ndarray  # escape from the context when nothing is ruled out
    rest: np.ndarray  # what the next shorter context shares out once this one's bytes are ruled out
    escape_on: np.ndarray  # escape from that shorter context
    unseen: float  # a byte that no text had

    def __post_init__(self) -> None:
        self.entry_at, self.node_at = None, None

    def ready(self) -> Trie:
        if self.entry_at is None:
            self.entry_at, self.node_at = KeyTable(self.entries), KeyTable(self.nodes)
        return self

    def score(self, windows: np.ndarray, in_part: bool = False) -> np.ndarray:
        """Logarithm (base 10) of the probability of each window's last byte after the bytes before it.

        With `in_part` the trie is only a part of the model, and windows whose whole context it does not have get NaN.
        """
        out = np.zeros(len(windows))
        left, ruled_out = np.arange(len(windows)), np.full(len(windows), -1)
        for level in range(ORDER, -1, -1):
            tag = np.uint64(level << 56)
            part = windows[left] & np.uint64((1 << 8 * (level + 1)) - 1)
            entry = self.entry_at.find(part | tag)
            found, fresh = entry >= 0, ruled_out < 0
            first, later = found & fresh, found & ~fresh
            out[left[first]] += self.first[entry[first]]
            out[left[later]] += self.count[entry[later]] - self.rest[ruled_out[later]]
            lost = ~found
            left, part, ruled_out = left[lost], part[lost], ruled_out[lost]
            node = self.node_at.find((part >> np.uint64(8)) | tag)
            if in_part and level == ORDER:
                held = node >= 0
                out[left[~held]] = np.nan
                left, ruled_out, node = left[held], ruled_out[held], node[held]
            fresh = ruled_out < 0
            out[left] += np.where(fresh, np.where(node >= 0, self.escape[node], 0.0), self.escape_on[ruled_out])
            ruled_out = node
        out[left] += self.unseen
        return out


def build_trie(table: pa.Table) -> Trie:
    """The model from its entries (level, key, n, total)."""
    level, key, n, total = (table[name].to_numpy() for name in ("level", "key", "n", "total"))
    level, key = level.astype(np.uint64), key.view(np.uint64)
    eight = np.uint64(8)
    entries = key | level << np.uint64(56)
    nodes, of = np.unique((key >> eight) | level << np.uint64(56), return_inverse=True)
    kinds = np.bincount(of, minlength=len(nodes)).astype(float)
    totals = np.zeros(len(nodes))
    totals[of] = total
    # The same byte, and the same context, one level down.
    deeper = np.flatnonzero(level > 0)
    down = (key[deeper] & ((np.uint64(1) << level[deeper] * eight) - np.uint64(1))) | (level[deeper] - np.uint64(1)) << np.uint64(56)
    lower = KeyTable(entries).find(down)
    ruled_out = np.bincount(of[deeper], weights=n[lower], minlength=len(nodes))
    parent = np.zeros(len(nodes), dtype=np.int64)
    parent[of[deeper]] = of[lower]
    kinds_on = np.where(nodes >> np.uint64(56) > 0, kinds[parent] - kinds, 0)
    # A byte seen n times gets 2n - 1 parts of twice the total; each kind of byte leaves one part to the escape.
    rest = np.log10(np.maximum(2 * (totals[parent] - ruled_out), 1))
    root = kinds[0] if len(nodes) else 0
    return Trie(entries, np.log10((2 * n - 1) / (2 * total)), np.log10(2 * n - 1), nodes, np.log10(kinds / (2 * totals)), rest,
                np.where(kinds_on > 0, np.log10(np.maximum(kinds_on, 1)) - rest, 0.0), -float(np.log10(max(1.0, SYMBOLS - root))))


class SharedTrie:
    """Entries of the trie to send to all tasks; each worker builds its model from them once."""

    def __init__(self, table: pa.Table) -> None:
        self.table, self.built = table, None

    def trie(self) -> Trie:
        if self.built is None:
            self.built = build_trie(self.table).ready()
        return self.built


def _score_unseen(texts: DataFrame, entries: DataFrame, least: float, shared: Broadcast) -> DataFrame:
    """Key and score of the windows of `texts` that no training text had, where their context is not in the shared part.

    A shard of windows gets the entries of all their contexts, short and long, and scores them with the trie these make.
    """
    def outside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value.trie()
        for batch in batches:
            yield batch.filter(pa.array(np.isnan(model.score(np.asarray(batch.column(0)).view(np.uint64), in_part=True))))

    def score(windows: pa.Table, known: pa.Table) -> pa.Table:
        held = shared.value.table
        model = build_trie(pa.concat_tables([held, known.select(held.column_names).cast(held.schema)])).ready()
        keys = windows["key"].to_numpy()
        return pa.table({"key": keys, "score": model.score(keys.view(np.uint64))})

    found = count_corpus(texts).where(F.col("kind") == BYTES).select("key").mapInArrow(outside, "key long")
    unseen = keep(found.join(entries.where(F.col("level") == ORDER).select("key"), "key", "left_anti"), "unseen-windows")
    unseen = unseen.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(unseen.count() // SHARD_UNSEEN + 1)))
    contexts = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * k) - 1)).alias("context"))
                                   for k in range(ORDER + 1)]))
    wanted = unseen.select(F.col("shard").alias("its_shard"), contexts.alias("at")).select("its_shard", "at.*").distinct()
    known = (entries.where(F.col("total") < least).withColumn("context", F.shiftright("key", 8)).join(wanted, ["level", "context"])
             .select("its_shard", "level", "key", "n", "total"))
    return unseen.groupBy("shard").cogroup(known.groupBy("its_shard")).applyInArrow(score, "key long, score double")


def _answers(asked: DataFrame, scores: DataFrame, shards: int) -> DataFrame:
    """The `scores` (key, score) of the windows that blocks of texts ask for (block, far): block, keys, scores, as arrays.

    A block asks for a window once, however many of its texts hold it, and gets one row from each shard.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            ends = np.append(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1, len(blocks)) if len(blocks) else []
            for start, end in zip([0, *ends[:-1]], ends):
                keys = np.unique(batch.column(1).slice(start, end - start).flatten().to_numpy())
                shard = keys % PRIME % shards
                order = np.argsort(shard, kind="stable")
                at = np.searchsorted(shard[order], np.arange(shards + 1))
                full = np.flatnonzero(np.diff(at))
                lists = pa.ListArray.from_arrays(pa.array(np.append(at[full], at[-1]).astype(np.int32)), pa.array(keys[order]))
                yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(np.full(len(full), blocks[start])), lists], ["shard", "block", "keys"])

    def answer(sent: pa.Table, known: pa.Table) -> pa.Table:
        table, values = KeyTable(known["key"].to_numpy().view(np.uint64)), known["score"].to_numpy()
        keys = [np.asarray(own.values) for own in sent["keys"]]
        return pa.table({"block": sent["block"], "keys": pa.array(keys, pa.list_(pa.int64())),
                         "scores": pa.array([values[table.find(own.view(np.uint64))] for own in keys], pa.list_(pa.float64()))})

    sent = asked.select("block", "far").mapInArrow(ask, "shard long, block long, keys array<long>")
    dealt = scores.select((F.col("key") % PRIME % shards).alias("shard"), "key", "score")
    return sent.groupBy("shard").cogroup(dealt.groupBy("shard")).applyInArrow(answer, "block long, keys array<long>, scores array<double>")


def _look_up(scored: DataFrame, scores: DataFrame) -> DataFrame:
    """For each row of `scored` (row, block, far: an array of windows) the sum of their `scores` (key, score): row, more."""
    asked = scored.select("row", "block", "far").where(F.size("far") > 0)
    shards = (asked.agg(F.sum(F.size("far"))).first()[0] or 0) // SHARD_WINDOWS + 1

    def add(texts: pa.Table, known: pa.Table) -> pa.Table:
        keys, values, far = (np.concatenate([np.zeros(0, kind), *(chunk.flatten().to_numpy() for chunk in column.chunks)])
                             for column, kind in ((known["keys"], np.int64), (known["scores"], float), (texts["far"], np.int64)))
        keys, first = np.unique(keys, return_index=True)
        at = KeyTable(keys.view(np.uint64)).find(far.view(np.uint64))
        of = np.repeat(np.arange(len(texts)), pc.list_value_length(texts["far"]).to_numpy())
        return pa.table({"row": texts["row"], "more": np.bincount(of, weights=values[first][at], minlength=len(texts))})

    return (asked.groupBy("block").cogroup(_answers(asked, scores, shards).groupBy("block"))
            .applyInArrow(add, "row long, more double"))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Both models learn from the documents outside `held_out`. A-Z count as a-z. Tokens of the
    base are the words and one end per text; a null text is empty and has just the end.
    Words and contexts outside the shared tables are looked up where they are stored, so every count is exact.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
    training = docs.where(~F.col("held_out"))
    counts = keep(count_corpus(training.select("text")), "corpus-counts")
    word_counts = counts.where(F.col("kind") == WORDS).select("key", "n")
    n_texts = training.count()
    sums = word_counts.agg(F.count("*"), F.sum("n")).first()
    vocabulary, tokens = sums[0] + (n_texts > 0), (sums[1] or 0) + n_texts
    entries = trie_entries(counts.where(F.col("kind") == BYTES))
    least_total = least_shared(entries)
    trie = context.broadcast(SharedTrie(entries.where(F.col("total") >= least_total).toArrow()))
    least = 0
    if vocabulary > SHARED_WORDS:
        least = word_counts.agg(F.percentile_approx("n", 1 - 0.99 * SHARED_WORDS / vocabulary, 10_000)).first()[0]
    frequent = word_counts.where(F.col("n") > least).toArrow()
    shared = context.broadcast((frequent["key"].to_numpy().view(np.uint64), np.log10(frequent["n"].to_numpy() + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, (keys, logs) = trie.value.trie(), shared.value
        table, logs, asked = KeyTable(keys), np.append(logs, 0.0), 0
        for batch in batches:
            for part in slices(batch.column(2)):
                windows, begins = byte_windows(part)
                scores = model.score(windows, in_part=least_total > 0)
                far = np.isnan(scores)
                far_at = np.append(0, np.cumsum(far))[begins].astype(np.int32)
                block = (asked + far_at[:-1].astype(np.int64)) // SHARD_WINDOWS
                asked += int(far_at[-1])
                hashes, at = word_hashes(part)
                found = table.find(hashes)
                rare = found < 0
                rare_at = np.append(0, np.cumsum(rare))[at].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, len(part)), batch.column(1).slice(part.first, len(part)),
                    pa.array(np.diff(at).astype(np.int64) + 1), pa.array(per_text(~rare, at)), pa.array(per_text(logs[found], at)),
                    pa.array(per_text(np.where(far, 0.0, scores), begins)),
                    pa.ListArray.from_arrays(pa.array(rare_at), pa.array(hashes[rare].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(far_at), pa.array(windows[far].view(np.int64))),
                    pa.array(block)],
                    ["doc_id", "held_out", "n_tokens", "known", "logs", "score", "rare", "far", "block"])

    scored = keep(docs.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, known long, logs double, score double, "
                                         "rare array<long>, far array<long>, block long")
                  .withColumn("row", F.monotonically_increasing_id())
                  .withColumn("block", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("block")), "scores")
    rare = (scored.select("row", F.explode("rare").alias("key")).join(word_counts.where(F.col("n") <= least), "key")
            .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    if least_total > 0:
        seen = (entries.where((F.col("level") == ORDER) & (F.col("total") < least_total))
                .select("key", F.log10((2 * F.col("n") - 1) / (2 * F.col("total"))).alias("score")))
        others = docs.where(F.coalesce("held_out", F.lit(True))).select("text")
        more = _look_up(scored, seen.union(_score_unseen(others, entries, least_total, trie)))
        scored = scored.join(more, "row", "left").withColumn("score", F.col("score") + F.coalesce("more", F.lit(0.0)))
    end = float(np.log10(n_texts + 1))
    share = float(np.log10(tokens + vocabulary + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + end - F.col("n_tokens") * share).alias("base_score"), "score")
