"""A quality classifier over hashed word n-grams: logistic regression trained with follow-the-regularised-leader updates.

Each text gives single words, word pairs, and the same for word shapes (`Aa.`, `A!`), with
a word that repeats the one before it replaced by a repeat mark. All are hashed into one
weight vector. A score is the dot product of the weights with the text's n-gram shares.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.textbatch import LOWER, Texts, mix, prefix_hash, slices, span_hash, words

BITS = 18
# At most this many labelled documents are learnt from, chosen by a hash of their id.
TRAIN_DOCS = 12000
EPOCHS = 3
# Follow-the-regularised-leader settings: learning rate, its offset, and the two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.002, 0.002
# The byte classes of word shapes: small letter, capital, digit; other ASCII marks stand for themselves.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[97:123], SHAPE[65:91], SHAPE[48:58], SHAPE[128:] = 97, 65, 48, 97
REPEAT = np.uint64(0x5851F42D4C957F2D)


def features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the slots of its n-grams, each once, and their shares of the text's n-grams."""
    starts, ends, at = words(texts)
    word = span_hash(prefix_hash(LOWER[texts.data]), starts, ends)
    shape_bytes = SHAPE[texts.data]
    new = np.ones(len(shape_bytes), dtype=bool)
    np.not_equal(shape_bytes[1:], shape_bytes[:-1], out=new[1:])
    new[starts] = True
    place = np.concatenate([[0], np.cumsum(new)])
    shape = span_hash(prefix_hash(shape_bytes[new]), place[starts], place[ends]) ^ np.uint64(1)
    repeat = np.zeros(len(word), dtype=bool)
    np.equal(word[1:], word[:-1], out=repeat[1:])
    # A text's first word has none before it, whatever text stands before this one.
    opening = at[:-1][at[:-1] < len(word)]
    repeat[opening] = False
    shape[repeat] = REPEAT
    grams = np.empty((4, len(word)), dtype=np.uint64)
    grams[0], grams[1] = word, shape
    for k, single in ((2, word), (3, shape)):
        grams[k, 1:] = mix(single[:-1] * np.uint64(3) + single[1:] * np.uint64(k * 2 + 5))
        grams[k, opening] = mix(single[opening] * np.uint64(k * 2 + 5))
    slots = (grams >> np.uint64(64 - BITS)).astype(np.int64)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        own = slots[:, a:b].ravel()
        if len(own):
            own = np.sort(own)
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            counts = np.diff(np.append(first, len(own)))
            yield own[first], np.sqrt(counts / len(own))
        else:
            yield own, np.zeros(0)


class Examples:
    """The n-grams of many texts, held in a few long arrays: (slots, shares) of each text on every pass.

    A Python worker gives the memory of long arrays back once they are done with, but not that of many small ones.
    """

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray, list[int]]] = []

    def add(self, texts: Texts) -> None:
        found = list(features(texts))
        ends = np.cumsum([0, *(len(slots) for slots, _ in found)]).tolist()
        self.parts.append((np.concatenate([slots.astype(np.int32) for slots, _ in found]), np.concatenate([shares for _, shares in found]), ends))

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for slots, shares, ends in self.parts:
            for a, b in zip(ends[:-1], ends[1:]):
                yield slots[a:b], shares[a:b]


def _probability(z: float) -> float:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def fit(examples: Iterable[tuple[np.ndarray, np.ndarray]], labels: list[int], epochs: int = EPOCHS) -> np.ndarray:
    """Weights after `epochs` passes of per-coordinate updates; the last one is the intercept."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) <= L1, 0, (np.sign(z[at]) * L1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(epochs):
        for (slots, shares), label in zip(examples, labels):
            at, x = np.append(slots, 1 << BITS), np.append(shares, 0.2)
            w = weights(at)
            g = (_probability(w @ x) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    return weights(np.arange(len(z)))


def train(docs: DataFrame, marks: DataFrame, train_docs: int = TRAIN_DOCS) -> np.ndarray:
    """Weights fitted on the documents that `marks` (doc_id, quality) labels, on at most `train_docs` labels.

    The labels with the smallest hash of doc_id are taken, so every run takes the same.
    Only their texts move. Without labelled rows all weights are zero and every score is 0.5.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = Examples(), []
        for batch in batches:
            for texts in slices(batch.column(0)):
                examples.add(texts)
            labels.extend(batch.column(1).to_pylist())
        yield pa.RecordBatch.from_pydict({"weights": [fit(examples, labels).astype(np.float32).tobytes()]})

    chosen = (marks.where("quality is not null").withColumn("turn", F.xxhash64("doc_id"))
              .orderBy("turn", "doc_id").limit(train_docs).select("doc_id", F.col("quality").cast("int").alias("quality"), "turn"))
    fitted = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(1).sortWithinPartitions("turn", "text")
              .select("text", "quality").mapInArrow(learn, "weights binary").head())
    return np.frombuffer(fitted[0], dtype=np.float32).astype(np.float64) if fitted else np.zeros((1 << BITS) + 1)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """One row per document: doc_id, text_hash, score (0 to 1). A text without words gets the intercept's score."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(weights.astype(np.float32))
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("score", pa.float64())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            scores = [_probability(float(w[slots] @ shares + w[-1] * 0.2))
                      for texts in slices(batch.column(2)) for slots, shares in features(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.float64())], schema=schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")
    return rows.mapInArrow(apply, "doc_id long, text_hash long, score double")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is never learnt from; true for a null doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(True))


def classify(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, text_hash, held_out, score, predicted (1 from `threshold` on).

    Learns from labelled documents outside the held-out fifth. A document with several labels takes the lowest.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    scored = score(docs, train(docs, marks.where(~held_out(5, 0))))
    return scored.select("doc_id", "text_hash", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
