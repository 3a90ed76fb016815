"""The toxicity scorer: accuracy on labels it never saw, and rows that are odd."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from fraudscope.llm import toxicity
from fraudscope.llm.textbatch import slices

DOCS = "doc_id long, text string, score double, half int"
# Mild insults that stand for toxic language in these made-up texts.
INSULTS = ["idiot", "loser", "clown"]


def table(n: int, seed: int = 3) -> tuple[list, list]:
    rng = random.Random(seed)
    plain = ["river", "table", "green", "walks", "under", "seven", "paper", "you", "light", "stone"]
    docs, labels = [], []
    for doc in range(n):
        toxic = doc % 5 == 0
        words = rng.choices(plain, k=rng.randrange(10, 60)) + (rng.choices(INSULTS, k=3) if toxic else [])
        rng.shuffle(words)
        docs.append((doc, " ".join(words), 0.0, 1))
        labels.append((doc, int(toxic)))
    return docs, labels


def test_held_out_texts_are_judged_rightly(spark):
    docs, labels = table(800)
    odd = [(9001, None, None, None), (9002, "", None, None), (9003, "you IDI0T!", None, None), (None, "river", None, None),
           (9004, "loser " * 50000, None, None), docs[0]]
    got = toxicity.score_toxicity(spark.createDataFrame(docs + odd, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int"))
    rows = got.collect()
    assert len(rows) == len(docs) + len(odd)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    truth = dict(labels)
    held = [r for r in rows if r["held_out"] and r["doc_id"] in truth]
    assert len(held) > 100 and np.mean([r["predicted"] == truth[r["doc_id"]] for r in held]) > 0.97
    by_id = {r["doc_id"]: r["predicted"] for r in rows}
    assert (by_id[9001], by_id[9002], by_id[9004]) == (0, 0, 1)


def test_without_two_classes_every_score_is_the_mean(spark):
    docs, _ = table(20)
    frame = spark.createDataFrame(docs, DOCS)
    none = toxicity.score_toxicity(frame, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r["score"] for r in none.collect()} == {0.0}
    ones = toxicity.score_toxicity(frame, spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, toxic int"))
    assert {r["score"] for r in ones.collect()} == {1.0}


def test_disguised_and_aimed_words_are_seen():
    def hashes(text: str) -> np.ndarray:
        part = next(slices(pa.array([text])))
        return toxicity.stems(part.data, np.array([0]), np.array([len(part.data)]))[-1]

    lexicon = toxicity.Lexicon(hashes("idiot"), np.ones(1))
    part = next(slices(pa.array(["You are an 1d.i0t", "an idiot", "a stone", "Idiot " + "word " * 9 + "you"])))
    seen = dict(zip(toxicity.FEATURES, toxicity.features(part, lexicon).T))
    assert (seen["lexicon_hits"] > 0).tolist() == [True, True, False, True]
    assert (seen["disguised_hits"] > 0).tolist() == [True, False, False, False]
    assert (seen["aimed_share"] > 0).tolist() == [True, False, False, False]
