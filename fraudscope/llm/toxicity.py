"""Toxicity scores: gradient-boosted trees over a few dense features of a text, calibrated by isotonic regression.

The features are densities of a lexicon of insulting words, how near those stand to words for "you",
and rates of capitals, punctuation and obfuscated words. The lexicon is learnt from the labels: it holds word
beginnings (languages with endings need those) and whole words that toxic texts have far more often than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.quality_classifier import held_out
from fraudscope.llm.tables import keep
from fraudscope.llm.textbatch import LOWER, Texts, mix, per_text, prefix_hash, slices, span_hash, words

# At most this many labelled documents are learnt from, chosen by a hash of their id.
TRAIN_DOCS = 12000
# Word beginnings of these many characters are lexicon entries, besides whole words.
STEMS = (3, 4, 5, 6, 7)
# Lexicon entries: at most this many, each in so many toxic texts and with at least this share of the best one's weight.
ENTRIES, LEAST_DOCS, LEAST_SHARE = 20000, 3, 0.4
# An insult counts as aimed at the reader within this many words of a word for "you".
NEAR = 6
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine deiner euch euer ihr tu te toi ton ta tes vous votre vos "
                 "tú ti tus usted ustedes vosotros os")
# Signs and digits that stand for letters in disguised words, and signs that only break words up.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
BREAKERS = "*.-_,;:?'\"()"
FEATURES = ("lexicon_share", "lexicon_hits", "lexicon_kinds", "strongest", "aimed_share", "capital_share", "shouted_share",
            "exclamation_rate", "punctuation_rate", "disguised_share", "disguised_hits", "log_words")

PLAIN = LOWER.copy()
for sign, letter in STAND_INS.items():
    PLAIN[ord(sign)] = ord(letter)
BREAKS = np.zeros(256, dtype=bool)
BREAKS[list(BREAKERS.encode())] = True
SIGNS = np.zeros(256, dtype=bool)
SIGNS[list(b"0123456789@$*#%&_!")] = True
LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
MARK = np.zeros(256, dtype=bool)
MARK[33:48] = MARK[58:65] = MARK[91:97] = MARK[123:127] = True
WHOLE = np.uint64(0x5851F42D4C957F2D)


def small_letters(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z and the accented Latin capitals (two bytes, the first C3) as small letters."""
    out = LOWER[data]
    accented = np.zeros(len(data), dtype=bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    out[accented] += 0x20
    return out


def stems(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of each word's beginnings and of the whole word, one row for each length; 0 where a word is shorter."""
    sums = prefix_hash(data)
    first_bytes = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    at = np.searchsorted(first_bytes, starts)
    out = np.zeros((len(STEMS) + 1, len(starts)), dtype=np.uint64)
    for row, length in enumerate(STEMS):
        end = first_bytes[np.minimum(at + length, len(first_bytes) - 1)]
        fits = end <= ends
        out[row, fits] = span_hash(sums, starts[fits], end[fits])
    out[-1] = span_hash(sums, starts, ends) ^ WHOLE
    return out


def plain_words(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words without disguise: stand-ins as letters, breaking signs left out; with their new starts and ends."""
    stay = ~BREAKS[texts.data]
    place = np.concatenate([[0], np.cumsum(stay)])
    data = small_letters(texts.data)
    inside = SIGNS[texts.data]
    data[inside] = PLAIN[texts.data[inside]]
    return data[stay], place[starts], place[ends]


YOU = np.sort(stems(np.frombuffer(SECOND_PERSON.encode(), dtype=np.uint8), *(
    lambda full: (np.flatnonzero(np.diff(full, prepend=0) == 1), np.flatnonzero(np.diff(full, append=0) == -1) + 1))(
        (np.frombuffer(SECOND_PERSON.encode(), dtype=np.uint8) != 32).astype(np.int8)))[-1])


class Lexicon:
    """Entries (hashes of word beginnings and words) with their weights."""

    def __init__(self, entries: np.ndarray, weights: np.ndarray) -> None:
        order = np.argsort(entries)
        self.entries = np.append(entries[order], np.uint64(0xFFFFFFFFFFFFFFFF))
        self.weights = np.append(weights[order], 0.0)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[entries >> np.uint64(44)] = True

    def of_words(self, hashes: np.ndarray) -> np.ndarray:
        """The highest weight among the beginnings of each word, 0 without an entry."""
        found = np.zeros(hashes.shape)
        likely = self.maybe[hashes >> np.uint64(44)]
        asked = hashes[likely]
        at = np.searchsorted(self.entries, asked)
        found[likely] = np.where(self.entries[at] == asked, self.weights[at], 0.0)
        return found.max(axis=0) if len(found) else np.zeros(0)


def features(texts: Texts, lexicon: Lexicon) -> np.ndarray:
    """One row of `FEATURES` for each text; all zero for a text without words."""
    starts, ends, at = words(texts)
    n = np.diff(at)
    some = np.maximum(n, 1)
    sums = stems(small_letters(texts.data), starts, ends)
    weight = lexicon.of_words(sums)
    data, plain_starts, plain_ends = plain_words(texts, starts, ends)
    plain_weight = lexicon.of_words(stems(data, plain_starts, plain_ends))
    best = np.maximum(weight, plain_weight)
    hit = best > 0

    you = np.flatnonzero(np.isin(sums[-1], YOU))
    hits = np.flatnonzero(hit)
    text_of = np.repeat(np.arange(len(n)), n)
    aimed = np.zeros(len(hit), dtype=bool)
    if len(you) and len(hits):
        for side in (np.searchsorted(you, hits) - 1, np.searchsorted(you, hits)):
            near = you[np.clip(side, 0, len(you) - 1)]
            aimed[hits[(np.abs(near - hits) <= NEAR) & (text_of[near] == text_of[hits])]] = True

    def in_words(flags: np.ndarray) -> np.ndarray:
        counts = np.concatenate([[0], np.cumsum(flags)])
        return counts[ends] - counts[starts]

    capital = (texts.data >= 65) & (texts.data <= 90)
    letters, capitals, signs = in_words(LETTER[texts.data]), in_words(capital), in_words(SIGNS[texts.data])
    strongest, kinds = np.zeros(len(n)), np.zeros(len(n))
    np.maximum.at(strongest, text_of, best)
    if len(hits):
        kind = np.unique(np.stack([text_of[hits].astype(np.uint64), sums[-1][hits]]), axis=1)
        kinds += np.bincount(kind[0].astype(np.int64), minlength=len(n))
    total_letters = np.maximum(per_text(letters, at), 1)
    return np.stack([
        per_text(hit, at) / some, np.log1p(per_text(hit, at)), kinds, strongest, per_text(aimed, at) / some,
        per_text(capitals, at) / total_letters, per_text((capitals == letters) & (letters > 2), at) / some,
        per_text(texts.data == 33, texts.offsets) / some, per_text(MARK[texts.data], texts.offsets) / some,
        per_text((signs > 0) & (letters > 0), at) / some, np.log1p(per_text((plain_weight > 0) & (weight == 0), at)),
        np.log1p(n)], axis=1)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(stem, half, toxic, clean): in how many texts of a batch each stem stands, by half and label."""
    for batch in batches:
        half, toxic = batch.column(1).to_numpy(zero_copy_only=False), batch.column(2).to_numpy(zero_copy_only=False)
        for texts in slices(batch.column(0)):
            starts, ends, at = words(texts)
            found = stems(small_letters(texts.data), starts, ends)
            of_text = [np.unique(found[:, a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            row = np.repeat(np.arange(len(texts)), [len(f) for f in of_text]) + texts.first
            every = np.concatenate(of_text)
            for part in (0, 1):
                inside = half[row] == part
                names, which = np.unique(every[inside], return_inverse=True)
                marks = toxic[row[inside]] == 1
                yield pa.RecordBatch.from_pydict({
                    "stem": names.view(np.int64), "half": np.full(len(names), part, dtype=np.int32),
                    "toxic": np.bincount(which[marks], minlength=len(names)).astype(np.int64),
                    "clean": np.bincount(which[~marks], minlength=len(names)).astype(np.int64)})


def learn_lexicons(train: DataFrame) -> list[Lexicon]:
    """Three lexicons from `train` (text, half, toxic): without the first half, without the second, and from all.

    An entry's weight is the lower bound of the logarithm of how much more often toxic texts have it, as a share
    of the highest such bound, so that lexicons from fewer texts have the same scale.
    The trees are fitted on features from the lexicon that didn't see the text, so they learn how far to trust it.
    """
    sizes = {(r["half"], r["toxic"]): r["count"] for r in train.groupBy("half", "toxic").count().collect()}
    counts = keep(train.select("text", "half", "toxic").mapInArrow(_count_stems, "stem long, half int, toxic long, clean long")
                  .groupBy("stem").agg(*[F.coalesce(F.sum(F.when(F.col("half") == h, F.col(label))), F.lit(0)).alias(f"{label}{h}")
                                         for h in (0, 1) for label in ("toxic", "clean")])
                  .where(F.col("toxic0") + F.col("toxic1") >= LEAST_DOCS), "stems")
    out = []
    for halves in ((1,), (0,), (0, 1)):
        toxic, clean = (sum(F.col(f"{label}{h}") for h in halves) + 0.5 for label in ("toxic", "clean"))
        n_toxic, n_clean = (sum(sizes.get((h, label), 0) for h in halves) + 1 for label in (1, 0))
        weight = F.log(toxic / n_toxic) - F.log(clean / n_clean) - 1.64 * F.sqrt(1 / toxic + 1 / clean)
        best = (counts.select("stem", weight.alias("weight"), toxic.alias("toxic"))
                .where((F.col("weight") > 0) & (F.col("toxic") > LEAST_DOCS) & (F.col("stem") != 0))
                .orderBy(F.desc("weight"), "stem").limit(ENTRIES).toPandas())
        share = best["weight"].to_numpy(dtype=float) / best["weight"].max() if len(best) else np.zeros(0)
        entries = best["stem"].to_numpy(dtype=np.int64).view(np.uint64)
        out.append(Lexicon(entries[share >= LEAST_SHARE], share[share >= LEAST_SHARE]))
    return out


def with_features(rows: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """`features` for each of `rows` (text, which, and others): a vector made with the lexicon that `which` numbers."""
    shared = rows.sparkSession.sparkContext.broadcast(lexicons)
    others = [f for f in rows.schema.fields if f.name not in ("text", "which")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which = batch.column("which").to_numpy(zero_copy_only=False)
            for texts in slices(batch.column("text")):
                span = slice(texts.first, texts.first + len(texts))
                own = np.zeros((len(texts), len(FEATURES)))
                for number in np.unique(which[span]):
                    chosen = which[span] == number
                    own[chosen] = features(texts, shared.value[number])[chosen]
                values = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES), own.ravel())
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name).slice(texts.first, len(texts)) for f in others), values],
                                                 names=[*(f.name for f in others), "features"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in others)
    found = rows.mapInArrow(measure, f"{columns}, features array<double>")
    return found.withColumn("features", array_to_vector("features"))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, train_docs: int = TRAIN_DOCS) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted (1 from `threshold` on).

    Learns from at most `train_docs` labelled documents outside the held-out quarter, those with the smallest hash
    of doc_id. Three quarters of them fit the trees, the rest the calibration. A document with several labels
    takes the highest. Null texts count as empty, and repeated rows are scored each. If the labels have fewer
    than two classes, every score is their mean, or 0 without labels.
    """
    marks = (labels.where("doc_id is not null and toxic is not null").where(~held_out(4, 2))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    turn = F.xxhash64("doc_id")
    chosen = marks.orderBy(turn, "doc_id").limit(train_docs)
    train = keep(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", "toxic", F.pmod(turn, F.lit(2)).cast("int").alias("half"),
        (F.pmod(F.shiftright(turn, 8), F.lit(4)) == 0).alias("calibrates")), "labelled")
    every = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(4, 2).alias("held_out"), "text")
    classes = train.agg(F.count_distinct("toxic").alias("n"), F.coalesce(F.avg("toxic"), F.lit(0.0)).alias("mean")).head()
    if classes["n"] < 2:
        score = F.lit(float(classes["mean"]))
        return every.select("doc_id", "held_out", score.alias("score"), (score >= threshold).cast("int").alias("predicted"))

    lexicons = learn_lexicons(train)
    seen = keep(with_features(train.withColumn("which", F.col("half")), lexicons), "features")
    trees = GBTClassifier(labelCol="toxic", maxIter=30, maxDepth=3, stepSize=0.2, subsamplingRate=0.8, seed=7,
                          minInstancesPerNode=3).fit(seen.where("not calibrates"))
    raw = vector_to_array(F.col("probability"))[1].alias("raw")
    level = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="score").fit(
        trees.transform(seen.where("calibrates")).select("toxic", raw))
    rated = trees.transform(with_features(every.withColumn("which", F.lit(2)), lexicons))
    scored = level.transform(rated.select("doc_id", "held_out", raw))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
