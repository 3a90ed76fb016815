"""From raw documents to training tokens: classify, drop exact and near copies, mix sources, encode."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm import bpe, exact_dedup, mixing, ngram_join, quality_classifier
from fraudscope.llm.jobs import RANK_FILE, read_table
from fraudscope.llm.tables import drop_listed, keep


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier, fitted on the labels, does not reject."""
    verdicts = quality_classifier.classify(docs, read_table(spark, sf_dir, "labels"))
    rejected = verdicts.where("predicted = 0").select("doc_id", "text_hash", F.lit(False).alias("spare")).distinct()
    return drop_listed(docs, keep(rejected, "rejected"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles with a similarity of 0.8 or more."""
    return ngram_join.drop_near_duplicates(docs, width=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mix", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), "stage")
    return docs
