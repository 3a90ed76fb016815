"""Corpus jobs: each takes (spark, folder of the tables) and returns a DataFrame with one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm import (bpe, exact_dedup, line_dedup, manifest, mixing, ngram_join, passage_dedup, ppm,
                            prefix_trie, quality_classifier, quality_rules, tables, toxicity)

# The default tokenizer, in the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, up to white space, and which of each group stays."""
    found = exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 1, 2, 3, 1, 2, 3, ..."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones outside the held-out fifth."""
    scored = quality_classifier.classify(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def line_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether it survives line-first cleaning."""
    return quality_rules.clean_lines(read_table(spark, folder, "documents"), with_text=False).drop("cleaned")


def document_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Every text as byte-level BPE tokens, and decoded again, as digests. `ranks` is the path of the rank file."""
    tokens = bpe.read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return bpe.encode(read_table(spark, folder, "documents"), tokens, digests=True)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every text under a byte context model and a word model, learnt from six sevenths of the documents."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return ppm.score_texts(read_table(spark, folder, "documents"), fold)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by three-word shingles with a Jaccard similarity of 0.9 or more."""
    found = ngram_join.similar_groups(read_table(spark, folder, "documents"), width=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when passages of 50 bytes or more that an earlier one has are removed."""
    return passage_dedup.remove_repeated(read_table(spark, folder, "documents")).drop("cleaned")


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand in at least eight sources."""
    return line_dedup.remove_boilerplate(read_table(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof for every document, checked against texts of which a fifth were altered to small letters."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs = read_table(spark, folder, "documents")
    return manifest.dataset_manifest(docs, F.when(altered, small).otherwise(F.col("text")))


def shared_openings(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of conversations that continue others.

    Up to five turns of every hundredth conversation open those that follow it, as in branches of one chat:
    conversation c starts with the first crc32(c) mod 6 turns of conversation c - c mod 100, then goes on with
    its own turns from that point.
    """
    own = tables.keep(prefix_trie.sequences(read_table(spark, folder, "conversations")), "conversations")
    base = F.col("conv_id") - F.col("conv_id") % 100
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6).cast("int")
    heads = own.where("conv_id % 100 = 0").select(F.col("conv_id").alias("base"), F.slice("marks", 1, 5).alias("head"))
    joined = own.withColumn("base", base).withColumn("taken", taken).join(heads, "base", "left")
    opening = F.coalesce(F.slice("head", F.lit(1), F.col("taken")), F.array().cast("array<string>"))
    rest = F.slice("marks", F.col("taken") + 1, F.greatest(F.size("marks") - F.col("taken"), F.lit(0)))
    return prefix_trie.prefix_trie(joined.select("conv_id", F.concat(opening, rest).alias("marks")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones outside the held-out quarter."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
