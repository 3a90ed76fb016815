"""Byte-level BPE encoding and decoding with each frequent word encoded once.

Texts are split into words by the tokenizer's pattern. The distinct words of the whole
table are counted in a shuffle. The most frequent ones, of bounded number and length, are
encoded once and go to every task as one table. A task encodes all other words where they
stand, so no text and no position is ever sent. Decoding looks ids up in the token-byte table.
"""

from __future__ import annotations

import base64
import hashlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.tables import keep

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words sent to every task: at most so many, none longer than so many bytes.
SHARED_WORDS, SHARED_BYTES = 250_000, 48
# A task hands on its word counts when it holds this many distinct words.
COUNTED_WORDS = 150_000


def read_ranks(path: str) -> list[bytes]:
    """The bytes of each token, in order of rank, from a rank file with lines `base64 rank`."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[k] for k in range(len(ranks))]


def id_type(tokens: list[bytes]) -> np.dtype:
    """Two bytes per id if the vocabulary allows it, else four."""
    return np.dtype("<u2" if len(tokens) < 1 << 16 else "<u4")


def count_words(docs: DataFrame, pattern: str) -> DataFrame:
    """Each distinct word (match of `pattern`) of all texts, with its number of occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split, found = regex.compile(pattern).findall, Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(split(text.as_py() or ""))
                if len(found) >= COUNTED_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_coder(tokens: list[bytes]) -> Callable[[str], bytes]:
    """From a word (one match of the pattern, taken whole) to its ids as numbers of type `id_type`."""
    import tiktoken

    kind = id_type(tokens)
    coder = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks={token: rank for rank, token in enumerate(tokens)},
                              special_tokens={})
    return lambda word: np.array(coder.encode_ordinary(word), dtype=kind).tobytes()


def encode_words(words: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Each `word` with its `ids`."""
    shared = words.sparkSession.sparkContext.broadcast(tokens)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = word_coder(shared.value)
        for batch in batches:
            ids = pa.array(map(code, batch.column(0).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["word", "ids"])

    return words.select("word").mapInArrow(encode, "word string, ids binary")


def _frequent(words: DataFrame) -> DataFrame:
    """The short words that occur most often, at most SHARED_WORDS of them."""
    total = words.count()
    if total <= SHARED_WORDS:
        return words
    # Aim a little lower: the percentile is approximate to one part in 10,000.
    share = 1 - 0.99 * SHARED_WORDS / total
    least = words.agg(F.percentile_approx("n", share, 10_000)).first()[0]
    return words.where(F.col("n") > least)


def encode(docs: DataFrame, tokens: list[bytes], pattern: str = PATTERN, digests: bool = False) -> DataFrame:
    """One row per document: doc_id, n_tokens and its token `ids`.

    With `digests`, the ids and the text decoded from them are returned as SHA-256 in hex
    (ids_sha256 over decimal ids joined by commas, decoded_sha256 over bytes) instead of
    `ids`. Null texts count as empty and have no tokens. Repeated rows each get their row.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # A word that occurs once gains nothing from being shared.
    repeated = keep(count_words(docs, pattern).where((F.col("n") > 1) & (F.octet_length("word") <= SHARED_BYTES)), "words")
    frequent = encode_words(_frequent(repeated), tokens).toArrow()
    # Tasks look words up in this table as it is: a worker holds it once, and no task builds its own.
    shared = context.broadcast(dict(zip(frequent["word"].to_pylist(), frequent["ids"].to_pylist())))
    token_bytes = context.broadcast(tokens)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split, table, names = regex.compile(pattern).findall, token_bytes.value, list(map(str, range(len(token_bytes.value))))
        kind = id_type(table)
        known, code = shared.value.get, word_coder(table)
        for batch in batches:
            sizes, first, second = [], [], []
            for text in batch.column(1):
                ids = np.frombuffer(b"".join([known(word) or code(word) for word in split(text.as_py() or "")]), dtype=kind)
                sizes.append(len(ids))
                if digests:
                    numbers = ids.tolist()
                    first.append(hashlib.sha256(",".join(map(names.__getitem__, numbers)).encode()).hexdigest())
                    second.append(hashlib.sha256(b"".join(map(table.__getitem__, numbers))).hexdigest())
                else:
                    first.append(ids)
            columns = {"doc_id": batch.column(0), "n_tokens": pa.array(sizes, pa.int64())}
            columns |= {"ids_sha256": pa.array(first, pa.string()), "decoded_sha256": pa.array(second, pa.string())} if digests \
                else {"ids": pa.array(first, pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_pydict(columns)

    kinds = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>"
    return docs.mapInArrow(assemble, f"doc_id long, n_tokens long, {kinds}")


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """`encoded` (doc_id, ids) with `text`, looked up token by token; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def join_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            texts = [b"".join(map(table.__getitem__, ids or ())).decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(join_tokens, "doc_id long, text string")
