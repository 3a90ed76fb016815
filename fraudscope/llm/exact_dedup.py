"""Exact duplicates found through a minimal perfect hash over the digests already seen.

The digests of the history are dealt into shards of about a thousand. Each shard gets a
minimal perfect hash: its digests fall into buckets, and each bucket stores the first
pilot number that sends all its digests to free slots. A slot holds the full digest, the
document that stays for it, and how many copies were seen. A new document finds its slot
with two joins on integers, and counts as a repeat only if the slot's digest is equal.
Documents whose digest is not in the index are grouped among themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudscope.llm.tables import SPACE, drop_listed, keep, text_hash, text_or_empty

SHARD_DIGESTS = 1000
BUCKETS = 256
PRIME = (1 << 31) - 1
INDEX = "shard int, position int, pilot long, slots int, digest string, keep_id long, copies long"


def normalised_digest(column: str = "text") -> Column:
    """SHA-256 in hex of the text with each run of white space made one space; null counts as empty."""
    return F.sha2(F.regexp_replace(text_or_empty(column), SPACE, " ").cast("binary"), 256)


def _part(digest: Column, start: int) -> Column:
    return F.conv(F.substring(digest, start + 1, 7), 16, 10).cast("long")


def _place(shard: pd.DataFrame) -> pd.DataFrame:
    """Pilots and filled slots of one shard."""
    digests = shard["digest"].tolist()
    n = len(digests)
    a, b, c = (np.array([int(d[i:i + 7], 16) for d in digests], dtype=np.int64) for i in (7, 14, 21))
    bucket = a % BUCKETS
    members = [np.flatnonzero(bucket == k) for k in range(BUCKETS)]
    free, slot, pilots = np.ones(n, dtype=bool), np.zeros(n, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
    for k in sorted(range(BUCKETS), key=lambda k: -len(members[k])):
        rows, first = members[k], 0
        while len(rows):
            tries = np.arange(first, first + 512, dtype=np.int64)
            at = (b[rows, None] * (tries + 1) + c[rows, None]) % PRIME % n
            fits = free[at].all(axis=0)
            if len(rows) > 1:
                ordered = np.sort(at, axis=0)
                fits &= (ordered[1:] != ordered[:-1]).all(axis=0)
            if fits.any():
                best = int(np.argmax(fits))
                pilots[k], slot[rows] = first + best, at[:, best]
                free[at[:, best]] = False
                break
            first += 512
    number = int(shard["shard"].iloc[0])
    heads = pd.DataFrame({"shard": number, "position": np.arange(BUCKETS), "pilot": pilots, "slots": n,
                          "digest": None, "keep_id": None, "copies": None})
    filled = pd.DataFrame({"shard": number, "position": slot, "pilot": None, "slots": n, "digest": digests,
                           "keep_id": shard["keep_id"].array, "copies": shard["copies"].array})
    return pd.concat([heads.astype(object), filled.astype(object)])


def build_index(seen: DataFrame) -> tuple[DataFrame, int]:
    """The index over `seen` (digest, keep_id, copies; digests distinct) and its number of shards."""
    shards = max(1, -(-seen.count() // SHARD_DIGESTS))
    dealt = seen.select("digest", "keep_id", "copies", (_part(F.col("digest"), 0) % shards).cast("int").alias("shard"))
    return keep(dealt.groupBy("shard").applyInPandas(_place, INDEX), "digest-index"), shards


def look_up(groups: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """`groups` (digest, ...) with the shard and position of its slot, both null if the digest is not in the index."""
    pilots = index.where("pilot is not null").select("shard", F.col("position").alias("bucket"), "pilot", "slots")
    filled = index.where("digest is not null").select("shard", "position", F.col("digest").alias("held"))
    digest = F.col("digest")
    placed = (groups.withColumn("shard", (_part(digest, 0) % shards).cast("int"))
              .withColumn("bucket", (_part(digest, 7) % BUCKETS).cast("int"))
              .join(pilots, ["shard", "bucket"], "left")
              .withColumn("position", ((_part(digest, 14) * (F.col("pilot") + 1) + _part(digest, 21))
                                       % PRIME % F.col("slots")).cast("int")))
    found = placed.join(filled, ["shard", "position"], "left")
    same = F.col("held") == digest
    return found.select(*groups.columns, F.when(same, F.col("shard")).alias("shard"),
                        F.when(same, F.col("position")).alias("position"))


def group_digests(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def merge(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per distinct digest of both tables (doc_id, digest): digest, keep_id, copies.

    A digest of the history keeps its historical document. Others keep the smallest new doc_id.
    """
    index, shards = build_index(keep(group_digests(history), "digests-seen"))
    new = keep(look_up(group_digests(arrivals), index, shards), "digests-new")
    repeats = new.where("shard is not null").select("shard", "position", F.col("copies").alias("more"))
    held = (index.where("digest is not null").join(repeats, ["shard", "position"], "left")
            .select("digest", "keep_id", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies")))
    return held.unionByName(new.where("shard is null").select("digest", "keep_id", "copies"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, text_hash, spare.

    The lower half of the doc_id range is taken as history and the upper half as arrivals,
    so the document that stays is the one with the smallest doc_id. A null doc_id comes
    last; a group of only null ids has a null keep_id. Of rows that repeat doc_id and text,
    one is kept; `spare` marks the others with just its text. Null texts count as empty. An empty table gives no rows.
    """
    rows = keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised_digest().alias("digest"),
                            text_hash().alias("text_hash")), "digests")
    ends = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = (ends[0] + ends[1]) // 2 if ends[0] is not None else 0
    early = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    groups = keep(merge(rows.where(early), rows.where(~early)), "digest-groups")
    same_id = Window.partitionBy("digest", "doc_id").orderBy("text_hash")
    rows = keep(rows.withColumn("again", F.row_number().over(same_id))
                .withColumn("as_kept", F.col("text_hash") == F.first("text_hash").over(same_id)), "digests-numbered")
    winner = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return (rows.join(groups, "digest")
            .select("doc_id", "keep_id", F.col("copies").alias("group_size"), (winner & (F.col("again") == 1)).alias("kept"),
                    F.col("digest").alias("text_sha256"), "text_hash", (winner & (F.col("again") > 1) & F.col("as_kept")).alias("spare")))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    found = exact_duplicates(docs).where("not kept")
    per_row = found.groupBy("doc_id", "text_hash").agg(F.max("spare").alias("spare"))
    return drop_listed(docs, keep(per_row, "exact-copies"))
