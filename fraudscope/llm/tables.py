"""Helpers shared by the corpus operators: stored intermediate tables, sized joins and row keys."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.session import checkpoint_dir

# A stored table is broadcast only if its files are at most this large; larger ones are shuffled.
BROADCAST_BYTES = 16 << 20
# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def _path(spark: SparkSession, name: str):
    return spark._jvm.org.apache.hadoop.fs.Path(name)


def keep(df: DataFrame, label: str = "step") -> DataFrame:
    """Write `df` once as Parquet in the shared checkpoint folder and return it as read from there.

    The files outlive lost executors, and later steps do not recompute them. They are
    removed when the application ends.
    """
    spark = df.sparkSession
    name = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{label}-{uuid.uuid4().hex}"
    df.write.parquet(name)
    path = _path(spark, name)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(name)


def sized(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a table made by `keep` for broadcast if its files are small enough, else leave it to a shuffle join."""
    spark = df.sparkSession
    files = df.inputFiles()
    if not files:
        return F.broadcast(df)
    folder = _path(spark, files[0]).getParent()
    size = folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
    return F.broadcast(df) if size <= limit else df


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def text_hash(column: str = "text") -> Column:
    """With doc_id, this names a row; only repeated rows of one document share it."""
    return F.xxhash64(text_or_empty(column))


def drop_listed(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the rows that `dropped` lists by (doc_id, text_hash).

    `spare` true keeps one of the rows that share doc_id and text. All columns of `docs`
    come back unchanged. `dropped` must have been stored with `keep`.
    """
    names = docs.columns
    listed = sized(dropped.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"),
                                  F.col("spare").alias("__spare")))
    marked = docs.withColumn("__text", text_hash())
    match = marked["doc_id"].eqNullSafe(listed["__id"]) & (marked["__text"] == listed["__hash"])
    stay = marked.join(listed, match, "left_anti").select(*names)
    if not dropped.where("spare").head(1):
        return stay
    spared = marked.join(listed.where("__spare"), match, "left_semi").dropDuplicates(["doc_id", "__text"])
    return stay.unionByName(spared.select(*names))
