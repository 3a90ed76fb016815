"""Mixing sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size is read in complete epochs first. What remains of
the target is drawn from it: each document gets an exponential key divided by its quality
weight, and the documents with the smallest keys are taken until their sizes fill the
remainder. Sums over the keys run in two levels (ranges of keys, then rows in a range), so
a source that holds a third of all rows is spread over many tasks. Everything is DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudscope.llm.tables import WORD, keep, sized, text_hash, text_or_empty

# Documents per range of keys.
RANGE_DOCS = 500


def letter_share() -> Column:
    """A plain quality weight: the share of letters in the text, at least 0.05."""
    text = text_or_empty()
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return F.greatest(F.coalesce(F.try_divide(letters, F.length(text)), F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: list[int], most: int) -> DataFrame:
    """Adds weight and target to `sizes` (source, source_size, n_docs).

    Targets share the total size by weight. None exceeds `most` times its source's size;
    what is cut off goes to the others by weight. That fills all sources to one level per
    unit of weight, which is found from running sums over the sources ordered by cap per weight.
    """
    cycle = F.array(*[F.lit(w) for w in weights])
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    ranked = (sizes.withColumn("source_no", number)
              .withColumn("weight", F.element_at(cycle, ((F.col("source_no") - 1) % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * most))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everyone = Window.partitionBy()
    capped_before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_from = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) - capped_before) / weight_from
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(everyone))
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
            .select("source", "source_no", "source_size", "n_docs", "weight", "target"))


def mix_sources(docs: DataFrame, weights: list[int] = (1, 2, 3), most: int = 3, seed: int = 17,
                quality: Column | None = None) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, copies, source, text_hash.

    `copies` says how often the mix holds the document (0 to `most`), `taken` how many words
    that is. Rows that repeat doc_id, source and text are drawn together. A document without
    words has size 0 and is copied with the complete epochs. The same table and seed give the same mix.
    """
    quality = letter_share() if quality is None else quality
    rows = keep(docs.select("doc_id", "source", text_hash().alias("text_hash"),
                            F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
                            quality.alias("quality")), "mix-sizes")
    sources = keep(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                            F.count("*").alias("n_docs")), list(weights), most), "mix-targets")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", F.lit(seed)), 11) + 1) / F.lit(float(1 << 53))
    units = rows.groupBy("doc_id", "source", "text_hash").agg(
        F.sum("size").alias("unit"), F.max("quality").alias("quality"))
    key = -F.log(uniform) / F.col("quality")
    ranges = F.ceil(F.col("n_docs") / RANGE_DOCS)
    side = sized(sources.withColumnRenamed("source", "its_source"))
    keyed = keep(units.join(side, units["source"].eqNullSafe(side["its_source"])).withColumn("key", key)
                 .withColumn("range", F.floor(F.col("key") / (F.col("key") + 1) * ranges))
                 .select("doc_id", "source", "text_hash", "unit", "key", "range", "source_no", "source_size", "target"), "mix-keys")
    before = F.sum("in_range").over(Window.partitionBy("source_no").orderBy("range")) - F.col("in_range")
    offsets = (keyed.groupBy("source_no", "range").agg(F.sum("unit").alias("in_range"))
               .select("source_no", "range", before.alias("before")))
    in_order = Window.partitionBy("source_no", "range").orderBy("key", "doc_id", "text_hash")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(1))
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    start = F.col("before") + F.sum("unit").over(in_order) - F.col("unit")
    drawn = (F.col("unit") > 0) & (start + F.col("unit") / 2 <= rest)
    chosen = (keyed.join(offsets, ["source_no", "range"]).withColumn("epochs", epochs)
              .withColumn("copies", (F.col("epochs") + drawn.cast("int")).cast("int"))
              .select(F.col("doc_id").alias("its_id"), F.col("source").alias("its_source"),
                      F.col("text_hash").alias("its_hash"), "source_size", "target", "copies"))
    match = (rows["text_hash"] == chosen["its_hash"]) & rows["doc_id"].eqNullSafe(chosen["its_id"]) \
        & rows["source"].eqNullSafe(chosen["its_source"])
    return rows.join(chosen, match).select("doc_id", "size", "source_size", "target",
                                           (F.col("size") * F.col("copies")).alias("taken"), "copies", "source", "text_hash")


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """`docs` with each row repeated as often as `mix` holds it; its columns are unchanged."""
    names = docs.columns
    copies = sized(keep(mix.select(F.col("doc_id").alias("__id"), F.col("source").alias("__source"),
                                   F.col("text_hash").alias("__hash"), F.col("copies").alias("__copies"))
                        .distinct(), "mix-copies"))
    marked = docs.withColumn("__text", text_hash())
    match = (marked["__text"] == copies["__hash"]) & marked["doc_id"].eqNullSafe(copies["__id"]) \
        & marked["source"].eqNullSafe(copies["__source"])
    return (marked.join(copies, match).where("__copies > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*names))
