"""Boilerplate lines: lines that stand on many sites are removed from every document.

Each distinct line gets a HyperLogLog sketch of the sites it stands on; sketches merge as
the counts are aggregated. Lines whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.tables import keep, sized, text_hash, text_or_empty

# Size of a sketch (its logarithm), and the relative distance from the threshold within which lines are counted exactly.
SKETCH_BITS, NEAR = 10, 0.2


def boilerplate_lines(lines: DataFrame, sites: int) -> DataFrame:
    """The `line` hashes of `lines` (line, site) that stand on at least `sites` distinct sites."""
    spread = keep(lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"))
                  .select("line", F.hll_sketch_estimate("sketch").alias("about")).where(F.col("about") >= sites * (1 - NEAR)), "line-spread")
    clear = spread.where(F.col("about") > sites * (1 + NEAR)).select("line")
    near = spread.where(F.col("about") <= sites * (1 + NEAR)).select("line")
    exact = (lines.join(sized(keep(near, "near-lines")), "line").distinct().groupBy("line").agg(F.count("*").alias("sites"))
             .where(F.col("sites") >= sites).select("line"))
    return clear.union(exact)


def line_hashes(lines: str) -> Column:
    """A hash of each line without the white space around it, null for a blank one."""
    bare = F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\n\v\f\r")))
    return F.transform(bare, lambda line: F.when(line != "", F.xxhash64(line)))


def remove_boilerplate(docs: DataFrame, site: str = "source", sites: int = 8) -> DataFrame:
    """One row per document: doc_id, n_lines, n_removed, cleaned.

    Lines are compared without the white space around them; blank lines always stay. A null
    site counts as a site of its own. A null text is empty and has no lines.
    """
    marked = docs.select("doc_id", text_hash().alias("text_hash"), F.coalesce(F.col(site).cast("string"), F.lit("\0")).alias("site"),
                         F.split(text_or_empty(), "\n").alias("lines"))
    marked = marked.withColumn("hashes", line_hashes("lines"))
    # The hashes are stored, as several steps read them and splitting the texts is most of the work.
    lines = keep(marked.drop("lines"), "line-hashes").select("doc_id", "text_hash", "site", F.explode("hashes").alias("line")).where("line is not null")
    common = sized(keep(boilerplate_lines(lines.select("line", "site"), sites), "boilerplate"))
    found = sized(keep(lines.join(common, "line").groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("common"))
                       .select(F.col("doc_id").alias("its_id"), F.col("text_hash").alias("its_hash"), "common"), "lines-to-remove"))
    match = marked["doc_id"].eqNullSafe(found["its_id"]) & (marked["text_hash"] == found["its_hash"])
    is_common = lambda place: F.coalesce(F.array_contains("common", F.get("hashes", place)), F.lit(False))
    stays = F.when(F.col("common").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda line, place: ~is_common(place)))
    return (marked.join(found, match, "left").withColumn("stays", stays)
            .select("doc_id", F.size(F.array_compact("hashes")).alias("n_lines"), (F.size("lines") - F.size("stays")).alias("n_removed"),
                    F.array_join("stays", "\n").alias("cleaned")))
