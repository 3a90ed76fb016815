"""A Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

The rows of a source are the leaves of its tree, in order of doc_id. While a tree has several nodes,
every 16 neighbours (the last run may be shorter, even one) become one parent. The sources' own
roots, in order of source, are the leaves of the tree that ends in the manifest's root.

Digests travel by time-forward processing. A node's label is (level, position), and a digest is a
message to the label of its parent. The shuffle, sorted by label, is the external priority queue
that delivers messages between blocks of 4,096 neighbours; a small queue does so inside a block. A
second sweep in reversed order hands each node the digests beside its path to the root, its
proof, which goes from parents to children until it reaches the leaves. A block is all that one
task holds at a time, however many rows a source has.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.llm.tables import keep, sized

# Neighbours that share a parent, and levels of the tree that one block covers.
FANOUT, LEVELS = 16, 3

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree string, place long, width long, digest string"
RESULT = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
          "verified boolean")


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of the fields, each as `-` if null, else its length in bytes, a colon and its value."""
    parts = []
    for value in fields.values():
        value = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """`rows` with `place`, the row's position in its `tree` by `order`, and `width`, the tree's number of rows.

    The rows are sorted over all tasks by (tree, order), so a large tree lies in many tasks. A row's place
    is its position in its task plus the rows of the tree in earlier tasks.
    """
    ordered = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ordered = keep(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("_at", 33)
    parts = ordered.groupBy(tree, task.alias("_task")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    by_task = Window.partitionBy(tree).orderBy("_task")
    parts = keep(parts.select(
        F.col(tree).alias("_tree"), "_task",
        (F.coalesce(F.sum("_n").over(by_task.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         - F.col("_first")).alias("_shift"),
        F.sum("_n").over(Window.partitionBy(tree)).alias("width")), "parts")
    joined = ordered.join(sized(parts), (F.col(tree) == F.col("_tree")) & (task == F.col("_task")))
    return joined.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("place"), "width")


def levels_in_block(width: int, most: int) -> int:
    """How many levels, `most` at most, a block rises in a tree that still has `width` nodes."""
    return next((level for level in range(most) if FANOUT ** level >= width), most)


def combine(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def upward(digests: list[str], levels: int) -> list[list[str]]:
    """The digests of every level of a block, from its leaves to its root.

    The queue holds (level, position, digest); its head is the next message, and the children of one
    parent leave it one after the other.
    """
    known: list[list[str]] = [[] for _ in range(levels + 1)]
    queue = [(0, place, digest) for place, digest in enumerate(digests)]
    heapify(queue)
    while queue:
        level, place, digest = heappop(queue)
        known[level].append(digest)
        last = not queue or queue[0][0] != level
        if level < levels and (last or place % FANOUT == FANOUT - 1):
            first = place - place % FANOUT
            heappush(queue, (level + 1, place // FANOUT, combine(known[level][first:])))
    return known


def downward(known: list[list[str]], above: list[str]) -> list[list[str]]:
    """For every leaf of a block the digests beside its path: left and right ones by turns, lowest level first.

    Labels are visited in reversed order, so a parent's own path is known before its children's.
    """
    paths = [above]
    for level in range(len(known) - 2, -1, -1):
        row, beside = known[level], []
        for place in range(len(row)):
            first = place - place % FANOUT
            beside.append(["".join(row[first:place]), "".join(row[place + 1:first + FANOUT]), *paths[place // FANOUT]])
        paths = beside
    return paths


def _block(levels: int) -> Column:
    return F.floor(F.col("place") / FANOUT ** levels).cast("long").alias("_block")


def _in_order(table: pa.Table) -> pa.Table:
    return table.sort_by("place")


def rise(nodes: DataFrame, levels: int) -> DataFrame:
    """The roots of all blocks of `nodes` (tree, place, width, digest), as nodes of the next round."""
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("width", pa.int64()), ("digest", pa.string())])
    block = FANOUT ** levels

    def top(table: pa.Table) -> pa.Table:
        table = _in_order(table)
        width = table["width"][0].as_py()
        root = upward(table["digest"].to_pylist(), levels_in_block(width, levels))[-1][0]
        return pa.Table.from_arrays([table["tree"][:1], pa.array([table["place"][0].as_py() // block]),
                                     pa.array([-(-width // block)]), pa.array([root])], schema=schema)

    return nodes.select("tree", "place", "width", "digest", _block(levels)).groupBy("tree", "_block").applyInArrow(top, NODE)


def rounds_up(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes of each round, until every tree has a single one left."""
    rounds = [nodes]
    while rounds[-1].where("width > 1").head(1):
        rounds.append(keep(rise(rounds[-1], levels), "blocks"))
    return rounds


def _below(nodes: DataFrame, above: DataFrame, levels: int, found: Callable, schema: str) -> DataFrame:
    """Apply `found` to each block of `nodes` and the path above it, one row of `above` (tree, place, path)."""
    blocks = nodes.withColumn("_block", _block(levels)).groupBy("tree", "_block")
    return blocks.cogroup(above.withColumnRenamed("place", "_block").groupBy("tree", "_block")).applyInArrow(found, schema)


def sink(rounds: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The paths (tree, place, path) of the nodes of the first of `rounds`, from those above the last one's."""
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("path", pa.list_(pa.string()))])

    def paths(table: pa.Table, upper: pa.Table) -> pa.Table:
        table = _in_order(table)
        known = upward(table["digest"].to_pylist(), levels_in_block(table["width"][0].as_py(), levels))
        return pa.Table.from_arrays([table["tree"], table["place"], pa.array(
            downward(known, upper["path"][0].as_py()), pa.list_(pa.string()))], schema=schema)

    for nodes in reversed(rounds[:-1]):
        above = keep(_below(nodes, above, levels, paths, "tree string, place long, path array<string>"), "paths")
    return above


def fold(digest: str, path: list[str]) -> str:
    """The root that follows from a leaf's digest and the digests beside its path."""
    for k in range(0, len(path), 2):
        digest = combine([path[k], digest, path[k + 1]])
    return digest


def prover(levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that gives the proof and the folded root of every leaf of a block."""
    def prove(table: pa.Table, upper: pa.Table) -> pa.Table:
        table = _in_order(table)
        known = upward(table["digest"].to_pylist(), levels_in_block(table["width"][0].as_py(), levels))
        paths = downward(known, upper["path"][0].as_py())
        folded = [fold(own, path) for own, path in zip(table["claimed"].to_pylist(), paths)]
        root, n = upper["root"][0].as_py(), len(table)
        return pa.Table.from_arrays(
            [table["doc_id"], table["digest"], pa.array([upper["subroot"][0].as_py()] * n), pa.array([root] * n),
             pa.array([combine(path) for path in paths]), pa.array(folded), pa.array([f == root for f in folded])],
            names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return prove


def dataset_manifest(docs: DataFrame, claimed_text: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """One row per document: its leaf, its source's root, the manifest's root, its proof and whether it holds.

    `claimed_text` is the text that is checked against the manifest (by default the table's own): the root
    folded from it and the proof equals the manifest's root only if the text is unchanged. One task holds blocks of
    16 to the power of `levels` leaves, which doesn't change the result.
    Nulls are part of a leaf, and a null source is a source of its own, the first. An empty text differs from a
    null one. Repeated rows are leaves of their own, side by side; rows that share a doc_id are ordered by
    digest. Other columns of `docs` play no part. An empty table gives no rows.
    """
    fields = {name: F.col(name) for name in LEAF_FIELDS}
    claimed = fields | ({} if claimed_text is None else {"text": claimed_text})
    # A tree's name is never null: `-` for the null source, which sorts before `=` and any name.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))
    leaves = keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"),
                              leaf_digest(fields).alias("digest"), leaf_digest(claimed).alias("claimed")), "leaves")
    if not leaves.head(1):
        return docs.sparkSession.createDataFrame([], RESULT)
    leaves = keep(placed(leaves, "tree", ["doc_id", "digest"]), "placed")
    per_source = rounds_up(leaves, levels)
    subroots = per_source[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    subroots = keep(placed(subroots, "tree", ["source"]), "subroots")
    over_sources = rounds_up(subroots, levels)
    root = over_sources[-1].head()["digest"]
    top = over_sources[-1].select("tree", "place", F.array().cast("array<string>").alias("path"))
    paths = sink(over_sources, top, levels)
    above = keep(subroots.join(paths, ["tree", "place"]).select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot")), "above")
    lowest = above.select("tree", "place", "path")
    if len(per_source) > 1:
        lowest = sink(per_source[1:], lowest, levels)
    lowest = lowest.join(above.select("tree", "subroot"), "tree").withColumn("root", F.lit(root))
    return _below(leaves, lowest, levels, prover(levels), RESULT)
