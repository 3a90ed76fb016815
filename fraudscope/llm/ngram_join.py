"""A similarity join on word n-grams: all links with a Jaccard similarity of at least a threshold, and the groups they form.

Texts with equal n-gram sets are one set from the start. Small sets are matched by
enumeration: linked sets share a subset of a size that follows from the threshold, so each
small set lists its subsets of those sizes. Large sets are matched by inverted lists: each
is entered under its rarest n-grams, enough of them that linked sets meet in a list. The
size that divides small from large has the least total cost for the table's sizes.

Lists hold sets of about one size, and lists with the same members count once. In a list,
sets are compared by parity bitmaps, which never overstate how much two sets differ. Only
links that join groups not yet joined leave a list, so a large group of near copies gives
about as many rows as it has members, not pairs.

These links lead to groups that may hold too much, but never too little. Each text of such a
group is then read once and set against the group's first: what is kept of it is the
difference, a small part of the set. The differences of two sets tell exactly how much they
share. Sets similar to the first are settled by that. Only where a group has others are they
compared with the rest of their group, block by block.

A long list is dealt into blocks. Links are found within the blocks first, then between one
set of each group so found, again while that joins most of them. Only where a list still has several groups are its blocks
compared: the sets outside its largest group then go to every block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fraudscope.llm.components import connected_components
from fraudscope.llm.tables import drop_listed, keep, sized, text_hash
from fraudscope.llm.textbatch import MULTIPLIER, mix, per_text, shingle_sets, slices

# Cells of the frequency table by which rare n-grams are told from common ones, and the least and most bits of a parity bitmap.
CELL_BITS, PARITY_BITS = 18, (512, 8192)
# A longer list is worked on in blocks of about this many sets.
BLOCK_SETS = 4096
# Differences are compared in blocks of about this many bytes, or of BLOCK_SETS sets.
BLOCK_BYTES = 4 << 20
# No set is enumerated that has more subsets than this.
MOST_SUBSETS = 300


def subset_sizes(n: int, percent: int) -> list[int]:
    """Sizes of the subsets that a set of n shares with a linked set of n or more."""
    return sorted({-(-percent * m // 100) for m in range(n, 100 * n // percent + 1)} & set(range(1, n + 1)))


def subsets(n: int, percent: int) -> int:
    return sum(comb(n, k) for k in subset_sizes(n, percent))


def prefix_length(n: int, percent: int) -> int:
    """So many of the rarest n-grams of a set of n are enough to meet every linked set."""
    return n - -(-percent * n // 100) + 1


def boundary(sizes: dict[int, int], list_length: float, percent: int) -> int:
    """The largest size to enumerate: the one with the least cost of subsets below and scanned lists above it."""
    best, cost, enumerated = 0, None, 0.0
    scanned = sum(count * prefix_length(n, percent) * list_length for n, count in sizes.items() if n)
    for n in range(0, max(sizes, default=0) + 1):
        if n:
            if subsets(n, percent) > MOST_SUBSETS:
                break
            enumerated += sizes.get(n, 0) * subsets(n, percent)
            scanned -= sizes.get(n, 0) * prefix_length(n, percent) * list_length
        if cost is None or enumerated + scanned <= cost:
            best, cost = n, enumerated + scanned
    return best


def list_keys(found: np.ndarray, cells: np.ndarray, small: int, percent: int) -> np.ndarray:
    """The lists that a set is entered in."""
    n, keys = len(found), []
    if 0 < n <= small:
        total = found.sum(dtype=np.uint64)
        for k in subset_sizes(n, percent):
            left_out = [found[list(c)].sum(dtype=np.uint64) for c in combinations(range(n), n - k)]
            keys.append(mix((total - np.array(left_out, dtype=np.uint64)) * np.uint64(2 * k + 1)) | np.uint64(1 << 63))
    if n and 100 * n >= percent * (small + 1):
        # Rare n-grams first; the order is part of the key, so all sets agree on it.
        ranked = (np.minimum(cells[found >> np.uint64(64 - CELL_BITS)], (1 << 19) - 1).astype(np.uint64) << np.uint64(44)) | (found & np.uint64((1 << 44) - 1))
        p = prefix_length(n, percent)
        keys.append(np.partition(ranked, p - 1)[:p])
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def bands(n: int, percent: int) -> range:
    """The size bands in which a set of n can meet linked sets; the larger set's number of binary digits names a link's band."""
    return range(n.bit_length(), (100 * n // percent).bit_length() + 1)


def parity(found: np.ndarray, band: int) -> bytes:
    """Whether an even or odd number of n-grams falls on each bit; a band's sets have at least as many bits as n-grams, up to a bound."""
    size = min(max(1 << band, PARITY_BITS[0]), PARITY_BITS[1])
    bits = np.bincount((found >> np.uint64(20)).astype(np.int64) & (size - 1), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def may_link(n: int, bits: np.ndarray, others: np.ndarray, other_bits: np.ndarray, percent: int) -> np.ndarray:
    """Whether a set of n could be linked with each of the others, by sizes and parity bitmaps. Never false for a link."""
    least = np.bitwise_count(other_bits ^ bits).sum(axis=1, dtype=np.int64)
    return (100 * np.minimum(n, others) >= percent * np.maximum(n, others)) & (least * (100 + percent) <= (n + others) * (100 - percent))


def forest(sizes: np.ndarray, bits: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all members that may belong together, one fewer than there are members in each group."""
    left, links = np.arange(len(sizes)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            k = queue.pop()
            near = may_link(sizes[k], bits[k], sizes[left], bits[left], percent)
            links.extend((k, other) for other in left[near])
            queue.extend(left[near])
            left = left[~near]
    return links


def exact_forest(sizes: np.ndarray, differences: list[np.ndarray], joined: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that hold and join all sets which belong together, from their sizes and their differences to one common set.

    Sets marked `joined` are known to belong together and are not compared with one another.
    """
    lengths = np.array([len(d) for d in differences])
    codes = np.unique(np.concatenate(differences), return_inverse=True)[1]
    own = np.split(codes, np.cumsum(lengths)[:-1])
    marked = np.zeros(len(codes) + 1, dtype=bool)
    queue, left, links = np.flatnonzero(joined).tolist(), np.flatnonzero(~joined), []
    values = codes[np.repeat(~joined, lengths)]
    while len(left):
        stay = np.ones(len(left), dtype=bool)
        if queue:
            k = queue.pop()
            marked[own[k]] = True
            both = per_text(marked[values], np.append(0, np.cumsum(lengths[left])))
            marked[own[k]] = False
            apart, total = lengths[k] + lengths[left] - 2 * both, sizes[k] + sizes[left]
            stay = 100 * (total - apart) < percent * (total + apart)
            links.extend((k, other) for other in left[~stay])
            queue.extend(left[~stay].tolist())
        else:
            queue, stay[0] = [int(left[0])], False
        if not stay.all():
            values, left = values[np.repeat(stay, lengths[left])], left[stay]
    return links


def _link_lists(lists: DataFrame, percent: int) -> DataFrame:
    """Possible links (a, b) between roots in `lists` (key, i, j, set_id, n, parity, root), enough to join each list."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def of(table: pa.Table) -> pa.RecordBatch:
            key, i, j, ids, sizes, roots = (table[k].to_numpy() for k in (0, 1, 2, 3, 4, 6))
            bitmaps = table[5].to_pylist()
            new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1]), [True]]))
            a, b = [], []
            for start, end in zip(new[:-1], new[1:]):
                if end - start > 1:
                    bits = np.frombuffer(b"".join(bitmaps[start:end]), dtype=np.uint64).reshape(end - start, -1)
                    links = [(start + x, start + y) for x, y in forest(sizes[start:end], bits, percent)]
                    links = [(x, y) for x, y in links if roots[x] != roots[y]]
                    a.extend(ids[x] for x, _ in links)
                    b.extend(ids[y] for _, y in links)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            last = [table[k][-1].as_py() for k in range(3)]
            key, i, j = (table[k].to_numpy() for k in range(3))
            cut = int(np.argmax((key == last[0]) & (i == last[1]) & (j == last[2])))
            held = table.slice(cut)
            if cut:
                yield of(table.slice(0, cut))
        if held is not None and len(held):
            yield of(held)

    # In every list the smallest set_id comes first, so lists with common members give the same links.
    dealt = lists.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "set_id")
    return dealt.select("key", "i", "j", "set_id", "n", "parity", "root").mapInArrow(link, "a long, b long").distinct()


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """Per document doc_id, text_hash, n_shingles and set_id (a hash of its set); besides, each task's n-gram counts by cell."""
    names = ["doc_id", "text_hash", "n_shingles", "set_id", "cells"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            sizes, ids = [], []
            for texts in slices(batch.column(2)):
                sets = shingle_sets(texts, width)
                sizes.extend(map(len, sets))
                ids.extend(mix(np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64)).view(np.int64).tolist())
                cells += np.bincount((np.concatenate(sets) >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(cells))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                                              pa.nulls(len(sizes), pa.binary())], names)
        none = pa.nulls(1, pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array([cells.astype("<u4").tobytes()], pa.binary())], names)

    return docs.mapInArrow(describe, "doc_id long, text_hash long, n_shingles long, set_id long, cells binary")


def _sum_cells(described: DataFrame) -> np.ndarray:
    """The n-gram counts of all tasks; at most eight partial sums come to the driver."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            for cells in batch.column(0):
                total += np.frombuffer(cells.as_py(), dtype="<u4")
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["cells"])

    parts = described.where("cells is not null").select("cells").repartition(8).mapInArrow(add, "cells binary").collect()
    return sum((np.frombuffer(part[0], dtype=np.int64) for part in parts), np.zeros(1 << CELL_BITS, dtype=np.int64))


def _enter(docs: DataFrame, cells: np.ndarray, small: int, width: int, percent: int) -> DataFrame:
    """Each distinct set once for each of its size bands: set_id, band, n, parity bitmap and the lists it is entered in."""
    shared = docs.sparkSession.sparkContext.broadcast(cells)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                rows = []
                for found in shingle_sets(texts, width):
                    if len(found):
                        name = int(mix(found.sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])
                        keys = list_keys(found, shared.value, small, percent)
                        rows.extend((name, band, len(found), parity(found, band), mix(keys + np.uint64(band * MULTIPLIER % (1 << 64))).view(np.int64))
                                    for band in bands(len(found), percent))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64())))],
                    ["set_id", "band", "n", "parity", "keys"])

    entered = docs.select("text").mapInArrow(enter, "set_id long, band int, n long, parity binary, keys array<long>")
    return entered.dropDuplicates(["set_id", "band"])


def _differences(roots: DataFrame, docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Each set of the groups `roots` (node, root) against its root's set: root, set_id, n, `holds` (they are linked) and the difference.

    The texts of a large group are dealt to several tasks, and the root's text to each of them.
    """
    groups = keep(roots.select(F.col("node").alias("set_id"), "root").union(roots.select("root", "root").distinct()), "groups")
    tasks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("tasks"))
    first = members.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))
    wanted = sized(keep(groups.join(tasks, "root").join(first, "set_id")
                        .select(F.col("row.doc_id").alias("its_id"), F.col("row.text_hash").alias("its_hash"), "set_id", "root", "tasks"), "wanted-sets"))
    match = docs["doc_id"].eqNullSafe(wanted["its_id"]) & (docs["text_hash"] == wanted["its_hash"])
    to = F.when(F.col("set_id") == F.col("root"), F.sequence(F.lit(0), F.col("tasks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("set_id"), "tasks").cast("int")))
    texts = docs.join(wanted, match).select("set_id", "root", "tasks", "text").dropDuplicates(["set_id"]).withColumn("task", F.explode(to))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, root = ["root", "set_id", "n", "holds", "difference"], None
        for batch in batches:
            ids, roots, task = (batch.column(k).to_numpy() for k in (1, 0, 2))
            for part in slices(batch.column(3)):
                rows = []
                for k, found in enumerate(shingle_sets(part, width), part.first):
                    if ids[k] == roots[k]:
                        root = found
                    if ids[k] != roots[k] or task[k] == 0:
                        apart, total = np.setxor1d(root, found, assume_unique=True), len(root) + len(found)
                        rows.append((roots[k], ids[k], len(found), 100 * (total - len(apart)) >= percent * (total + len(apart)), apart.tobytes()))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], names)

    # A root is its group's smallest set_id, so it comes first.
    dealt = texts.repartition("root", "task").sortWithinPartitions("root", "task", "set_id").select("root", "set_id", "task", "text")
    return keep(dealt.mapInArrow(compare, "root long, set_id long, n long, holds boolean, difference binary"), "differences")


def _settle(differences: DataFrame, percent: int) -> DataFrame:
    """The groups that links between whole sets form: node and root, for every set that is not its own root."""
    def link(table: pa.Table) -> pa.Table:
        ids, sizes = table["set_id"].to_numpy(), table["n"].to_numpy()
        apart = [np.frombuffer(d.as_buffer(), dtype=np.uint64) for d in table["difference"]]
        links = exact_forest(sizes, apart, table["holds"].to_numpy(zero_copy_only=False), percent)
        return pa.table({"a": pa.array([ids[x] for x, _ in links], pa.int64()), "b": pa.array([ids[y] for _, y in links], pa.int64())})

    settled = differences.where("holds and set_id != root").select(F.col("set_id").alias("node"), "root")
    if not differences.where("not holds").head(1):
        return settled

    def blocks(which: str) -> Column:
        rows, size = F.count_if(F.expr(which)), F.sum(F.when(F.expr(which), F.length("difference")).otherwise(0))
        return F.ceil(F.greatest(rows / BLOCK_SETS, size / BLOCK_BYTES, F.lit(1))).cast("int")

    # Blocks 0 to others - 1 hold the sets not linked with the root, the later ones those that are. Each of the first meets every other block.
    counts = keep(differences.groupBy("root").agg(F.count_if(~F.col("holds")).alias("open"), blocks("not holds").alias("others"), blocks("holds").alias("near"))
                  .where("open > 0").drop("open"), "open-groups")
    spread = F.xxhash64("set_id")
    own = F.when(F.col("holds"), F.col("others") + F.pmod(spread, "near")).otherwise(F.pmod(spread, "others")).cast("int")
    met = F.expr("filter(sequence(0, if(holds, others, others + near) - 1), x -> x != own)")
    dealt = (differences.join(sized(counts), "root").withColumn("own", own).withColumn("met", F.explode(met))
             .select("root", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"), "set_id", "n", "holds", "difference"))
    links = dealt.groupBy("root", "i", "j").applyInArrow(link, "a long, b long")
    return connected_components(keep(links.union(settled), "checked-links"))


def _with_roots(lists: DataFrame, roots: DataFrame) -> DataFrame:
    return (lists.drop("root").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("root", F.coalesce("root", "set_id")))


def _join_blocks(long: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """`links` and the possible links between the blocks of long lists that join what they leave apart."""
    block = F.pmod(F.xxhash64("set_id", "key"), F.ceil(F.col("roots") / BLOCK_SETS)).cast("int")
    before = None
    while True:
        # One set of each group is compared; where these fill several blocks and most of them were joined, those left are compared again.
        roots = connected_components(links)
        firsts = keep(_with_roots(long, roots).groupBy("key", "root").agg(F.min(F.struct("set_id", "n", "parity")).alias("first")), "first-of-groups")
        several = firsts.groupBy("key").agg(F.count("*").alias("roots")).where("roots > 1")
        dealt = keep(firsts.join(several, "key").select("key", "root", "roots", "first.*").withColumn("i", block).withColumn("j", F.lit(1)), "lists-of-groups")
        count, most = dealt.agg(F.count("*"), F.max("roots")).first()
        if not count:
            return links
        links = links.union(keep(_link_lists(dealt, percent), "links-of-groups"))
        if most <= BLOCK_SETS or before and 2 * count > before:
            break
        before = count
    grouped = keep(_with_roots(long, connected_components(links)), "long-lists")
    largest = keep(grouped.groupBy("key", "root").agg(F.count("*").alias("sets")).groupBy("key")
                   .agg(F.max_by("root", "sets").alias("largest"), F.count("*").alias("roots")).where("roots > 1"), "largest-groups")
    to = F.when(F.col("root") == F.col("largest"), F.array("i")).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))
    apart = grouped.join(sized(largest), "key").withColumn("i", F.explode(to)).withColumn("j", F.lit(2)).select(*long.columns)
    return links.union(keep(_link_lists(apart, percent), "links-between-blocks"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, text_hash, n_shingles, set_id, root (the same in all of a group), component_id.

    Two documents are linked if 100 * shared n-grams >= `percent` * n-grams of either.
    `component_id` is the smallest doc_id that links lead to, the document's own included.
    A text with fewer than `width` words counts as one n-gram. One without words has none
    and is linked with nothing. A null doc_id comes last: it names a group only if all its ids are null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash"), "text")
    described = keep(_describe(docs.select("doc_id", "text_hash", "text"), width), "described")
    members = described.where("cells is null").drop("cells")
    cells = _sum_cells(described)
    sizes = {row[0]: row[1] for row in members.where("n_shingles <= 60").groupBy("n_shingles").count().collect()}
    list_length = float((cells.astype(float) ** 2).sum() * len(cells) / max(1.0, float(cells.sum()) ** 2))
    entered = keep(_enter(docs, cells, boundary(sizes, list_length, percent), width, percent), "list-entries")

    entries = entered.select("set_id", "band", F.explode("keys").alias("key"))
    # Near copies share many n-grams; of the lists with the same members, one is enough.
    by_members = (entries.groupBy("key").agg(F.count("*").alias("entries"), F.bit_xor(F.xxhash64("set_id")).alias("its_sets")).where("entries > 1")
                  .groupBy("its_sets", "entries").agg(F.min("key").alias("key")))
    shared = keep(by_members.select("key", F.ceil(F.col("entries") / BLOCK_SETS).cast("int").alias("blocks")), "shared-lists")
    # Lists are dealt differently, so that sets which share several lists soon meet.
    block = F.pmod(F.xxhash64("set_id", "key"), F.col("blocks")).cast("int")
    placed = entries.join(sized(shared), "key").select("key", "set_id", "band", "blocks", block.alias("i"), F.lit(0).alias("j"))
    lists = keep(placed.join(entered.drop("keys"), ["set_id", "band"]).withColumn("root", F.col("set_id")).drop("band"), "lists")
    links, long = keep(_link_lists(lists, percent), "links"), lists.where("blocks > 1")
    if long.head(1):
        links = _join_blocks(long, links, percent)
    roots = _settle(_differences(connected_components(links), docs, members, width, percent), percent)
    # A text without words stands alone: its set_id is shared, so it is left out of all groups.
    grouped = keep(members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id")), "grouped")
    named = keep(grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id")), "components-named")
    return grouped.join(named, "root", "left").select(
        "doc_id", "text_hash", "n_shingles", "set_id", "root",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with all its columns. Texts without words all stay."""
    found = similar_groups(docs, width, percent)
    # Several texts of a group may have its smallest doc_id; one of them stays.
    chosen = F.min("text_hash").over(Window.partitionBy("root", "doc_id"))
    found = found.withColumn("chosen", (F.col("n_shingles") == 0) | (F.col("text_hash") == chosen))
    own = F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col("chosen")
    rows = found.groupBy("doc_id", "text_hash").agg(F.max((~own).cast("int")).alias("copy"), F.max("n_shingles").alias("n"), F.count("*").alias("rows"))
    dropped = rows.where("copy = 1 or (rows > 1 and n > 0)").select("doc_id", "text_hash", (F.col("copy") == 0).alias("spare"))
    return drop_listed(docs, keep(dropped, "near-copies"))
