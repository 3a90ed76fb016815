"""A prefix trie over conversations: which openings are shared, by how many, and what sharing them saves.

A conversation is a sequence of turns. Equal sequences are grouped first, then sorted over all tasks,
so each task holds a range of neighbouring sequences, a shard. A shard numbers its turns (its
dictionary) and inserts its sequences, median first, into ternary search trees, which keeps
the trees balanced. A traversal without recursion then adds up members, leaves and savings.

A shard's neighbours may share the nodes on the paths of its first and its last sequence. Those stay
open: they leave the shard as its outline. Outlines of neighbours are merged in order, 64 at a
time, and a node is settled as soon as it is on neither edge of what has been merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from hashlib import blake2b, sha256
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.tables import keep, sized

# Bytes of one turn in a sequence: 16 of a digest of role and text, 4 of the text's length in code points.
TURN = 20
# Sequences inserted into one set of trees, and outlines merged at a time.
SHARD, MERGE = 20000, 64
# Ids are gathered in ranges of this many, so no group of equal conversations is gathered at once.
ID_RANGE = 4096
NO_ENDS = sha256(b"").hexdigest()

# A row is a settled node (`open` false) or a node of the outline of shard `shard` (`open` true).
ROW = pa.schema([("open", pa.bool_()), ("shard", pa.int64()), ("at", pa.int64()), ("up", pa.int64()), ("edge", pa.int8()),
                 ("depth", pa.int64()), ("turn", pa.binary()), ("key", pa.binary()), ("up_key", pa.binary()),
                 ("up_least", pa.int64()), ("n", pa.int64()), ("least", pa.int64()), ("kids", pa.int64()),
                 ("leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string())])
ROW_DDL = ("open boolean, shard long, at long, up long, edge byte, depth long, turn binary, key binary, up_key binary, "
           "up_least long, n long, least long, kids long, leaves long, saved long, ends string")
FIRST, LAST = 1, 2


@dataclass
class Trie:
    """Nodes in order of creation, so a parent stands before its children. Node 0 is the root.

    `merged` tells that the nodes come from outlines: settled nodes may wait for them as parents.
    """

    merged: bool = False
    up: list[int] = field(default_factory=lambda: [-1])
    depth: list[int] = field(default_factory=lambda: [0])
    turn: list[bytes] = field(default_factory=lambda: [b""])
    edge: list[int] = field(default_factory=lambda: [0])
    n: list[int] = field(default_factory=lambda: [0])
    least: list[int | None] = field(default_factory=lambda: [None])
    kids: list[int] = field(default_factory=lambda: [0])
    leaves: list[int] = field(default_factory=lambda: [0])
    saved: list[int] = field(default_factory=lambda: [0])
    ends: list[str | None] = field(default_factory=lambda: [None])

    def add(self, up: int, turn: bytes) -> int:
        self.up.append(up)
        self.depth.append(self.depth[up] + 1)
        self.turn.append(turn)
        for values in (self.edge, self.n, self.kids, self.leaves, self.saved):
            values.append(0)
        self.least.append(None)
        self.ends.append(None)
        return len(self.up) - 1

    def count(self, node: int, n: int, least: int | None) -> None:
        self.n[node] += n
        if least is not None and (self.least[node] is None or least < self.least[node]):
            self.least[node] = least

    def settle(self, shard: int, finish: bool = False) -> Iterator[tuple]:
        """A row for each node: settled if it is off the edges (or `finish`), else still open.

        Children are visited before parents, and a settled node hands its leaves and savings to its parent.
        A node's key stands for its turns from the root on; only parents that stay open need one.
        """
        open_ = [bool(edge) and not finish for edge in self.edge]
        keys = [b""]
        for node in range(1, len(self.up)):
            named = self.merged or open_[node]
            keys.append(blake2b(keys[self.up[node]] + self.turn[node], digest_size=16).digest() if named else b"")
        for node in range(len(self.up) - 1, -1, -1):
            if not open_[node]:
                self.leaves[node] = self.leaves[node] or 1
                if node:
                    up = self.up[node]
                    self.saved[node] += (self.n[node] - 1) * int.from_bytes(self.turn[node][16:], "big")
                    self.kids[up] += 1
                    self.leaves[up] += self.leaves[node]
                    self.saved[up] += self.saved[node]
        for node, up in enumerate(self.up):
            waits = up >= 0 and open_[up] and not open_[node]
            yield (open_[node], shard, node, up, self.edge[node], self.depth[node],
                   self.turn[node] if open_[node] else None, keys[node] if self.merged else None,
                   keys[up] if waits else None, None if up < 0 or waits else self.least[up], self.n[node],
                   self.least[node], self.kids[node], self.leaves[node], self.saved[node], self.ends[node])


def median_first(n: int) -> Iterator[int]:
    """0 to n - 1 so that the middle of every range comes before its halves."""
    waiting = [(0, n)]
    while waiting:
        low, high = waiting.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += [(middle + 1, high), (low, middle)]


def grow(sequences: list[tuple[bytes, int, int, str]]) -> Trie:
    """The trie of sorted distinct sequences, each with its members, their smallest id and the digest of their ids.

    Each trie node is a node of the ternary search tree of its parent's children: `lower` and `higher` lead to
    siblings with a smaller or larger turn number, `down` to the root of its own children's tree.
    """
    turns = sorted({seq[k:k + TURN] for seq, *_ in sequences for k in range(0, len(seq), TURN)})
    number = {turn: k for k, turn in enumerate(turns)}
    trie, split = Trie(), [-1]
    lower, higher, down = [0], [0], [0]
    end_of = {}
    for which in median_first(len(sequences)):
        seq, n, least, ends = sequences[which]
        node = 0
        for k in range(0, len(seq), TURN):
            turn = number[seq[k:k + TURN]]
            links, at = down, node
            while links[at]:
                at = links[at]
                if turn == split[at]:
                    break
                links = lower if turn < split[at] else higher
            else:
                links[at] = trie.add(node, turns[turn])
                at = links[at]
                split.append(turn)
                for link in (lower, higher, down):
                    link.append(0)
            node = at
        trie.count(node, n, least)
        trie.ends[node] = ends
        end_of[which] = node
    for node in range(len(trie.up) - 1, 0, -1):
        trie.count(trie.up[node], trie.n[node], trie.least[node])
    for which, edge in ((0, FIRST), (len(sequences) - 1, LAST)):
        node = end_of[which]
        while node >= 0:
            trie.edge[node] |= edge
            node = trie.up[node]
    return trie


def _table(rows: Iterable[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in ROW]
    return pa.RecordBatch.from_arrays([pa.array(values, f.type) for values, f in zip(columns, ROW)], schema=ROW)


def planter(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that turns a task's sorted sequences (seq, least, n, ids) into tries of `size` sequences each.

    The ids of one sequence come in order, in one row for each range of ids, and are hashed as they come.
    """
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int, str]]:
        seq, total, first, digest = None, 0, None, sha256()
        for batch in batches:
            for row_seq, least, n, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if row_seq != seq:
                    if seq is not None:
                        yield seq, total, first, digest.hexdigest()
                    seq, total, first, digest = row_seq, 0, least, sha256()
                digest.update((("," if total else "") + ids).encode())
                total += n
        if seq is not None:
            yield seq, total, first, digest.hexdigest()

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, shard = distinct(batches), TaskContext.get().partitionId() << 32
        while part := list(islice(found, size)):
            yield _table(grow(part).settle(shard))
            shard += 1

    return plant


def merger(width: int, finish: bool) -> Callable[[pa.Table], pa.Table]:
    """A function that makes one trie from the outlines of `width` neighbouring shards.

    What lies on neither edge of the new trie is settled, or everything if it is the last one (`finish`).
    """
    names = ("shard", "at", "up", "edge", "turn", "n", "least", "kids", "leaves", "saved", "ends")

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("shard", "ascending"), ("at", "ascending")])
        trie, child, here = Trie(merged=True), {}, {}
        first, last = table["shard"][0].as_py(), table["shard"][-1].as_py()
        for shard, at, up, edge, turn, n, least, kids, leaves, saved, ends in zip(*(table[k].to_pylist() for k in names)):
            if up < 0:
                here, node = {}, 0
            else:
                node = child.get((here[up], turn))
                if node is None:
                    node = child[here[up], turn] = trie.add(here[up], turn)
            here[at] = node
            trie.count(node, n, least)
            trie.kids[node] += kids
            trie.leaves[node] += leaves
            trie.saved[node] += saved
            trie.ends[node] = trie.ends[node] or ends
            trie.edge[node] |= (edge & FIRST if shard == first else 0) | (edge & LAST if shard == last else 0)
        return pa.Table.from_batches([_table(trie.settle(first // width, finish))])

    return merge


def turn_mark(role: Column, text: Column) -> Column:
    """A turn as 40 hexadecimal digits: a digest of role and text (null as empty), and the text's length."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    return F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.length(text)), 8, "0"))


def sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, marks): each conversation's turns in order, null turn numbers first, equal ones by their marks."""
    said = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").cast("long").alias("turn"),
                    turn_mark(F.col("role"), F.col("text")).alias("mark"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), said.alias("said"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said")).select(
        "conv_id", F.col("said.mark").alias("marks"))


def prefix_trie(conversations: DataFrame, shard: int = SHARD, merge: int = MERGE) -> DataFrame:
    """One row per distinct opening of the conversations (conv_id, marks), the empty one included.

    conv_id is the smallest id that starts so, parent_conv_id that of the opening one turn shorter; n_convs
    counts the conversations, n_children the turns that follow, n_leaves the openings below it (or itself) that
    nobody continues. saved_tokens adds up, for it and all below it, the code points that need not be processed
    again when an opening is shared. ends_sha256 is the digest of the ids that end there.
    Conversations without turns end at the root. No conversations, no rows. `shard` sequences are held at a time and
    `merge` outlines merged, which doesn't change the result.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    distinct = (conversations.select("conv_id", F.unhex(F.array_join("marks", "")).alias("seq"))
                .groupBy("seq", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
                .agg(F.min("conv_id").alias("least"), F.count(F.lit(1)).alias("n"), ids.alias("ids")))
    distinct = keep(distinct.select("seq", "least", "n", "ids"), "sequences")
    parts = [keep(distinct.repartitionByRange("seq").sortWithinPartitions("seq", "least").mapInArrow(planter(shard), ROW_DDL), "shards")]
    width = 1 << 32    # at first the shards of one task are merged, then neighbouring tasks
    while (highest := parts[-1].where("open").agg(F.max("shard")).head()[0]) is not None:
        outlines = parts[-1].where("open").groupBy(F.floor(F.col("shard") / width))
        parts.append(keep(outlines.applyInArrow(merger(width, highest < width), ROW_DDL), "outlines"))
        width = merge
    nodes = reduce(DataFrame.unionByName, [part.where("not open") for part in parts])
    parents = keep(nodes.where("key is not null").select(F.col("key").alias("up_key"), F.col("least").alias("late_least")), "parents")
    return nodes.join(sized(parents), "up_key", "left").select(
        F.col("least").alias("conv_id"), "depth", F.coalesce("up_least", "late_least").alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.col("kids").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"))
