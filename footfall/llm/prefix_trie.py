"""A prefix tree of conversations: which beginnings they share, and what sharing them would save.

Equal conversations are first counted as one.  The different ones are dealt out in order, so
that those with a common beginning mostly meet, and each task puts its part into a z-fast trie:

- a compacted node stands for all depths between two branchings, and is kept in a hash table
  under the beginning of that length between the two that has the most trailing zero bits (the
  "two-fattest" one);
- so a binary search over lengths, always at the two-fattest one left, finds where a conversation
  leaves the tree with one look-up a step;
- conversations go in batch by batch, and at the end each edge is expanded to its single depths.

Nodes that several parts know are then added up by their key.  The sums over subtrees are taken along
whole conversations: each node belongs to one conversation that starts with it, which adds it
to all of its own beginnings.  No step gathers the members or children of a node, so a beginning may be as common
as it likes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import store
from footfall.operators.skew import hot_key_join

TURNS_PER_TASK = 500_000
_WORD = r"[^\x20\x09-\x0D]+"
# Ids of one conversation text that are joined to one piece before their hash is taken.
_PIECE = 4096


def beginnings(turns: list[str]) -> list[bytes]:
    """A key for each beginning of a conversation, the empty one included, from the keys of its turns."""
    state = hashlib.md5(usedforsecurity=False)
    keys = [state.digest()]
    for turn in turns:
        state.update(turn.encode())
        keys.append(state.digest())
    return keys


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` with the most trailing zero bits."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


@dataclass
class Node:
    """The depths above ``start`` up to ``end`` of a conversation with the keys ``path``."""

    path: list[bytes]
    words: list[int]
    start: int
    end: int
    parent: Node | None = None
    members: int = 0
    smallest: int | None = None
    children: dict[bytes, Node] = field(default_factory=dict)

    @property
    def handle(self) -> bytes:
        return self.path[two_fattest(self.start, self.end)] if self.end else self.path[0]


class ZFastTrie:
    def __init__(self):
        root = beginnings([])
        self.root = Node(root, [0], 0, 0)
        self.table = {root[0]: self.root}

    def exit_node(self, path: list[bytes]) -> Node:
        """The node on whose edge, or at whose end, ``path`` leaves the tree."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = two_fattest(low, high)
            found = self.table.get(path[middle])
            if found is None:
                high = middle - 1
            elif found.end < len(path) and path[found.end] == found.path[found.end]:
                node, low = found, found.end
            else:
                return found
        # It may leave the next edge before that edge's own handle.
        return node.children.get(path[node.end + 1], node) if node.end + 1 < len(path) else node

    def insert(self, path: list[bytes], words: list[int], members: int, smallest: int) -> None:
        node = self.exit_node(path)
        low, high = node.start, min(node.end, len(path) - 1)
        while low < high:  # the last depth that both have in common
            middle = (low + high + 1) // 2
            low, high = (middle, high) if path[middle] == node.path[middle] else (low, middle - 1)
        if low < node.end:
            node = self.split(node, low)
        if low < len(path) - 1:
            leaf = Node(path, words, low, len(path) - 1, node)
            node.children[path[low + 1]] = self.table[leaf.handle] = leaf
            node = leaf
        node.members += members
        node.smallest = smallest if node.smallest is None else min(node.smallest, smallest)

    def split(self, node: Node, depth: int) -> Node:
        """Cut the edge of ``node`` at ``depth`` and return the upper part."""
        del self.table[node.handle]
        upper = Node(node.path, node.words, node.start, depth, node.parent)
        upper.children[node.path[depth + 1]] = node
        node.parent.children[node.path[node.start + 1]] = upper
        node.start, node.parent = depth, upper
        self.table[upper.handle], self.table[node.handle] = upper, node
        return upper

    def expanded(self) -> Iterator[tuple]:
        """``(key, parent, depth, words, members, smallest, owner)`` for every depth of every node."""
        for node in sorted(self.table.values(), key=lambda n: -n.end):
            if node.parent:
                node.parent.members += node.members
                node.parent.smallest = min(node.smallest, node.smallest if node.parent.smallest is None else node.parent.smallest)
            if node.members:
                for depth in range(node.start + 1 if node.end else 0, node.end + 1):
                    yield (node.path[depth], node.path[depth - 1] if depth else None, depth, node.words[depth],
                           node.members, node.smallest, node.path[-1])


_NODES = "key binary, parent binary, depth int, words long, n_convs long, conv_id long, owner binary"


def _local_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = ZFastTrie()
    for batch in batches:
        for turns, words, members, smallest in zip(*(column.to_pylist() for column in batch.columns)):
            trie.insert(beginnings(turns), [0, *words], members, smallest)
    names = [part.split()[0] for part in _NODES.split(", ")]
    types = [pa.binary(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    rows = []
    for row in trie.expanded():
        rows.append(row)
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _subtree_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the nodes that belong to a conversation add to each of its beginnings."""
    for batch in batches:
        keys, leaves, saved = [], [], []
        for turns, owned in zip(batch.column("turns").to_pylist(), batch.column("owned").to_pylist()):
            path, sums = beginnings(turns), [0, 0]
            at = {node["depth"]: node for node in owned}
            for depth in range(max(at), -1, -1):
                if depth in at:
                    sums = [sums[0] + at[depth]["leaf"], sums[1] + at[depth]["saved"]]
                keys.append(path[depth])
                leaves.append(sums[0])
                saved.append(sums[1])
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())],
                                         ["key", "n_leaves", "saved_tokens"])


def _id_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each key's pieces, which come in order."""
    last, state = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    for batch in batches:
        for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if key == last:
                state.update(b"," + ids.encode())
            else:
                if state:
                    yield result()
                last, state = key, hashlib.sha256(ids.encode())
    if state:
        yield result()


def prefix_trie(conversations: DataFrame, turns_per_task: int = TURNS_PER_TASK) -> DataFrame:
    """A row for every different beginning of the conversations, the empty one at depth 0 included.

    ``conversations`` holds a unique ``conv_id`` and ``turns``, an array of ``(role, text)`` in order; other
    columns are ignored.  Null roles and texts count as empty, and a null array as no turns.  An empty table gives no row.

    ``conv_id`` is the smallest conversation that starts this way and ``n_convs`` their number;
    ``depth`` is the number of turns.  ``n_children`` counts the beginnings one turn longer, ``n_leaves``
    the complete ones under this one, itself included.  ``saved_tokens`` is what storing each turn under this
    one, itself included, just once would save, in words.  ``ends_sha256`` is the hash of the comma-separated ids of the
    conversations that end here, ascending.
    """
    role, text = (lambda turn: F.coalesce(turn["role"], F.lit(""))), (lambda turn: F.coalesce(turn["text"], F.lit("")))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    hashed = store(conversations.select(
        "conv_id",
        F.transform(turns, lambda t: F.md5(F.concat(F.octet_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)))).alias("turns"),
        F.transform(turns, lambda t: F.regexp_count(text(t), F.lit(_WORD))).alias("words")), "turns")
    paths = store(hashed.groupBy("turns", "words").agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("smallest")), "paths")
    size = paths.agg(F.sum(F.size("turns") + 1)).head()[0] or 0
    parts = paths.repartitionByRange(1 + size // turns_per_task, "turns")
    nodes = store(
        parts.mapInArrow(_local_nodes, _NODES).groupBy("key").agg(
            F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("words").alias("words"),
            F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("owner").alias("owner")), "nodes")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = store(nodes.join(children, "key", "left").fillna(0, ["n_children"]), "nodes")
    owned = nodes.groupBy("owner").agg(F.collect_list(F.struct(
        "depth", (F.col("n_children") == 0).cast("int").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))).alias("owned"))
    end = F.unhex(F.md5(F.array_join("turns", "")))
    sums = (
        paths.select("turns", end.alias("owner")).join(owned, "owner").select("turns", "owned")
        .mapInArrow(_subtree_parts, "key binary, n_leaves long, saved_tokens long")
        .groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    )
    pieces = hashed.groupBy(end.alias("key"), F.floor(F.col("conv_id") / _PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = pieces.repartition("key").sortWithinPartitions("key", "piece").select("key", "ids").mapInArrow(
        _id_hashes, "key binary, ends_sha256 string")
    # A beginning with very many continuations is the parent in very many rows.
    with_parent = hot_key_join(nodes.where("parent is not null").select("parent", "key"),
                               nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    return (
        nodes.join(sums, "key").join(ends, "key", "left").join(with_parent.select("key", "parent_conv_id"), "key", "left")
        .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
