"""Prefix tree of conversations, built by adaptive radix trees over turn ids.

A turn's id is a fixed-width big-endian number, the leading 128 bits of the
SHA-256 of its role and text.  A conversation is the string of its turns' ids,
its path.  Equal paths meet in one row first, so copies cost nothing later.

Paths are dealt to tasks by ranges and cut into blocks of neighbours, so a first
turn that a third of all conversations share is spread over many tasks.  Every
block gets a radix tree: nodes grow from 4 over 16 and 48 to 256 children, and a
stretch of bytes without a branch is one node.  Only depths that are whole turns
become nodes of the result.

Blocks know the last path before them and the first one after them.  So each
prefix is counted as new in one block only, and whatever is summed over a block
can be added up over all blocks.  Only nodes on a block's edges occur in several
blocks and are merged by a grouping.

Defined results for odd input: null role or text reads as empty; rows without a
turn number come first; rows that share a turn number follow by their turns' ids;
rows without a conversation id are ignored; without conversations there are no
nodes.  One path meets in one task: 20 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.columns import stored
from reelscope.session import fresh_dir

TURN_BYTES = 16
BLOCK_TURNS = 100_000
CHUNK_BITS = 16
_WORD = r"[^\x20\x09-\x0D]+"


class PrefixTree(NamedTuple):
    """``nodes``: one row per distinct prefix; ``ends``: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


class SortedChildren:
    """Up to 4, then up to 16 children: their bytes in order, and the nodes beside them."""

    def __init__(self, room: int = 4):
        self.room, self.bytes, self.nodes = room, bytearray(), []

    def get(self, byte: int):
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node):
        at = self.bytes.find(byte)
        if at >= 0:
            self.nodes[at] = node
            return self
        if len(self.nodes) == 16:
            return IndexedChildren(self).put(byte, node)
        if len(self.nodes) == self.room:
            self.room = 16
        at = sum(b < byte for b in self.bytes)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def __iter__(self):
        return iter(self.nodes)


class IndexedChildren:
    """Up to 48 children: a table from byte to place, and the nodes in order of arrival."""

    def __init__(self, smaller: SortedChildren):
        self.places, self.nodes = bytearray(b"\xff" * 256), []
        for byte, node in zip(smaller.bytes, smaller.nodes):
            self.put(byte, node)

    def get(self, byte: int):
        place = self.places[byte]
        return self.nodes[place] if place != 255 else None

    def put(self, byte: int, node):
        place = self.places[byte]
        if place != 255:
            self.nodes[place] = node
        elif len(self.nodes) == 48:
            return DirectChildren(self).put(byte, node)
        else:
            self.places[byte] = len(self.nodes)
            self.nodes.append(node)
        return self

    def __iter__(self):
        return (self.nodes[place] for place in self.places if place != 255)


class DirectChildren:
    """Up to 256 children: one slot per byte."""

    def __init__(self, smaller: IndexedChildren):
        self.slots = [smaller.get(byte) for byte in range(256)]

    def get(self, byte: int):
        return self.slots[byte]

    def put(self, byte: int, node):
        self.slots[byte] = node
        return self

    def __iter__(self):
        return (node for node in self.slots if node is not None)


def shared_length(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """A branch or an end: ``skip`` are the bytes without a branch before it, ``path`` any path through it."""

    __slots__ = ("skip", "path", "ends", "children")

    def __init__(self, skip: bytes, path: int):
        self.skip, self.path, self.ends, self.children = skip, path, False, SortedChildren()


class RadixTree:
    """Adaptive radix tree over byte strings, given by their places in ``paths``."""

    def __init__(self, paths: list[bytes]):
        self.paths, self.root = paths, Node(b"", 0)
        for place in range(len(paths)):
            self._insert(place)

    def _insert(self, place: int) -> None:
        path, node, parent, at = self.paths[place], self.root, None, 0
        while True:
            if not path.startswith(node.skip, at):
                common = shared_length(path[at : at + len(node.skip)], node.skip)
                upper = Node(node.skip[:common], place)
                upper.children = upper.children.put(node.skip[common], node)
                node.skip = node.skip[common + 1 :]
                parent.children = parent.children.put(path[at - 1], upper)
                node = upper
            at += len(node.skip)
            if at == len(path):
                node.path, node.ends = place, True
                return
            child = node.children.get(path[at])
            if child is None:
                child = Node(path[at + 1 :], place)
                child.ends = True
                node.children = node.children.put(path[at], child)
                return
            node, parent, at = child, node, at + 1


NODE_COLUMNS = {"node": pa.string(), "parent": pa.string(), "depth": pa.int64(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(),
                "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(),
                "open": pa.bool_(), "below_open": pa.bool_()}
NODE_SCHEMA = ("node string, parent string, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
               "n_leaves bigint, saved_tokens bigint, open boolean, below_open boolean")


def block_nodes(paths: list[bytes], copies: list[int], convs: list[int], words: list[list[int]],
                before: bytes | None, after: bytes | None) -> dict[str, list]:
    """Turn-aligned nodes of a sorted block of paths, parents first, as columns.

    ``copies`` and ``convs`` are the number of conversations with each path and
    the least of them.  An ``open`` node also lies on the neighbouring path
    ``before`` or ``after``, so its numbers are only this block's share.
    """
    tree = RadixTree(paths)
    order, members = [(tree.root, -1)], {}
    for at, (node, _) in enumerate(order):
        order.extend((child, at) for child in node.children)
    counts, least = [0] * len(order), [None] * len(order)
    for at in range(len(order) - 1, -1, -1):
        node, parent = order[at]
        if node.ends:
            counts[at] += copies[node.path]
            least[at] = convs[node.path] if least[at] is None else min(least[at], convs[node.path])
        if parent >= 0:
            counts[parent] += counts[at]
            least[parent] = least[at] if least[parent] is None else min(least[parent], least[at])
        members[id(node)] = (counts[at], least[at])

    rows = {name: [] for name in NODE_COLUMNS}
    upper, gains = [], []

    def emit(depth: int, parent: int, digest, node: Node) -> int:
        n, conv = members[id(node)]
        rows["node"].append(digest.hexdigest())
        rows["parent"].append(rows["node"][parent] if parent >= 0 else None)
        rows["depth"].append(depth)
        rows["conv_id"].append(conv)
        rows["parent_conv_id"].append(rows["conv_id"][parent] if parent >= 0 else None)
        rows["n_convs"].append(n)
        upper.append(parent)
        gains.append(words[node.path][depth - 1] if depth else 0)
        return len(upper) - 1

    # Depth first and in byte order, so the first path's nodes come first and the last path's end comes last.
    start = hashlib.md5(b"")
    todo = [(child, 1, 0, start) for child in reversed(list(tree.root.children))]
    emit(0, -1, start, tree.root)
    while todo:
        node, at, row, digest = todo.pop()
        end = at + len(node.skip)
        path = paths[node.path]
        for depth in range((at - 1) // TURN_BYTES + 1, end // TURN_BYTES + 1):
            digest = digest.copy()
            digest.update(path[(depth - 1) * TURN_BYTES : depth * TURN_BYTES])
            row = emit(depth, row, digest, node)
        todo.extend((child, end + 1, row, digest) for child in reversed(list(node.children)))

    size = len(upper)
    known = shared_length(before, paths[0]) // TURN_BYTES + 1 if before is not None else 0
    is_open = [row < known for row in range(size)]
    row, extended = size - 1, False
    if after is not None:
        shared = shared_length(after, paths[-1]) // TURN_BYTES
        extended = shared == rows["depth"][row]
        while row >= 0:
            is_open[row] = is_open[row] or rows["depth"][row] <= shared
            row = upper[row]
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    inner = [False] * size
    for row in range(size - 1, -1, -1):
        new = row >= known
        if not inner[row] and not (extended and row == size - 1):
            leaves[row] += 1
        saved[row] += (rows["n_convs"][row] - new) * gains[row]
        parent = upper[row]
        if parent >= 0:
            inner[parent] = True
            children[parent] += new
            leaves[parent] += leaves[row]
            saved[parent] += saved[row]
    rows |= {"n_children": children, "n_leaves": leaves, "saved_tokens": saved, "open": is_open,
             "below_open": [parent >= 0 and is_open[parent] for parent in upper]}
    return rows


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, words``: the turns' ids in order, and the number of words of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * TURN_BYTES)
    turn = F.struct(F.col("turn"), turn_id.alias("id"), F.regexp_count(text, F.lit(_WORD)).alias("words"))
    # Nulls sort first.
    found = turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        every = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
        found = every.join(found, "conv_id", "left")
    listed = found.select("conv_id", F.coalesce("turns", F.array().cast(found.schema["turns"].dataType)).alias("turns"))
    return listed.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("path"), F.col("turns.words").alias("words"))


def path_blocks(paths: DataFrame, block_turns: int) -> DataFrame:
    """Distinct paths in order, ``block_turns`` turns to a row, as ``part, block, first, last`` and lists."""
    def work(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = 0
        held: list[pa.RecordBatch] = []

        def pack(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            path = rows.column("path")
            lists = [pa.array([rows.column(name).to_pylist()], pa.list_(rows.schema.field(name).type)) for name in ("path", "copies", "conv_id", "words")]
            return pa.RecordBatch.from_arrays(
                [pa.array([rows.column("part")[0].as_py()], pa.int32()), pa.array([block], pa.int64()),
                 pa.array([path[0].as_py()], pa.binary()), pa.array([path[-1].as_py()], pa.binary()), *lists],
                names=["part", "block", "first", "last", "paths", "copies", "convs", "words"])

        turns = 0
        for part in parts:
            start = 0
            for row, size in enumerate(part.column("size").to_pylist()):
                turns += size + 1
                if turns >= block_turns:
                    held.append(part.slice(start, row + 1 - start))
                    yield pack(pa.Table.from_batches(held))
                    held, start, turns, block = [], row + 1, 0, block + 1
            if start < part.num_rows:
                held.append(part.slice(start))
        if held:
            yield pack(pa.Table.from_batches(held))

    distinct = paths.groupBy("path").agg(F.count(F.lit(1)).alias("copies"), F.min("conv_id").cast("bigint").alias("conv_id"), F.any_value("words").alias("words"))
    ordered = distinct.repartitionByRange("path").sortWithinPartitions("path")
    return ordered.select("path", "copies", "conv_id", "words", F.size("words").alias("size"), F.spark_partition_id().alias("part")).mapInArrow(
        work, "part int, block bigint, first binary, last binary, paths array<binary>, copies array<bigint>, convs array<bigint>, words array<array<int>>")


def build_prefix_tree(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None,
                      block_turns: int = BLOCK_TURNS) -> PrefixTree:
    """Prefix tree of ``(conv_id, turn, role, text)`` rows.

    ``conversations`` names every ``conv_id``, for those that may have no turns.
    Nodes: ``node`` (digest of the path), ``depth``, ``conv_id`` (least member),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens``, the words below and at the node that need not be read again
    when each prefix is read once.
    """
    folder = fresh_dir(spark, "prefix-tree")
    paths = stored(conversation_paths(turns, conversations), f"{folder}/paths")
    blocks = stored(path_blocks(paths, block_turns), f"{folder}/blocks")
    # One short row per block, far fewer than conversations.
    in_order = Window.orderBy("part", "block")
    edges = blocks.select("part", "block", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))

    def work(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                found = block_nodes(row["paths"], row["copies"], row["convs"], row["words"], row["before"], row["after"])
                size = len(found["node"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * size, pa.int32()), pa.array([row["block"]] * size, pa.int64()),
                     *(pa.array(found[name], kind) for name, kind in NODE_COLUMNS.items())], names=["part", "block", *NODE_COLUMNS])

    grown = stored(blocks.drop("first", "last").join(edges, ["part", "block"]).mapInArrow(work, f"part int, block bigint, {NODE_SCHEMA}"), f"{folder}/nodes")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = stored(grown.where("open").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums), f"{folder}/shared")
    columns = ["node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    whole = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Keyed by block and parent, so the many nodes below a common turn do not meet in one task.
    in_block = grown.where("open").select("part", "block", F.col("node").alias("parent")).join(whole, "parent")
    closed = grown.where("NOT open")
    nodes = closed.where("NOT below_open").select(columns).unionByName(
        closed.where("below_open").drop("parent_conv_id").join(in_block, ["part", "block", "parent"]).select(columns)).unionByName(
        shared.join(whole, "parent", "left").select(columns))
    return PrefixTree(nodes, paths.select("conv_id", F.md5("path").alias("node")))


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the digest of the ids that end at a node, ascending and comma-joined.

    Ids are joined in chunks first; the chunks of a node then stream through one
    hash, so a node where very many conversations end needs no memory for them.
    """
    def work(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for part in parts:
            done = []
            for node, ids in zip(part.column("node").to_pylist(), part.column("ids").to_pylist()):
                if node == at:
                    digest.update(b",")
                else:
                    if at is not None:
                        done.append((at, digest.hexdigest()))
                    at, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], names=["node", "ends_sha256"])
        if at is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    chunk = F.shiftright(F.col("conv_id").cast("bigint"), CHUNK_BITS)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    chunks = ends.groupBy("node", chunk.alias("chunk")).agg(ids.alias("ids"))
    return chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids").mapInArrow(work, "node string, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix tree, with a digest of the conversations that end there."""
    tree = build_prefix_tree(turns.sparkSession, turns, conversations)
    nodes = tree.nodes.join(end_digests(tree.ends), "node", "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"), "node")
