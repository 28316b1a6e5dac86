"""A prefix trie of conversations: which of them begin alike, and what computing shared turns once saves.

A turn enters as a digest, and a sequence of turns as the chained digest of all of them, so sequences
of any length are compared at once. Each task inserts batches of conversations into a z-fast trie, a
compacted trie whose nodes are found by hash: a node is filed under the digest at the two-fattest
depth of its edge, the one divisible by the highest power of two. A binary search over such depths finds where a
conversation leaves the trie in a logarithm of its turns. The edges are then expanded into one row per
depth, and rows of the same node from all batches are added up.

Sums over subtrees need no walk through the trie: a node's subtree holds exactly the rest of its
members' turns, and each distinct turn in it belongs to the smallest member that passes there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.common import cut

WIDTH = 16
ROOT = bytes(WIDTH)
# Turns that a batch inserts into one trie before its nodes are written out.
BATCH_TURNS = 200_000
NOTHING = hashlib.sha256().hexdigest()


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


def at(path: bytes, depth: int) -> bytes:
    """Digest of the first ``depth`` turns."""
    return path[WIDTH * depth:WIDTH * (depth + 1)]


class Node:
    """The end of an edge that begins below ``above``; ``path`` and ``sizes`` are those of a conversation through it."""

    __slots__ = ("above", "path", "sizes", "end", "sums", "owner")

    def __init__(self, above: Node | None, path: bytes, sizes: np.ndarray, end: int) -> None:
        self.above, self.path, self.sizes, self.end = above, path, sizes, end
        self.sums, self.owner = (0, 0), None


class ZFastTrie:
    def __init__(self) -> None:
        self.root = Node(None, ROOT, np.zeros(0, np.int64), 0)
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}
        self.turns = 0

    def locate(self, path: bytes, length: int) -> Node:
        """The deepest node whose turns all begin the sequence, by fat binary search."""
        node, low, high = self.root, 0, length
        while low < high:
            depth = fattest(low, high)
            met = self.handles.get(at(path, depth))
            if met is not None and met.end <= length and at(path, met.end) == at(met.path, met.end):
                node, low = met, met.end
            else:
                high = depth - 1
        return node

    def _file(self, node: Node) -> None:
        self.edges[at(node.path, node.above.end + 1)] = node
        self.handles[at(node.path, fattest(node.above.end, node.end))] = node

    def _split(self, node: Node, depth: int) -> Node:
        """A new node in the edge above ``node``."""
        middle = Node(node.above, node.path, node.sizes, depth)
        del self.handles[at(node.path, fattest(node.above.end, node.end))]
        node.above = middle
        self._file(middle)
        self._file(node)
        return middle

    def insert(self, path: bytes, sizes: np.ndarray, owner: tuple[int, int], sums: tuple[int, int]) -> None:
        """Add a conversation's sums where it ends."""
        length = len(path) // WIDTH - 1
        self.turns += length + 1
        node = self.locate(path, length)
        if node.end < length:
            below = self.edges.get(at(path, node.end + 1))
            if below is not None:
                low, high = node.end + 1, min(length, below.end)
                while low < high:
                    middle = (low + high + 1) // 2
                    low, high = (middle, high) if at(path, middle) == at(below.path, middle) else (low, middle - 1)
                node = self._split(below, low)
            if node.end < length:
                node = Node(node, path, sizes, length)
                self._file(node)
        node.sums = (node.sums[0] + sums[0], node.sums[1] + sums[1])
        node.owner = owner if node.owner is None else min(node.owner, owner)

    def expanded(self) -> pa.RecordBatch:
        """One row per depth of every edge, with the sums and the least owner of all below it."""
        nodes = sorted(self.edges.values(), key=lambda n: -n.end)
        for node in nodes:
            above = node.above
            above.sums = (above.sums[0] + node.sums[0], above.sums[1] + node.sums[1])
            above.owner = node.owner if above.owner is None else min(above.owner, node.owner)
        edges = [(self.root, -1)] + [(n, n.above.end) for n in nodes]
        count = np.array([n.end - start for n, start in edges])
        total = [np.r_[0, np.cumsum(n.sizes[:n.end])] for n, _ in edges]
        before = np.concatenate([[0], *(t[start:n.end] for t, (n, start) in zip(total[1:], edges[1:]))])
        size = np.concatenate([[0], *(n.sizes[start:n.end] for n, start in edges[1:])])
        own = b"".join(n.path[WIDTH * (start + 1):WIDTH * (n.end + 1)] for n, start in edges)
        above = ROOT + b"".join(n.path[WIDTH * start:WIDTH * n.end] for n, start in edges[1:])
        digests = [pa.FixedSizeBinaryArray.from_buffers(pa.binary(WIDTH), int(count.sum()), [None, pa.py_buffer(b)]).cast(pa.binary())
                   for b in (own, above)]
        spread = lambda values: pa.array(np.repeat(np.array(values, np.int64), count))
        depth = np.concatenate([np.arange(start + 1, n.end + 1) for n, start in edges])
        return pa.RecordBatch.from_arrays(
            [*digests, pa.array(depth), pa.array(size.astype(np.int64)), pa.array(before.astype(np.int64)),
             spread([n.sums[0] for n, _ in edges]), spread([n.sums[1] for n, _ in edges]),
             spread([n.owner[0] for n, _ in edges]), spread([n.owner[1] for n, _ in edges])],
            ["node", "above", "depth", "size", "before", "first", "second", "owner", "value"])


def _nodes(conversations: DataFrame) -> DataFrame:
    """Trie of rows (conv, path, sizes, first, second, value): per node its place and the sums over its members.

    ``owner`` is the smallest member and ``value`` what it brought.
    """
    def inserted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ZFastTrie()
        for batch in batches:
            conv, first, second, value = (batch.column(k).to_pylist() for k in (0, 3, 4, 5))
            for k in range(len(batch)):
                sizes = np.frombuffer(batch.column(2)[k].as_buffer(), np.int64)
                trie.insert(batch.column(1)[k].as_py(), sizes, (conv[k], value[k]), (first[k], second[k]))
                if trie.turns >= BATCH_TURNS:
                    yield trie.expanded()
                    trie = ZFastTrie()
        if trie.turns:
            yield trie.expanded()

    rows = conversations.select("conv", "path", "sizes", "first", "second", "value").mapInArrow(
        inserted, "node binary, above binary, depth long, size long, before long, first long, second long, owner long, value long")
    return (rows.groupBy("node").agg(
                *(F.min(c).alias(c) for c in ("above", "depth", "size", "before")), F.sum("first").alias("first"),
                F.sum("second").alias("second"), F.min(F.struct("owner", "value")).alias("least"))
            .select("node", "above", "depth", "size", "before", "first", "second", "least.*"))


def _sequences(turns: DataFrame) -> DataFrame:
    """Per conversation the chained digests of its turns, from the root on, and the turns' UTF-8 sizes."""
    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, path, sizes, done = None, ROOT, [ROOT], [], []

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.int64(), pa.binary(), pa.binary(), pa.int64()))],
                                              ["conv", "path", "sizes", "total"])

        def end() -> None:
            if current is not None:
                done.append((current, b"".join(path), np.array(sizes, np.int64).tobytes(), sum(sizes)))

        for batch in batches:
            for conv, turn, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if conv != current:
                    end()
                    current, digest, path, sizes = conv, ROOT, [ROOT], []
                if turn is not None:
                    digest = hashlib.blake2b(digest + turn, digest_size=WIDTH).digest()
                    path.append(digest)
                    sizes.append(size)
            yield rows()
            done = []
        end()
        yield rows()

    return (turns.repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "digest")
            .select("conv", "digest", "size").mapInArrow(chained, "conv long, path binary, sizes binary, total long"))


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 per node of its members' ids in ascending order, streamed."""
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            node, conv = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            starts = [k for k in range(len(node)) if k == 0 or node[k] != node[k - 1]]
            done = []
            for a, b in zip(starts, [*starts[1:], len(node)]):
                ids = ",".join(map(str, conv[a:b])).encode()
                if node[a] == current:
                    state.update(b"," + ids)
                else:
                    done += [(current, state.hexdigest())] if state else []
                    current, state = node[a], hashlib.sha256(ids)
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends"])

    return (ends.repartition("node").sortWithinPartitions("node", "conv").mapInArrow(digested, "node binary, ends string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; equal places are ordered by content. Null roles and texts are
    empty. ``conversations`` (conv_id) adds conversations that may have no turns; these are members of
    the root alone. Rows without conv_id belong to no conversation and are left out. Without any
    conversation the trie is empty. Other columns are not read. A conversation's digests, 24 bytes a
    turn, must fit a task; its texts are only digested.

    A node is named by its smallest member (``conv_id``) and ``depth``. Of each node: its parent's
    ``conv_id``, members, children, leaves in its subtree (itself, if it has no children), the text
    bytes saved in its subtree if every distinct turn is kept once, and the SHA-256 of the decimal ids,
    ascending and comma-joined, of those members that end there.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), "turn",
        F.unhex(F.md5(F.concat(F.length(text("role")).cast("string"), F.lit(":"), text("role"), text("text")))).alias("digest"),
        F.octet_length(text("text")).cast("long").alias("size"))
    if conversations is not None:
        bare = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv"))
        rows = rows.unionByName(bare.distinct(), allowMissingColumns=True)
    sequences = cut(_sequences(rows))
    once = F.lit(1).cast("long")
    nodes = _nodes(sequences.select("conv", "path", "sizes", once.alias("first"), F.col("total").alias("second"), F.col("total").alias("value")))
    children = nodes.where("depth > 0").groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = cut(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    # What each conversation is the smallest member of: text bytes, and whether it ends in a leaf.
    owned = nodes.groupBy(F.col("owner").alias("conv")).agg(
        F.sum("size").alias("own"), F.count(F.when(F.col("n_children") == 0, 1)).alias("leaf"))
    below = _nodes(sequences.join(owned, "conv", "left").select(
        "conv", "path", "sizes", F.coalesce("own", F.lit(0)).alias("first"), F.coalesce("leaf", F.lit(0)).alias("second"),
        F.coalesce("own", F.lit(0)).alias("value")))
    below = below.select("node", F.col("first").alias("own"), F.col("second").alias("n_leaves"), F.col("value").alias("owner_own"))
    ends = _digests_of_ends(sequences.select(F.substring("path", -WIDTH, WIDTH).alias("node"), "conv"))
    parents = nodes.select(F.col("node").alias("above"), F.col("owner").alias("parent_conv_id"))
    # Bytes that members have from here on, less those of the distinct turns among them.
    spoken = F.col("second") - F.col("first") * F.col("before")
    distinct = F.col("own") - F.col("owner_own") + F.col("value") - F.col("before")
    return (nodes.join(below, "node").join(ends, "node", "left").join(parents, "above")
            .select(F.col("owner").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
                    F.col("first").alias("n_convs"), "n_children", "n_leaves", (spoken - distinct).alias("saved_tokens"),
                    F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256")))
