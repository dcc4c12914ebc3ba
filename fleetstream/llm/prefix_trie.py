"""The trie of shared beginnings of conversations, from ranges of them in sorted order."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.session import cut_lineage

#: Turns of neighbouring conversations that are searched together, about.
BLOCK_TURNS = 100_000
#: Bytes of a node's name, which is a hash of all turns up to it.
NAME = 16
_SORTED = "conv_id long, path binary, words array<long>"
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, first_end long, ends string, open boolean, "
          f"head struct<{_SORTED}>, tail struct<{_SORTED}>")


def _paths(conversations: pa.Array) -> pa.Array:
    """The names of all nodes that a conversation passes, joined, and the number of words of each turn."""
    paths, words = [], []
    for turns in conversations:
        name, path, counts = b"", [], []
        for turn in turns.as_py() or []:
            role, text = (((turn or {}).get(k) or "").encode("utf-8") for k in ("role", "text"))
            name = xxhash.xxh3_128_digest(name + xxhash.xxh3_128_digest(role) + xxhash.xxh3_128_digest(text))
            path.append(name)
            counts.append(len(text.split()))
        paths.append(b"".join(path))
        words.append(counts)
    return pa.StructArray.from_arrays([pa.array(paths, pa.binary()), pa.array(words, pa.list_(pa.int64()))],
                                      ["path", "words"])


def _common_turns(a: bytes, b: bytes) -> int:
    """Turns that two paths share from the start; where names are equal, so are all turns before."""
    return bisect_left(range(min(len(a), len(b)) // NAME), True,
                       key=lambda i: a[i * NAME:(i + 1) * NAME] != b[i * NAME:(i + 1) * NAME])


class RangeMinimum:
    """Sparse table: row k holds the minimum of each run of 2**k values."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 ** len(self.rows) <= len(values):
            half = 2 ** (len(self.rows) - 1)
            self.rows.append(np.minimum(self.rows[-1][:-half], self.rows[-1][half:]))

    def over(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Minimum of values[start:stop], which holds at least one."""
        level = np.frexp(stop - start)[1] - 1
        out = np.empty(len(start), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.rows[k][start[at]], self.rows[k][stop[at] - 2**k])
        return out

    def reach(self, place: np.ndarray, least: np.ndarray, forward: bool) -> np.ndarray:
        """How many values in a row, from values[place] on or right before it, are at least ``least``."""
        count = np.zeros(len(place), np.int64)
        for k in reversed(range(len(self.rows))):
            row = self.rows[k]
            start = place + count if forward else place - count - 2**k
            inside = (start >= 0) & (start < len(row))
            if len(row):
                count += np.where(inside & (row[np.where(inside, start, 0)] >= least), 2**k, 0)
        return count


def _nodes(block: pa.Table) -> dict[str, np.ndarray | list]:
    """The nodes of neighbouring conversations in path order, as far as these tell."""
    conv_id, paths = block["conv_id"].to_numpy(), block["path"].to_pylist()
    size = len(paths)
    depth = np.array([len(p) // NAME for p in paths])
    common = np.array([_common_turns(a, b) for a, b in zip(paths, paths[1:])], np.int64)

    # Candidates: every beginning of every conversation, the one without turns included.
    start = np.concatenate([[0], np.cumsum(depth + 1)])
    own = np.repeat(np.arange(size), depth + 1)
    at = np.arange(start[-1]) - start[own]
    names = np.zeros((len(own), NAME), np.uint8)
    names[at > 0] = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, NAME)
    words = np.zeros(len(own), np.int64)
    words[at > 0] = pc.list_flatten(block["words"]).to_numpy()
    words = np.cumsum(words)
    words -= words[start[own]]  # words up to this turn

    shared = RangeMinimum(common)
    first, last = own - shared.reach(own, at, False), own + shared.reach(own, at, True)
    smallest = RangeMinimum(conv_id).over(first, last + 1)
    kept = np.flatnonzero(first == own)  # one of its conversations speaks for a node
    below = kept[at[kept] > 0]
    children = np.bincount(start[first[below - 1]] + at[below] - 1, minlength=len(own))
    leaves = np.concatenate([[0], np.cumsum(np.append(common, -1) < depth)])
    # Two neighbours save the words that they share; what lies above a node is not in its subtree.
    saved = np.concatenate([[0], np.cumsum(words[start[1:-1] + common])])
    above = np.where(at > 0, words[np.arange(len(own)) - 1], 0)

    new_path = np.flatnonzero(np.append(common < np.maximum(depth[1:], depth[:-1]), True)) + 1
    run_end = new_path[np.searchsorted(new_path, np.arange(size), side="right")]
    first_end, ends = [], []
    for i, d in zip(own[kept].tolist(), at[kept].tolist()):
        ids = conv_id[i:run_end[i]].tolist() if depth[i] == d else []
        first_end.append(ids[0] if ids else None)
        ends.append(",".join(map(str, ids)))
    a, b, d = first[kept], last[kept], at[kept]
    return {"node": [n.tobytes() for n in names[kept]],
            "parent": [names[k - 1].tobytes() if at[k] else None for k in kept.tolist()],
            "depth": d, "conv_id": smallest[kept],
            "parent_conv_id": [p if n else None for p, n in zip(smallest[kept - 1].tolist(), d.tolist())],
            "n_convs": b - a + 1, "n_children": children[kept], "n_leaves": leaves[b + 1] - leaves[a],
            "saved_tokens": saved[b] - saved[a] - (b - a) * above[kept],
            "first_end": first_end, "ends": ends, "open": (a == 0) | (b == size - 1)}


def _batch(nodes: dict, edges: dict[str, list]) -> pa.RecordBatch:
    edge = pa.struct([("conv_id", pa.int64()), ("path", pa.binary()), ("words", pa.list_(pa.int64()))])
    columns = {"node": pa.array(nodes["node"], pa.binary()), "parent": pa.array(nodes["parent"], pa.binary())}
    columns |= {k: pa.array(nodes[k], pa.int64()) for k in ("depth", "conv_id", "parent_conv_id", *_SUMS, "first_end")}
    columns |= {"ends": pa.array(nodes["ends"], pa.string()), "open": pa.array(nodes["open"], pa.bool_())}
    return pa.record_batch(columns | {k: pa.array(v, edge) for k, v in edges.items()})


def _block_nodes(block_turns: int):
    def result(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.Table.from_batches(held)
        nodes = _nodes(block)
        rest = [None] * (len(nodes["node"]) - 1)  # the first row is the node without turns
        return _batch(nodes, {"head": block.slice(0, 1).to_pylist() + rest,
                              "tail": block.slice(block.num_rows - 1).to_pylist() + rest})

    def over_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        turns = 0
        for batch in batches:
            held.append(batch)
            turns += batch.num_rows + len(pc.list_flatten(batch["words"]))
            if turns >= block_turns:
                yield result(held)
                held, turns = [], 0
        if any(b.num_rows for b in held):
            yield result(held)

    return over_partition


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbours in different blocks have together beyond what each has alone."""
    for batch in batches:
        for pair in batch.to_pylist():
            schema = pa.schema([("conv_id", pa.int64()), ("path", pa.binary()), ("words", pa.list_(pa.int64()))])
            for sign, rows in ((1, [pair["tail"], pair["head"]]), (-1, [pair["tail"]]), (-1, [pair["head"]])):
                nodes = _nodes(pa.Table.from_pylist(rows, schema))
                count = len(nodes["node"])
                nodes |= {k: sign * nodes[k] for k in _SUMS} | {"first_end": [None] * count, "ends": [None] * count}
                yield _batch(nodes, {"head": [None] * count, "tail": [None] * count})


def _joined_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all pieces of each node, which follow one another, with commas between."""
    node, total = None, hashlib.sha256()
    for batch in batches:
        done = []
        for name, piece in zip(batch["node"].to_pylist(), batch["ends"]):
            if name == node:
                total.update(b",")
            else:
                if node is not None:
                    done.append((node, total.hexdigest()))
                node, total = name, hashlib.sha256()
            total.update(piece.as_py().encode())
        yield pa.record_batch({"node": pa.array([n for n, _ in done], pa.binary()),
                               "ends_sha256": pa.array([h for _, h in done], pa.string())})
    if node is not None:
        yield pa.record_batch({"node": pa.array([node], pa.binary()), "ends_sha256": [total.hexdigest()]})


def prefix_nodes(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns",
                 block_turns: int = BLOCK_TURNS) -> DataFrame:
    """All distinct beginnings of conversations as a trie, with what each of them saves if stored once.

    ``turns`` lists the turns of a conversation in order, as structs with ``role`` and ``text``; null
    counts as empty in both, and a null list as no turns. ``conv_id`` is unique. Returns per node
    (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256): the
    smallest id of its members and its parent's, how many members, children and childless nodes
    below it it has, the words of repeated turns in its subtree, and a hash of the ids of the
    conversations that end there. No conversations give no nodes.

    Conversations are sorted over the cluster by their turns. In blocks of that order, a node
    is a range, found by binary search on the numbers of turns that neighbours share.
    Nodes that reach the edge of a block are added up over the blocks; they are few.
    """
    paths = conversations.select(F.col(conv_id).cast("long").alias("conv_id"),
                                 F.arrow_udf(_paths, "path binary, words array<long>")(turns).alias("p"))
    paths = cut_lineage(paths.select("conv_id", "p.path", "p.words"), "conversation-paths")
    order = ["path", "conv_id"]
    blocks = cut_lineage(paths.repartitionByRange(*order).sortWithinPartitions(*order)
                         .mapInArrow(_block_nodes(block_turns), _NODES), "trie-blocks")

    # One row per block.
    edges = blocks.where("depth = 0").select("head", F.lag("tail").over(
        Window.orderBy("head.path", "head.conv_id")).alias("tail")).where("tail IS NOT NULL")
    parts = blocks.where("open").unionByName(edges.mapInArrow(_seams, _NODES))
    pieces = blocks.where("open AND first_end IS NOT NULL").select("node", "first_end", "ends")
    hashes = (pieces.repartition("node").sortWithinPartitions("node", "first_end")
              .mapInArrow(_joined_hashes, "node binary, ends_sha256 string"))
    merged = parts.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _SUMS]).join(hashes, "node", "left")
    merged = cut_lineage(merged.withColumn("parent_conv_id", F.lit(None).cast("long")), "trie-seams")

    columns = ["parent", "conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    nodes = blocks.where("NOT open").withColumn("ends_sha256", F.sha2("ends", 256)).select(columns).unionByName(
        merged.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).select(columns))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("_whole"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("_whole", "parent_conv_id").alias("parent_conv_id"), *_SUMS, "ends_sha256")
