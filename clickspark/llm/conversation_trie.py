"""Prefix trie of conversations: which opening turns do how many of them share.

A node stands for a sequence of turns that opens at least one conversation.  Totals
over a node's subtree are rolled up in bands of a fixed number of levels: inside a
band every node adds to its ancestors there, which are few, and the topmost nodes of
the bands then form a smaller trie that is rolled up the same way.  So neither the
rows per node nor the number of passes follow the length of the conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.llm.tables import materialize

HEIGHT = 16
#: Conversation ids that are joined into one piece before they are hashed in order.
IDS_PER_PIECE = 512

#: Odd multipliers of the two halves of a prefix's key.
BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
ROOT = bytes(16)
_WORD = 2**64


def _powers(exponent: int) -> np.ndarray:
    return np.array([pow(int(base), exponent, _WORD) for base in BASES], np.uint64)


def _continue(count: int, key: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Keys of prefixes whose first ``count`` turns have ``key`` and whose other turns alone have ``later``."""
    return key + _powers(count) * later


def _keys_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depth and key of every prefix, from turns that are sorted by conversation and turn.

    A key is the sum of each turn's digest times a power given by its place, so the
    key of a conversation that began in an earlier partition can be completed later.
    """
    from pyspark import TaskContext

    part, open_id, count, key = TaskContext.get().partitionId(), None, 0, np.zeros(2, np.uint64)
    for batch in batches:
        ids = batch.column("conv_id").to_numpy()
        if not len(ids):
            continue
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(ids))))
        depth = np.arange(len(ids)) - starts[run] + 1
        digests = np.frombuffer(b"".join(batch.column("digest").to_pylist()), np.uint64).reshape(-1, 2)
        powers = np.cumprod(np.broadcast_to(BASES, (int(depth.max()), 2)), axis=0, dtype=np.uint64)
        sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(digests * powers[depth - 1], axis=0, dtype=np.uint64)])
        after, before = sums[1:] - sums[starts[run]], sums[:-1] - sums[starts[run]]
        if ids[0] == open_id:
            first = run == 0
            after[first], before[first] = _continue(count, key, after[first]), _continue(count, key, before[first])
            depth[first] += count
        open_id, count, key = ids[-1], int(depth[-1]), after[-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(ids), part, np.int32)), batch.column("conv_id"), pa.array(depth),
             pa.array([k.tobytes() for k in after], pa.binary()), pa.array([k.tobytes() for k in before], pa.binary()),
             batch.column("n_bytes")], ["part", "conv_id", "depth", "node", "parent", "n_bytes"])


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: the node it ends at, that node's parent, and the bytes of its text.

    A conversation of any length may be spread over several tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    digest = F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")))
    schema = "part int, conv_id long, depth long, node binary, parent binary, n_bytes long"
    rows = materialize(
        turns.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("conv_id", digest.alias("digest"), F.octet_length("text").cast("long").alias("n_bytes"))
        .mapInArrow(_keys_in_order, schema), "turns")
    # One row per partition; a conversation that goes on in the next one passes its last key to it.
    ends = rows.groupBy("part").agg(F.min("conv_id").alias("first"), F.max_by(
        F.struct("conv_id", "depth", "node"), F.struct("conv_id", "depth")).alias("last")).orderBy("part").collect()
    earlier, open_id, count, key = {}, None, 0, None
    for row in ends:
        last, last_key = row["last"], np.frombuffer(row["last"]["node"], np.uint64)
        depth = last["depth"]
        if row["first"] == open_id:
            earlier[row["part"]] = (open_id, count, key)
            if last["conv_id"] == open_id:
                depth, last_key = depth + count, _continue(count, key, last_key)
        open_id, count, key = last["conv_id"], depth, last_key
    if not earlier:
        return rows.drop("part")

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, ids = batch.column("part").to_numpy(), batch.column("conv_id").to_numpy()
            depth = batch.column("depth").to_numpy().copy()
            keys = {name: np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint64).reshape(-1, 2).copy()
                    for name in ("node", "parent")}
            for k in np.unique(part):
                if int(k) in earlier:
                    conv_id, count, key = earlier[int(k)]
                    rest = (part == k) & (ids == conv_id)
                    depth[rest] += count
                    for values in keys.values():
                        values[rest] = _continue(count, key, values[rest])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(depth), *[pa.array([v.tobytes() for v in values], pa.binary())
                                                             for values in keys.values()], batch.column("n_bytes")],
                ["conv_id", "depth", "node", "parent", "n_bytes"])

    return rows.mapInArrow(complete, schema.removeprefix("part int, "))


def _with_path(rows: DataFrame, step: int, height: int) -> DataFrame:
    """Add ``path``: the ancestors, ``step`` levels apart, down from the top of the band above the node."""
    band = F.floor((F.col("depth") - 1) / (step * height))
    return (rows.groupBy("conv_id", band.alias("band"))
            .agg(F.sort_array(F.collect_list(F.struct("depth", "node", "parent", "n_bytes"))).alias("turns"))
            .select("conv_id", F.posexplode("turns").alias("at", "turn"), F.col("turns.parent").alias("parents"))
            .select("conv_id", "turn.*", F.slice("parents", F.lit(1), F.col("at") + 1).alias("path")))


def _subtree_sums(rows: DataFrame, own: DataFrame, deepest: int, height: int, step: int = 1) -> DataFrame:
    """Sum ``leaves`` and ``saved`` over the subtree of each node whose depth is a multiple of ``step``.

    ``rows`` has one row per conversation and such node, with its ``path``.
    """
    def total(values: DataFrame) -> DataFrame:
        return values.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))

    paths = rows.groupBy("node").agg(F.first("depth").alias("depth"), F.first("path").alias("path"))
    paths = materialize(paths, "trie-paths")
    top = F.col("depth") % (step * height) == 0
    inner = own.join(paths.where(~top), "node")
    sums = materialize(total(own.select("node", "leaves", "saved").unionAll(
        inner.select(F.explode("path").alias("node"), "leaves", "saved"))), "band-sums")
    if deepest < step * height:
        return sums
    tops = paths.where(top)
    is_top = sums.join(tops.select("node"), "node", "left_semi").unionAll(sums.where(F.col("node") == F.lit(ROOT)))
    above = _with_path(rows.where(top).withColumn("parent", F.col("path")[0]).drop("path"), step * height, height)
    whole = materialize(_subtree_sums(above, is_top, deepest, height, step * height), "top-sums")
    below = whole.join(tops, "node").select(F.explode(F.slice("path", 2, height)).alias("node"), "leaves", "saved")
    others = sums.join(whole.select("node"), "node", "left_anti")
    return whole.unionAll(total(others.unionAll(below)))


def _hash_members(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    The ids of a node are first joined in pieces, in as many tasks as they fill, so
    that only few rows remain for the task that hashes them one after another.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            out, start = [], 0
            for i in range(1, len(ids) + 1):
                if i == len(ids) or nodes[i] != nodes[start] or i - start == IDS_PER_PIECE:
                    out.append((nodes[start], ids[start], ",".join(map(str, ids[start:i]))))
                    start = i
            columns = list(zip(*out)) if out else [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.int64()),
                                              pa.array(columns[2], pa.string())], ["node", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if key == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()),
                                              pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])],
                                             ["node", "ends_sha256"])

    return (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
            .mapInArrow(pieces, "node binary, first long, ids string")
            .repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(digests, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """Nodes of the prefix trie of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may
    list more values of ``conv_id``, of conversations without turns.  Turns are
    ordered by ``turn``, null first, then by role and text; a null role or text is
    an empty one.  Repeated rows are turns of their own, and rows without a
    ``conv_id`` belong to no conversation.

    Returns one row per node.  ``conv_id`` and ``depth`` name it: the node's turns
    are the first ``depth`` ones of that conversation, the smallest that opens with
    them.  ``parent_conv_id`` names the parent in the same way and is null for the
    root.  ``n_convs`` conversations open with the node's turns, ``n_children``
    turns follow, ``n_leaves`` nodes of the subtree have no child.
    ``saved_tokens`` is what storing each text of the subtree only once saves, in
    bytes.  ``ends_sha256`` identifies the conversations that end at the node.
    Without conversations there are no nodes.
    """
    if height < 2:
        raise ValueError("height must be at least 2")
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    rows = materialize(_with_path(_prefixes(turns), 1, height), "prefixes")
    deepest = rows.agg(F.max("depth")).first()[0] or 0
    ends = rows.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        ends = ends.unionAll(silent.join(ends, "conv_id", "left_anti").select("conv_id", F.lit(ROOT).alias("node")))
    ends = materialize(ends, "conversation-ends")

    nodes = rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.first("parent").alias("parent"), F.first("n_bytes").alias("n_bytes"))
    root = (ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(F.lit(ROOT).alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs",
                    F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("n_bytes")))
    nodes = materialize(nodes.unionByName(root), "trie-nodes")
    children = (nodes.where("depth > 0").groupBy(F.col("parent").alias("node"))
                .agg(F.count("*").alias("n_children")))
    nodes = materialize(nodes.join(children, "node", "left")
                        .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-children")
    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(_subtree_sums(rows, own, deepest, height), "node")
            .join(_hash_members(ends), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                    F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
