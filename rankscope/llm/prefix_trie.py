"""The trie of conversation beginnings, by bitmaps over the conversations of each shard.

Many conversations share their first turns. Every distinct beginning is a node of the trie. A shard
holds conversations with neighbouring ids and has one bitmap for every (position, turn): the
conversations with that turn there. The walk from the root intersects a node's bitmap with those of
its next turns, which gives the children. A second walk adds up what lies below each node, and
equal nodes of different shards are merged. A node is sent once a shard, however common it is.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

SHARD_TURNS = 50_000
ROOT = b"\0" * 16

def columns(longs: str, **others: pa.DataType) -> pa.Schema:
    return pa.schema([*((name, pa.int64()) for name in longs.split()), *others.items()])


# A node in one shard: its place there, how many nodes its subtree has there and its parent's place; its
# depth and last text's size; its smallest member and their number; a digest of its turns; who ends there.
LOCAL = columns("shard at below parent depth size least members", node=pa.binary(), ends=pa.string())
SUMMED = columns("shard conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens", node=pa.binary(), ends=pa.string())
NODES = columns("conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens", ends_sha256=pa.string())


def turn_lists(turns: DataFrame) -> DataFrame:
    """One row (conv_id, turns) a conversation: its turns in order, each as (key, size).

    The key stands for role and text, null ones taken as empty; the size is the text's UTF-8 bytes.
    Turns without a number come first, and turns with equal numbers are ordered by role and key.
    Rows without a conv_id belong to no conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("turn", role.alias("role"), key.alias("key"), F.octet_length(text).cast("long").alias("size"))
    ordered = F.array_sort(F.collect_list("entry"), lambda a, b: F.when(rank(a) < rank(b), -1).when(rank(a) > rank(b), 1).otherwise(0))
    return (turns.where("conv_id is not null").select("conv_id", turn.alias("entry")).groupBy("conv_id")
            .agg(F.transform(ordered, lambda t: F.struct(t["key"].alias("key"), t["size"].alias("size"))).alias("turns")))


def rank(turn):
    """What orders the turns of a conversation; structs put nulls first."""
    return F.struct(turn["turn"], turn["role"], turn["key"])


def local_trie(ids: list[int], keys: list[list[bytes]], sizes: list[list[int]]) -> list[tuple]:
    """Nodes of one shard's trie, parents before children and each subtree in one run.

    Gives the columns of LOCAL from ``parent`` on.
    """
    postings, ended = defaultdict(int), defaultdict(int)
    for i, turns in enumerate(keys):
        bit = 1 << i
        ended[len(turns)] |= bit
        for at in enumerate(turns):
            postings[at] |= bit
    nodes, stack = [], [(-1, ROOT, 0, (1 << len(ids)) - 1)]
    while stack:
        parent, node, depth, members = stack.pop()
        first = (members & -members).bit_length() - 1
        here, at = members & ended[depth], len(nodes)
        ends = []
        while here:
            ends.append(str(ids[(low := here & -here).bit_length() - 1]))
            here ^= low
        nodes.append((parent, depth, sizes[first][depth - 1] if depth else 0, ids[first], members.bit_count(), node, ",".join(ends)))
        rest = members & ~ended[depth]
        while rest:
            turn = keys[(rest & -rest).bit_length() - 1][depth]
            child = members & postings[depth, turn]
            stack.append((at, hashlib.blake2b(node + turn, digest_size=16).digest(), depth + 1, child))
            rest &= ~child
    return nodes


def shard_tries(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of every shard's own trie, with columns LOCAL."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            turns = [t or [] for t in batch.column(1).to_pylist()]
            starts = np.cumsum([0, *map(len, turns)])
            row = 0
            while row < len(ids):
                end = max(row + 1, int(np.searchsorted(starts, starts[row] + shard_turns, "right")) - 1)
                parent, *rest = zip(*local_trie(ids[row:end], [[t["key"] for t in c] for c in turns[row:end]],
                                                [[t["size"] for t in c] for c in turns[row:end]]))
                below = [1] * len(parent)
                for at in range(len(parent) - 1, 0, -1):
                    below[parent[at]] += below[at]
                found = [[ids[row]] * len(parent), range(len(parent)), below, parent, *rest]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, LOCAL.types)], schema=LOCAL)
                row = end

    return (conversations.where("conv_id is not null").select("conv_id", "turns").repartitionByRange("conv_id")
            .sortWithinPartitions("conv_id").mapInArrow(run, from_arrow_schema(LOCAL)))


def with_subtrees(rows: pa.Table) -> pa.Table:
    """Each shard's part of what is added up over nodes, with columns SUMMED.

    A node counts in the shard of its smallest member only. That conversation belongs to all nodes
    above it too, so each of them has the node in its subtree there.
    """
    rows = rows.sort_by("at")
    at, below, parent, size, least, first, members = (
        rows.column(c).to_numpy() for c in ("at", "below", "parent", "size", "least", "conv_id", "n_convs"))
    owned = least == first
    leaf = owned & ~rows.column("inner").to_numpy(zero_copy_only=False)

    def subtree(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values.astype(np.int64))])
        return sums[at + below] - sums[at]

    children = np.bincount(parent[1:], owned[1:], len(at)).astype(np.int64)
    return pa.table([rows.column("shard"), first, rows.column("depth"), pa.array(first[parent], mask=parent < 0), members, children,
                     subtree(leaf), subtree(owned * (members - 1) * size), rows.column("node"), rows.column("ends")], SUMMED.names)


def merged_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a node from its rows in all shards, which come one after another in order of their ids.

    The ids of the conversations that end at a node are digested as they pass and never held together.
    """
    node, row, digest, some = None, None, None, False
    for batch in batches:
        found = []
        for _, *values, children, leaves, saved, key, ends in zip(*(c.to_pylist() for c in batch.columns)):
            if key != node:
                if row:
                    found.append((*row, digest.hexdigest()))
                node, row, digest, some = key, [*values, 0, 0, 0], hashlib.sha256(), False
            row[-3:] = row[-3] + children, row[-2] + leaves, row[-1] + saved
            if ends:
                digest.update(f",{ends}".encode() if some else ends.encode())
                some = True
        yield pa.RecordBatch.from_pylist([dict(zip(NODES.names, r)) for r in found], NODES)
    if row:
        yield pa.RecordBatch.from_pylist([dict(zip(NODES.names, (*row, digest.hexdigest())))], NODES)


def prefix_nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct beginning of the conversations (conv_id, turns), as made by ``turn_lists``.

    conv_id is the node's smallest member and depth its number of turns; parent_conv_id is its
    parent's conv_id (null for the root). n_convs counts members, n_children next turns, n_leaves
    the childless nodes in the subtree, the node itself included. saved_tokens adds up, over the
    subtree, the bytes of each node's last text times the members beyond the first: what a cache of
    beginnings saves. ends_sha256 is the SHA-256 of the ascending ids, comma-joined, of the
    conversations that end at the node. A conversation without turns (null or empty) ends at the
    root; without conversations there is no node. Each conv_id stands in one row.
    """
    same = Window.partitionBy("node")
    known = shard_tries(conversations, shard_turns).select(
        "*", F.min("least").over(same).alias("conv_id"), F.sum("members").over(same).alias("n_convs"),
        F.max(F.col("below") > 1).over(same).alias("inner"))
    return (known.groupBy("shard").applyInArrow(with_subtrees, from_arrow_schema(SUMMED))
            .repartition("node").sortWithinPartitions("node", "shard").mapInArrow(merged_nodes, from_arrow_schema(NODES)))
