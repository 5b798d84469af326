"""Prefix trie of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns.  The trie is built by truncation
peeling: from the greatest depth down, conversations that end at a depth join the
nodes that survive from below, equal sequences merge into one node, and every node
loses its last turn and moves up.  A task peels its own conversations, whatever
their length, in one pass; one shuffle by node then adds up what the tasks found.

Figures over whole subtrees must count each node once although several tasks
meet it.  A node belongs to its smallest conversation.  The nodes that a
conversation owns are the deepest ones of its path, so a second peel over the
owners alone carries each node's figures up to all its ancestors exactly once.
No step grows with the depth of the trie, and no group is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.words import range_hashes
from retailscope.storage import run_table

#: Conversation ids that share all but this many low bits are joined to one text before they are digested.
_ID_BITS = 12


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and offsets of a column of lists without nulls."""
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), (offsets - offsets[0]).astype(np.int64)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation the keys of all nodes on its way, the root (0) first."""
    for batch in batches:
        turns, offsets = _flat(batch.column("turns"))
        n, owner = len(turns), np.repeat(np.arange(len(batch)), np.diff(offsets))
        keys = np.zeros(n + len(batch), np.int64)
        keys[np.arange(n) + owner + 1] = range_hashes(turns.view(np.uint64), offsets[owner], np.arange(n) + 1).view(np.int64)
        begins = pa.array((offsets + np.arange(len(offsets))).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.ListArray.from_arrays(begins, pa.array(keys)), batch.column("sizes")], ["conv_id", "path", "sizes"])


def peel(ids: np.ndarray, keys: np.ndarray, offsets: np.ndarray, amounts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Peel conversations from the greatest depth to the root.

    Conversation i has the nodes ``keys[offsets[i]:offsets[i + 1]]`` on its way, the
    root first; each brings the row of ``amounts`` beside it.  Yields for every depth
    its nodes, as places in ``keys`` on the path of their smallest conversation, and the
    amounts added up over their subtrees.
    """
    depths = np.diff(offsets) - 1
    ending = np.argsort(-depths, kind="stable")
    ends = np.searchsorted(-depths[ending], np.arange(-depths.max(initial=-1), 2))
    who, sums = np.empty(0, np.int64), np.empty((0, amounts.shape[1]), np.int64)
    for step, depth in enumerate(range(depths.max(initial=-1), -1, -1)):
        ended = ending[ends[step] : ends[step + 1]]
        who = np.concatenate([who, ended])
        at = offsets[who] + depth
        sums = np.concatenate([sums, np.zeros((len(ended), sums.shape[1]), np.int64)]) + amounts[at]
        order = np.lexsort((ids[who], keys[at]))
        who, at = who[order], at[order]
        first = np.flatnonzero(np.concatenate([[True], keys[at[1:]] != keys[at[:-1]]]))
        who, sums = who[first], np.add.reduceat(sums[order], first)
        yield depth, at[first], sums


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the conversations of a batch with their members."""
    for batch in batches:
        ids = batch.column("conv_id").to_numpy()
        keys, offsets = _flat(batch.column("path"))
        sizes = np.zeros(len(keys), np.int64)
        inner = np.ones(len(keys), bool)
        inner[offsets[:-1]] = False
        sizes[inner] = _flat(batch.column("sizes"))[0]
        members = np.zeros((len(keys), 1), np.int64)
        members[offsets[1:] - 1] = 1
        owner = np.repeat(ids, np.diff(offsets))
        for depth, at, n in peel(ids, keys, offsets, members):
            parent = pa.array(keys[at - 1]) if depth else pa.nulls(len(at), pa.int64())
            columns = [pa.array(keys[at]), parent, pa.array(np.full(len(at), depth)), pa.array(sizes[at]), pa.array(owner[at]), pa.array(n[:, 0])]
            yield pa.RecordBatch.from_arrays(columns, ["node", "parent", "depth", "size", "conv_id", "n_convs"])


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the nodes owned by the conversations of a batch add to all nodes above them."""
    for batch in batches:
        keys, offsets = _flat(batch.column("path"))
        amounts = np.zeros((len(keys), 2), np.int64)
        for i, name in enumerate(("saved", "leaf")):
            values, owned = _flat(batch.column(name))
            counts = np.diff(owned)
            # The owned nodes are the last ones of the path.
            amounts[np.arange(len(values)) + np.repeat(offsets[1:] - counts - owned[:-1], counts), i] = values
        for _, at, sums in peel(batch.column("conv_id").to_numpy(), keys, offsets, amounts):
            yield pa.RecordBatch.from_arrays([pa.array(keys[at]), pa.array(sums[:, 0]), pa.array(sums[:, 1])], ["node", "saved", "leaves"])


def conversation_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): the node keys on every conversation's way from the root, and the bytes of its texts.

    Only hashes and sizes of the turns are gathered per conversation, never texts.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("hash"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if members is not None:
        rows = rows.union(members.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    listed = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select("conv_id", "turns.hash", "turns.size").toDF("conv_id", "turns", "sizes").mapInArrow(_paths, "conv_id long, path array<long>, sizes array<long>")


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per node of the trie over ``conversation_paths``, the root included.

    ``conv_id`` is the node's smallest member, ``n_convs`` counts its members,
    ``n_children`` the nodes one turn longer, ``n_leaves`` the childless nodes of its
    subtree and ``saved_tokens`` the bytes that the subtree saves by storing each node's
    last text once.  ``node`` and ``parent`` are keys.  No conversation gives no rows.
    """
    found = paths.mapInArrow(_nodes, "node long, parent long, depth long, size long, conv_id long, n_convs long")
    nodes = run_table(found.groupBy("node", "parent", "depth", "size").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")), "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").na.fill(0, ["n_children"])
    own = F.struct("depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    owners = nodes.groupBy("conv_id").agg(F.sort_array(F.collect_list(own)).alias("own")).select("conv_id", "own.saved", "own.leaf")
    above = paths.drop("sizes").join(owners, "conv_id").select("conv_id", "path", "saved", "leaf").mapInArrow(_subtrees, "node long, saved long, leaves long")
    above = above.groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "node", "parent"]
    return nodes.join(above, "node").join(parents, "parent", "left").select(*columns)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of every node; rows come ordered by node and id."""
    node, digest = None, sha256()
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.int64()), pa.array([x[1] for x in done], pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def trie_report(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``prefix_trie`` of conversations, with a digest of those that end at each node.

    ``turns`` holds conv_id, turn, role and text.  Turns are ordered by ``turn``, null
    first, then by role and text hash, so repeated turn numbers have one order; null
    role or text is empty; rows without conv_id are ignored, and so are other columns.
    ``members`` names further conversations, which may have no turns.  ``ends_sha256`` is the
    digest of the ids of all conversations that end at the node, ascending and comma-joined.
    """
    paths = run_table(conversation_paths(turns, members), "conversation-paths")
    ends = paths.select(F.element_at("path", -1).alias("node"), "conv_id").groupBy("node", F.shiftright("conv_id", _ID_BITS).alias("block"))
    ends = ends.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = ends.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(_digest, "node long, ends_sha256 string")
    found = prefix_trie(paths).join(ends, "node", "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return found.select(*columns, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
