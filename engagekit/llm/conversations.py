"""Conversations that begin alike, as a trie of shared turns.

A node stands for a sequence of turns with which at least one conversation
begins; the root is the empty sequence.  Identical conversations are collapsed
into one weighted sequence first, so a conversation that is copied very often is
followed once.  Sequences that continue in no other one are the leaves, and a
node's sums are taken over the weighted sequences that begin with it.

Some sums run over the nodes below a node.  For these, each node belongs to one
sequence, that of its smallest ``conv_id``.  A sequence owns the end of its path
from some depth on, so one number per sequence says which nodes are its own, and
no list of nodes is needed.

A turn is kept as a digest of its role and text and the number of characters.  A
null role or text is empty.  Turns are ordered by ``turn``, null first, and equal
ones by digest; repeated rows are turns of their own.  Rows without ``conv_id``
belong to no conversation and are left out.  An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.llm.stages import stored

ROOT = bytes(16)
# Ids that are joined to one text before they are hashed.
ID_BLOCK = 1 << 14


def ordered_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from ``rows`` (conv_id, turn, role, text); texts aren't shuffled."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).alias("size"))
    return (rows.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"),
                                                                      t["size"].alias("size"))).alias("turns")))


def paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, node, nodes, before): the nodes of each conversation from the root to its end.

    ``node`` is the last of them; ``before`` has the characters before each
    node's own turn, and at the end those of the whole conversation.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column("turns")
            bounds = turns.offsets.to_numpy().astype(np.int64)
            bounds -= bounds[0]
            values = turns.flatten()
            digests = values.field("digest").to_pylist()
            upto = np.concatenate([[0], np.cumsum(values.field("size").to_numpy(), dtype=np.int64)])
            nodes, ends, before = [], [], []
            for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                node = ROOT
                nodes.append(node)
                for digest in digests[first:end]:
                    node = hashlib.md5(node + digest).digest()
                    nodes.append(node)
                ends.append(node)
                before += [np.zeros(1, np.int64), upto[first:end + 1] - upto[first]]
            each = np.arange(len(bounds))
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch.column("conv_id"), "node": pa.array(ends, pa.binary()),
                "nodes": pa.ListArray.from_arrays(pa.array(bounds + each, pa.int32()), pa.array(nodes, pa.binary())),
                "before": pa.ListArray.from_arrays(pa.array(bounds + 2 * each, pa.int32()),
                                                   pa.array(np.concatenate([*before, np.zeros(0, np.int64)])))})

    return conversations.select("conv_id", "turns") \
        .mapInArrow(emit, "conv_id long, node binary, nodes array<binary>, before array<long>")


@dataclass
class Trie:
    """``nodes`` has a row for each node, ``ends`` (conv_id, node) for each conversation."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(conversations: DataFrame) -> Trie:
    """The trie of ``conversations`` (conv_id, turns), as ``ordered_turns`` gives them.

    Nodes have node, conv_id (the smallest that begins so), depth,
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes below it or
    itself) and saved_tokens: the characters that repeat what an earlier
    conversation has, in the turns of this node and those below it.
    """
    followed = stored(paths(conversations), "conversation_paths")
    sequences = stored(followed.groupBy("node").agg(
        F.min("conv_id").alias("first"), F.count("*").alias("n"),
        F.first(F.struct("nodes", "before")).alias("path")), "sequences")
    length = F.size("path.nodes") - 1
    steps = sequences.select("first", length.alias("length"), F.posexplode("path.nodes").alias("depth", "step"))
    firsts = stored(steps.groupBy("step").agg(F.min("first").alias("conv_id"), F.max("depth").alias("depth"),
                                              F.bool_or(F.col("depth") < F.col("length")).alias("continued")),
                    "first_conversations")
    owned = firsts.groupBy("conv_id").agg(F.min("depth").alias("own_from"))
    leaves = (sequences.select("node", "first")
              .join(firsts.filter("continued").select(F.col("step").alias("node")), "node", "left_anti")
              .select(F.col("first").alias("conv_id"), F.lit(1).alias("leaf")))
    places = owned.join(leaves, "conv_id", "full").withColumnRenamed("conv_id", "first")
    total = F.element_at("path.before", -1)
    placed = stored(sequences.join(places, "first", "left").select(
        "first", "n", "own_from", F.coalesce("leaf", F.lit(0)).alias("leaf"), length.alias("length"),
        total.alias("total"), (total - F.get("path.before", F.col("own_from"))).alias("own_total"), "path"),
        "placed_sequences")

    left = F.col("total") - F.col("step.before")
    child = (F.col("depth") < F.col("length")) & (F.col("own_from") <= F.col("depth") + 1)
    nodes = (placed.select("first", "n", "own_from", "leaf", "length", "total", "own_total", F.posexplode(
                F.arrays_zip(F.col("path.nodes").alias("node"), F.slice("path.before", F.lit(1), F.col("length") + 1)
                             .alias("before"))).alias("depth", "step"))
             .groupBy("step.node")
             .agg(F.min("first").alias("conv_id"), F.max("depth").alias("depth"), F.sum("n").alias("n_convs"),
                  F.count_if(child).alias("n_children"), F.sum("leaf").alias("n_leaves"),
                  (F.sum(F.col("n") * left)
                   - F.coalesce(F.sum(F.when(F.col("own_from").isNotNull(), F.least(left, "own_total"))), F.lit(0)))
                  .alias("saved_tokens")))
    # A node's parent has the same smallest id, except where a sequence's own nodes begin.
    branches = (placed.filter("own_from > 0")
                .select("first", "own_from", F.get("path.nodes", F.col("own_from") - 1).alias("step"))
                .join(firsts.select("step", F.col("conv_id").alias("above")), "step")
                .select(F.col("first").alias("conv_id"), F.col("own_from").alias("depth"), "above"))
    return Trie(nodes.join(branches, ["conv_id", "depth"], "left").select(
        "node", "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > 0, F.coalesce("above", "conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens"), followed.select("conv_id", "node"))


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids that end at a node, ascending and comma-joined.

    Ids are joined in blocks, over all tasks; the task that hashes a node's
    blocks in order holds one at a time.
    """
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = (ends.groupBy("node", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(joined.alias("ids"))
              .repartition("node").sortWithinPartitions("node", "block"))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == now:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((now, digest.hexdigest()))
                now, digest = node, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()),
                                              pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_pydict({"node": pa.array([now], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    return blocks.select("node", "ids").mapInArrow(emit, "node binary, ends_sha256 string")


def trie_report(conversations: DataFrame) -> DataFrame:
    """A row for each node, with a digest of the conversations that end there."""
    trie = prefix_trie(conversations)
    return trie.nodes.join(end_digests(trie.ends), "node", "left") \
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))).drop("node")
