"""A trie of conversations by their common beginnings, for reusing what has been computed for them.

A burst trie: conversations start in containers, one per first turn. A container
with too many of them becomes a node of the trie's head, and its
conversations move on to containers by their next turn. When all containers are
small enough, each is sorted and swept into nodes within one task. Only the few
nodes of the head are put together across containers.

Turns are represented by hashes, so no text is moved. A node is the exclusive-or
of hashes of its turns and their places, 128 bits in all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalam.llm.frames import stored

CAPACITY = 100_000
MOST_BURSTS = 32
NODE = "struct<depth:int,a:bigint,b:bigint>"
ROOT = f"CAST(named_struct('depth', 0, 'a', 0L, 'b', 0L) AS {NODE})"
NO_ENDS = hashlib.sha256(b"").hexdigest()
SHAPE = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def _paths(turns: DataFrame) -> DataFrame:
    """Every conversation's way down the trie: one row per turn with its ``node`` and the ``parent`` above."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    keyed = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.char_length(text).cast("long").alias("chars"),
        F.xxhash64(role, text).alias("one"), F.xxhash64(text, F.lit(1), role).alias("other"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "one", "other")
    sofar = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = keyed.withColumn("depth", F.row_number().over(order))
    halves = [F.bit_xor(F.xxhash64("depth", h)).over(sofar).alias(n) for h, n in (("one", "a"), ("other", "b"))]
    walked = placed.withColumn("node", F.struct("depth", *halves).cast(NODE))
    return walked.select(
        "conv_id", "chars", "node",
        F.coalesce(F.lag("node").over(order), F.expr(ROOT)).alias("parent"),
        F.lead("depth").over(order).isNull().alias("last"),
    )


def _burst(paths: DataFrame, capacity: int) -> list[DataFrame]:
    """The nodes of the head below the root, level by level: those more than ``capacity`` conversations pass."""
    head: list[DataFrame] = []
    while len(head) < MOST_BURSTS:
        members = paths.where(F.col("node.depth") == len(head) + 1)
        if head:
            members = members.join(head[-1].select(F.col("node").alias("parent")), "parent", "left_semi")
        sizes = members.groupBy("node", "parent").agg(
            F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("chars").alias("chars")
        )
        level = stored(sizes.where(F.col("n_convs") > capacity), "trie-head")
        if level.isEmpty():
            break
        head.append(level)
    return head


def _in_containers(paths: DataFrame, head: list[DataFrame]) -> DataFrame:
    """The part of each way that lies below the head, with the ``container`` it is in: the first node there."""
    if head:
        burst = reduce(DataFrame.union, [level.select("node") for level in head])
        paths = paths.join(burst, "node", "left_anti")
    sofar = Window.partitionBy("conv_id").orderBy("node.depth").rowsBetween(Window.unboundedPreceding, 0)
    return paths.withColumn("container", F.first("node").over(sofar))


def _swept(rows: DataFrame) -> DataFrame:
    """All nodes of the containers, each container sorted and swept within one task.

    The smallest conversation that passes a node owns it. A conversation that
    owns a node owns all below it on its way, so what a subtree holds is the sum
    over its conversations of what lies further down their own ways.
    """
    at_node = Window.partitionBy("container", "node")
    upwards = Window.partitionBy("container", "conv_id").orderBy(F.desc("node.depth"))
    below = upwards.rowsBetween(Window.unboundedPreceding, 0)
    owned = rows.repartition("container").withColumns(
        {"smallest": F.min("conv_id").over(at_node), "childless": F.bool_and("last").over(at_node)}
    ).withColumn("owner", F.col("conv_id") == F.col("smallest"))
    counted = owned.withColumns(
        {
            "leaf": F.max((F.col("owner") & F.col("childless")).cast("long")).over(below),
            "saved": F.sum(F.when(F.col("owner"), 0).otherwise(F.col("chars"))).over(below),
            "owns_next": F.coalesce(F.lag("owner").over(upwards), F.lit(False)).cast("long"),
            "above": F.lead("smallest").over(upwards),
        }
    )
    return counted.groupBy("container", "node", "parent").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum("owns_next").alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"), F.max("above").alias("parent_conv_id"),
    )


def _assembled(level: DataFrame, children: DataFrame) -> DataFrame:
    """The nodes of one level of the head with the sums of the nodes below them."""
    sums = children.groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below")
    )
    own = (F.col("n_convs") - 1) * F.col("chars")
    return level.join(sums, "node", "left").select(
        "node", "parent", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), (own + F.coalesce("below", F.lit(0))).alias("saved_tokens"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids at each node, comma-joined; rows come sorted by node and id, and none is kept."""
    node, digest = None, None

    def done():
        return pa.record_batch([pa.array([x]) for x in (*node, digest.hexdigest())], schema=schema)

    schema = pa.schema([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        keys = np.stack([np.asarray(batch[c], dtype=np.int64) for c in ("depth", "a", "b")], axis=1)
        ids = batch["conv_id"].to_pylist()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            joined = ",".join(map(str, ids[start:end])).encode()
            if node == tuple(keys[start].tolist()):
                digest.update(b"," + joined)
                continue
            if node:
                yield done()
            node, digest = tuple(keys[start].tolist()), hashlib.sha256(joined)
    if node:
        yield done()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one down to whole conversations.

    ``turns`` hold conv_id (whole numbers, never null), turn, role and text, in
    order of turn with null first; a null role or text counts as empty, and turns
    with the same number stand in an order of their own that is always the same.
    ``conversations`` may add a ``conv_id`` without turns. Other columns are
    ignored; without conversations there are no nodes. Per node:

    * ``conv_id``: the smallest conversation that begins so; with ``depth``, the number of turns, it names the node
    * ``parent_conv_id``: the same for the beginning that is one turn shorter
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations, next turns, and ends without a next turn below
    * ``saved_tokens``: characters in the subtree that needn't be computed again if nodes are shared
    * ``ends_sha256``: digest of the ids of the conversations that end here

    One task sorts a whole conversation and at least one container, spilling to
    disk; containers above ``capacity`` are split up to a depth of ``MOST_BURSTS``.
    """
    paths = stored(_paths(turns), "trie-paths")
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")))
    everyone = stored(ids.distinct(), "trie-members")
    head = _burst(paths, capacity)
    nodes = stored(_swept(_in_containers(paths, head)), "trie-nodes")

    tops = nodes.where(F.col("node") == F.col("container")).select("node", "parent", *SHAPE)
    root = everyone.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    levels = [root.select(F.expr(ROOT).alias("node"), F.lit(None).cast(NODE).alias("parent"), "n_convs", "conv_id", F.lit(0).alias("chars"))]
    assembled = None
    for level in reversed([*levels, *head]):
        children = tops if assembled is None else tops.unionByName(assembled)
        done = stored(_assembled(level, children), "trie-level")
        assembled = done if assembled is None else assembled.unionByName(done)

    above = assembled.select(F.col("node").alias("parent"), F.col("conv_id").alias("head_conv_id"))
    rest = nodes.select("node", "parent", *SHAPE, "parent_conv_id")
    both = rest.unionByName(assembled.withColumn("parent_conv_id", F.lit(None).cast("long"))).join(above, "parent", "left")

    ends = paths.where("last").select("conv_id", "node.*")
    turnless = everyone.join(paths.select("conv_id"), "conv_id", "left_anti")
    ends = ends.unionByName(turnless.select("conv_id", F.expr(ROOT).alias("node")).select("conv_id", "node.*"))
    sorted_ends = ends.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "conv_id")
    digests = sorted_ends.mapInArrow(_digests, "depth int, a long, b long, ends_sha256 string")
    digests = digests.select(F.struct("depth", "a", "b").cast(NODE).alias("node"), "ends_sha256")
    return both.join(digests, "node", "left").select(
        "conv_id", F.col("node.depth").cast("long").alias("depth"), F.coalesce("parent_conv_id", "head_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
