"""The trie of conversation prefixes, with figures for each node.

Conversations that are the same from their first to their last turn are collapsed into one
weighted sequence with a list of those that end there.  All later work runs over distinct
sequences: those that are a proper prefix of another are found by an anti-join, which leaves
the leaves, and the prefixes of each are added up with its weight.

A node is known by a 128-bit hash of its turns, so texts never leave the task that reads them.
Sums over subtrees need no walk through the trie.  Members times length adds up along each
sequence.  The lengths of the nodes themselves are counted once each: a node belongs to the
member with the smallest number, whose nodes are then the last part of its own path.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ..config import materialize
from ..operators.lookups import FREQUENT_KEYS, look_up

ROOT = ""
END_BLOCK = 100_000  # conversation numbers that one row of an end list may span


def prefixes(conversations: DataFrame, every: DataFrame) -> DataFrame:
    """One row per conversation and prefix: conv_id, depth, node, up (the node before),
    chars (of its last text) and upto (of all its texts)."""
    content = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    turns = (conversations.where("conv_id is not null")
             .select("conv_id", "turn", F.length(content[1]).cast("long").alias("chars"),
                     *[F.xxhash64(F.lit(seed), *content).alias(f"h{seed}") for seed in (1, 2)]))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "h1", "h2")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A sequence is the set of its turns with their places, and so is its hash.
    placed = turns.withColumn("depth", F.row_number().over(order).cast("long")).withColumns(
        {f"p{seed}": F.xxhash64("depth", f"h{seed}") for seed in (1, 2)})
    hashed = placed.withColumns({"upto": F.sum("chars").over(so_far),
                                 **{f"n{seed}": F.bit_xor(f"p{seed}").over(so_far) for seed in (1, 2)}})
    name = lambda *parts: F.concat(*[F.lpad(F.hex(p), 16, "0") for p in parts])
    before = name(F.col("n1").bitwiseXOR(F.col("p1")), F.col("n2").bitwiseXOR(F.col("p2")))
    nodes = hashed.select("conv_id", "depth", name("n1", "n2").alias("node"),
                          F.when(F.col("depth") == 1, ROOT).otherwise(before).alias("up"), "chars", "upto")
    none = F.lit(0).cast("long")
    roots = every.where("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", none.alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("up"),
        none.alias("chars"), none.alias("upto"))
    return nodes.unionAll(roots)


def prefix_trie(conversations: DataFrame, every: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie and the conversations that end at each.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are
    ordered by number, null first; those with the same number in a fixed order of their
    contents.  A null role or text counts as empty, a repeated row as one more turn, and rows
    without a conversation are left out.  ``every`` names conversations that may have no turn.

    Nodes: node, conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves and saved_tokens (characters that members of the subtree share with an earlier
    one).  Ends: node, block and conv_ids, a text of ascending numbers with commas; the
    blocks of a node in order make its whole list.
    """
    paths = materialize(prefixes(conversations, conversations if every is None else every))
    ends = (paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node", "upto")).alias("end"))
            .select("conv_id", "end.*"))
    sequences = materialize(ends.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"),
        F.max("depth").alias("length"), F.max("upto").alias("total")))
    distinct = paths.join(sequences.drop("node"), "conv_id")
    proper = distinct.where("depth < length").select("node").distinct()
    leaves = sequences.join(proper, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = materialize(distinct.join(leaves, "conv_id", "left"))
    nodes = materialize(weighted.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("up").alias("up"),
        F.sum("weight").alias("n_convs"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.max(F.col("upto") - F.col("chars")).alias("before")))
    # Where the nodes that belong to a sequence begin.
    own = nodes.groupBy("conv_id").agg(F.min("before").alias("own_from"))
    before = F.col("upto") - F.col("chars")
    # A sequence may own no node: a longer one with a smaller number begins with it.
    counted_once = F.when(F.col("own_from").isNotNull(), F.col("total") - F.greatest(before, "own_from")).otherwise(0)
    saved = (weighted.join(own, "conv_id", "left").groupBy("node")
             .agg(F.sum(F.col("weight") * (F.col("total") - before) - counted_once).alias("saved_tokens")))
    children = nodes.where("depth > 0").groupBy(F.col("up").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    crowded = children.orderBy(F.desc("n_children")).limit(FREQUENT_KEYS).select(F.col("node").alias("up"))
    with_parents = look_up(nodes, nodes.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id")),
                           "up", spread="node", frequent=crowded)
    trie = (with_parents.join(children, "node", "left").join(saved, "node")
            .select("node", "conv_id", "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens"))
    numbers = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    lists = (ends.groupBy("node", F.floor(F.col("conv_id") / END_BLOCK).alias("block"))
             .agg(F.array_join(numbers, ",").alias("conv_ids")))
    return trie, lists


def end_digests(ends: DataFrame) -> DataFrame:
    """node and ends_sha256, the digest of its whole end list; blocks pass through one by one."""

    def digest(batches):
        node, running = None, None
        for batch in batches:
            done = []
            for name, numbers in zip(batch["node"].to_pylist(), batch["conv_ids"].to_pylist()):
                if name == node:
                    running.update(b",")
                else:
                    if running:
                        done.append((node, running.hexdigest()))
                    node, running = name, hashlib.sha256()
                running.update(numbers.encode())
            yield rows(done)
        if running:
            yield rows([(node, running.hexdigest())])

    def rows(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)],
                                          names=["node", "ends_sha256"])

    return (ends.repartition("node").sortWithinPartitions("node", "block").select("node", "conv_ids")
            .mapInArrow(digest, "node string, ends_sha256 string"))
