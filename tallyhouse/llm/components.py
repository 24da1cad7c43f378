"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..config import materialize


def components(edges: DataFrame) -> DataFrame:
    """The smallest node id that each node is connected to.

    ``edges`` has columns ``a`` and ``b``; loops and repeated edges are allowed.
    Returns ``node`` and ``component`` for every node that occurs.

    Each round hangs all larger neighbours of a node below its smallest one, then
    all neighbours of a node that are not larger.  Paths shrink by about half per
    round, and a graph of stars, however large, is done in one or two.  Smallest
    neighbours are combined before the shuffle; the join that hands them back is
    one that adaptive execution can split where a node has very many edges.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    while True:
        both = edges.unionAll(edges.select("b", "a")).toDF("a", "b").where("a <> b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        tops = edges.where("a = b")
        # Now every edge points from a larger to a smaller node.
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = (up.join(least, "a")
                .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                          F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                        .alias("e")).select("e.*"))
        after = materialize(down.unionAll(tops).distinct())
        # Done when every node points at one node, and that one at none but itself.
        moved = after.where("a <> b")
        tails = moved.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        heads = moved.select(F.col("b").alias("a")).distinct()
        if tails.where("n > 1").isEmpty() and moved.join(heads, "a", "left_semi").isEmpty():
            break
        edges = after
    nodes = after.select("a", "b").unionAll(after.select("b", "b"))
    return nodes.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
