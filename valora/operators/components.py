"""Connected components of a graph of links, found by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from valora.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type, ``a`` and ``b``; order,
    repeats, self-links and null ends don't matter.  Returns ``node`` and
    ``component`` for each node that reaches a smaller one; the others are the
    smallest of their component themselves.

    Every round hangs each node's larger neighbours onto its smallest
    neighbour, then each node's parents onto the smallest of them, until all
    trees have depth one.  The number of links never grows and the number of
    rounds follows the logarithm of the longest chain.  Neighbours meet in
    aggregates that combine before the shuffle and in joins that can be split,
    so no task has to hold a node's neighbours.  Each round is checkpointed.
    """
    shared_dir(links.sparkSession)
    trees = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).distinct().checkpoint())
    while not _is_flat(trees):
        both = trees.unionAll(trees.select(F.col("up").alias("node"), F.col("node").alias("up")))
        lowest = both.groupBy("node").agg(F.least(F.min("up"), F.first("node")).alias("low"))
        hung = (both.where(F.col("up") > F.col("node")).join(lowest, "node")
                .select(F.col("up").alias("node"), F.col("low").alias("up")).distinct())
        parent = hung.groupBy("node").agg(F.min("up").alias("low"))
        trees = (hung.join(parent, "node").where(F.col("up") != F.col("low"))
                 .select(F.col("up").alias("node"), F.col("low").alias("up"))
                 .unionAll(parent.select("node", F.col("low").alias("up"))).distinct().checkpoint())
    return trees.select("node", F.col("up").alias("component"))


def _is_flat(trees: DataFrame) -> bool:
    """Whether each node has one parent, and no parent has one of its own."""
    roles = trees.select("node", F.lit(1).alias("below"), F.lit(0).alias("above")).unionAll(
        trees.select(F.col("up").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))
    mixed = roles.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return mixed.where((F.col("below") > 1) | (F.col("below") + F.col("above") > 1)).isEmpty()
