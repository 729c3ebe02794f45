"""Connected components of a large graph, by repeated contraction towards the least node."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node of every node's component.

    Every round links a node's neighbours to its least neighbour (first those
    above the node, then those below), which keeps components whole and pulls
    all nodes next to the least one in a few rounds.  Each round's edges are
    written to the shared work folder, so no lineage grows; the loop ends when
    a round changes nothing.  Groups are reduced before they are shuffled.

    Args:
        edges: Columns ``a`` and ``b``, both long; loops and repeats are allowed.
    Returns:
        ``node`` and ``component``, for nodes with an edge to another node.
    """
    spark = edges.sparkSession
    folder = f"{work_dir(spark)}/components-{uuid.uuid4().hex}"

    def star(pairs: DataFrame, above: bool) -> DataFrame:
        """Link neighbours (all larger ones, or all smaller ones and the node itself) to the least."""
        if above:
            pairs = pairs.union(pairs.select("b", "a"))
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        joined = pairs.join(least, "a")
        if above:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        moved = joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.union(least.select("a", F.col("m").alias("b"))).distinct()

    # An edge always points from the larger node to the smaller.
    now = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, number = None, 0
    while True:
        now.write.parquet(f"{folder}/{number}")
        now = spark.read.parquet(f"{folder}/{number}")
        # The edges of two rounds agree if their number and the sum of their hashes do.
        mark = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
        before, number = mark, number + 1
        now = star(star(now, above=True), above=False)
