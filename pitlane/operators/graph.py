"""Iterative graph computations as repeated DataFrame joins and aggregations.

State between iterations is a small table (one row per node) written to the
caller's work folder, which cuts the lineage so each iteration plans from
Parquet rather than from the whole history of earlier iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.steps import StepTables


def finish_order_pagerank(placings: DataFrame, work_dir: str, damping: float = 0.85,
                          tol: float = 1e-10, max_iter: int = 200) -> DataFrame:
    """PageRank on the graph where each driver links to every driver who beat them.

    ``placings`` holds one row per (race_id, driver_id) with ``position_order``.
    The weight of a -> b is the number of races where b finished ahead of a.
    No edge list is built: a driver's incoming mass in one race is the sum
    of ``rank / out_weight`` over the drivers behind them, a suffix sum over
    the race's finishing order computed with a window partitioned by race.
    Iterates until the L1 change is below ``tol``, and fails if it does not get there.
    """
    tables = StepTables(placings.sparkSession, work_dir, "pagerank")
    part = placings.select("race_id", "driver_id", "position_order")
    w_ahead = Window.partitionBy("race_id", "position_order")
    w_race = Window.partitionBy("race_id")
    # Drivers strictly ahead of each placing = race entrants with a lower order.
    ahead = part.withColumn(
        "n_ahead",
        F.count(F.lit(1)).over(w_race.orderBy("position_order").rangeBetween(
            Window.unboundedPreceding, Window.currentRow))
        - F.count(F.lit(1)).over(w_ahead),
    )
    out_w = ahead.groupBy("driver_id").agg(F.sum("n_ahead").alias("out_w"))
    nodes = tables.write("nodes", out_w)
    n = nodes.count()
    if n == 0:
        return nodes.select("driver_id", F.lit(None).cast("double").alias("pagerank"))
    parts = tables.write("placings", part)
    rank = tables.write("ranks", nodes.select("driver_id", "out_w", F.lit(1.0 / n).alias("pr")))
    behind = w_race.orderBy(F.col("position_order").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    for _ in range(max_iter):
        dangling = rank.where(F.col("out_w") == 0).agg(F.sum("pr")).collect()[0][0] or 0.0
        share = parts.join(
            rank.where(F.col("out_w") > 0).select("driver_id", (F.col("pr") / F.col("out_w"))
                                                  .alias("x")),
            "driver_id", "left",
        ).fillna(0.0, ["x"])
        # Sum of x over drivers with a strictly greater finishing order.
        incoming = share.withColumn(
            "inc", F.sum("x").over(behind) - F.sum("x").over(w_ahead)
        ).groupBy("driver_id").agg(F.sum("inc").alias("inc"))
        new = rank.join(incoming, "driver_id", "left").select(
            "driver_id", "out_w", "pr",
            (F.lit((1.0 - damping) / n) + damping * (F.coalesce("inc", F.lit(0.0))
                                                     + F.lit(dangling / n))).alias("new_pr"),
        )
        new = tables.write("ranks", new)
        delta = new.agg(F.sum(F.abs(F.col("new_pr") - F.col("pr")))).collect()[0][0]
        rank = new.select("driver_id", "out_w", F.col("new_pr").alias("pr"))
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_iter} rounds")
    tables.remove("placings")
    tables.remove("nodes")
    return rank.select("driver_id", F.col("pr").alias("pagerank"))


def connected_components(memberships: DataFrame, work_dir: str) -> DataFrame:
    """Components of nodes linked through shared groups, labelled by their least node id.

    ``memberships`` holds (node, group) rows; two nodes are linked when they
    share a group.  The graph stays bipartite (no node pairs are formed):
    each round takes the least label per group, then per node, then jumps
    every label to its own label (pointer jumping), which halves distances
    and ends in a logarithmic number of rounds on long chains.
    """
    tables = StepTables(memberships.sparkSession, work_dir, "components")
    m = tables.write("members", memberships.select("node", "group").distinct())
    labels = tables.write("labels", m.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        group_min = m.join(labels, "node").groupBy("group").agg(F.min("label").alias("gl"))
        node_min = m.join(group_min, "group").groupBy("node").agg(F.min("gl").alias("nl"))
        step = labels.join(node_min, "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        jump = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left") \
            .select(F.col("a.node").alias("node"),
                    F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
                    .alias("label"))
        new = tables.write("labels", jump)
        changed = new.alias("n").join(labels.alias("o"), "node").where(
            F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = new
        if changed == 0:
            break
    tables.remove("members")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node"), F.col("label").alias("component_id"), "component_size"
    )
