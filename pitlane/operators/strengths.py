"""Separate the strengths of two kinds of things that always occur together, such as drivers and cars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.operators.steps import StepTables


def two_way_strengths(shares: DataFrame, work_dir: str, tolerance: float = 1e-9) -> tuple[DataFrame, DataFrame]:
    """Fit ``share = 0.5 + (A - 0.5) + (B - 0.5)`` by ridge regression towards 0.5, with weight 1.

    ``shares`` has columns a, b and share.  Entries of one pair (a, b) are
    added up first.  The strengths of a follow from those of b, so only the
    latter are solved for, by conjugate gradients: a step is two joins of the
    pairs with one row per thing.  They are merge joins, since a broadcast would
    send all things through the driver in every step; only sums get there.  It stops
    when no strength of b can be off by more than ``tolerance``: the system has
    no eigenvalue below 1, so the error is at most the length of the residual.

    Returns:
        One table for a and one for b: the thing, entries, mean_share, strength.
    """
    tables = StepTables(shares.sparkSession, work_dir, "strengths")
    pairs = tables.write("pairs", shares.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.sum("share").alias("won")))

    def totals(side: str) -> DataFrame:
        return pairs.groupBy(side).agg(F.sum("n").alias("entries"), F.sum("won").alias("won"))

    of_a = tables.write("a", totals("a"))

    def explained(values: DataFrame) -> DataFrame:
        """For every b, what strengths of a take over from ``values`` (a, x)."""
        return pairs.join(values.hint("merge"), "a").groupBy("b").agg(F.sum(F.col("n") * F.col("x")).alias("taken"))

    first = of_a.select("a", ((F.col("won") - F.col("entries") / 2) / (F.col("entries") + 1)).alias("x"))
    # x: strength - 0.5, r: residual, p: direction.
    state = totals("b").join(explained(first).hint("merge"), "b").select(
        "b", "entries", "won", F.lit(0.0).alias("x"), (F.col("won") - F.col("entries") / 2 - F.col("taken")).alias("r"),
    ).withColumn("p", F.col("r") / (F.col("entries") + 1))
    state = tables.write("b", state)

    def sums(table: DataFrame, *columns) -> list[float]:
        return [v or 0.0 for v in table.agg(*map(F.sum, columns)).first()]

    r, p, q = F.col("r"), F.col("p"), F.col("q")
    scaled = r * r / (F.col("entries") + 1)
    error, rz = sums(state, r * r, scaled)
    while error > tolerance**2:
        through_a = pairs.join(state.select("b", "p").hint("merge"), "b").groupBy("a").agg(F.sum(F.col("n") * p).alias("np")) \
            .join(of_a.hint("merge"), "a").select("a", (F.col("np") / (F.col("entries") + 1)).alias("x"))
        moved = tables.write("moved", state.join(explained(through_a).hint("merge"), "b").withColumn(
            "q", (F.col("entries") + 1) * p - F.col("taken")).drop("taken"))
        step = rz / sums(moved, p * q)[0]
        stepped = moved.withColumn("x", F.col("x") + step * p).withColumn("r", r - step * q).drop("q")
        error, new_rz = sums(stepped, r * r, scaled)
        state = tables.write("b", stepped.withColumn("p", r / (F.col("entries") + 1) + new_rz / rz * p))
        rz = new_rz

    share = F.col("won") / F.col("entries")
    left = pairs.join(state.select("b", "x").hint("merge"), "b").groupBy("a").agg(F.sum(F.col("n") * F.col("x")).alias("taken"))
    return (
        of_a.join(left.hint("merge"), "a").select("a", "entries", share.alias("mean_share"), (
            0.5 + (F.col("won") - F.col("entries") / 2 - F.col("taken")) / (F.col("entries") + 1)).alias("strength")),
        state.select("b", "entries", share.alias("mean_share"), (0.5 + F.col("x")).alias("strength")),
    )
