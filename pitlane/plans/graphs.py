"""Driver graphs and ratings: PageRank of finishing order, teammate components,
head-to-head records, Elo ratings and strengths of drivers and cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.graph import connected_components, finish_order_pagerank
from pitlane.operators.rating import elo_ratings
from pitlane.operators.strengths import two_way_strengths


def placings(results: DataFrame) -> DataFrame:
    """One classified placing per (race, driver): the lowest result id's position_order."""
    return (
        results.where(F.col("driver_id").isNotNull() & F.col("position_order").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.min_by("position_order", "result_id").alias("position_order"))
    )


def driver_pagerank(results: DataFrame, work_dir: str, tol: float = 1e-10) -> DataFrame:
    """PageRank of drivers on the graph of who finished behind whom."""
    return finish_order_pagerank(placings(results), work_dir, tol=tol)


def teammate_components(results: DataFrame, races: DataFrame, work_dir: str) -> DataFrame:
    """Components of drivers linked by driving for one team in one season."""
    season = races.where(F.col("race_year").isNotNull()).select("race_id", "race_year")
    members = (
        results.where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
        .join(season, "race_id")
        .select(F.col("driver_id").alias("node"),
                F.struct("constructor_id", "race_year").alias("group"))
    )
    return connected_components(members, work_dir).withColumnRenamed("node", "driver_id")


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and team, how often each driver finished ahead of each teammate.

    Teammates are pairs within one (race, team) entry list, a handful of cars,
    so the pairs joined per race are bounded by the size of a team's entry.
    """
    season = races.where(F.col("race_year").isNotNull()).select("race_id", "race_year")
    entries = (
        results.where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull()
                      & F.col("position_order").isNotNull())
        .join(season, "race_id")
        .groupBy("race_year", "race_id", "constructor_id", "driver_id")
        .agg(F.min_by("position_order", "result_id").alias("po"))
    )
    a = entries.alias("a")
    b = entries.alias("b")
    pairs = a.join(
        b,
        (F.col("a.race_id") == F.col("b.race_id"))
        & (F.col("a.constructor_id") == F.col("b.constructor_id"))
        & (F.col("a.driver_id") < F.col("b.driver_id")),
    )
    return pairs.groupBy(
        F.col("a.race_year").alias("race_year"), F.col("a.constructor_id").alias("constructor_id"),
        F.col("a.driver_id").alias("driver_a"), F.col("b.driver_id").alias("driver_b"),
    ).agg(
        F.count(F.lit(1)).alias("races"),
        F.count(F.when(F.col("a.po") < F.col("b.po"), F.lit(1))).alias("a_ahead"),
        F.count(F.when(F.col("b.po") < F.col("a.po"), F.lit(1))).alias("b_ahead"),
    )


def driver_elo_ratings(results: DataFrame, races: DataFrame, work_dir: str) -> DataFrame:
    """Pairwise Elo rating of every driver, updated race by race over the whole history."""
    season = races.where(F.col("race_year").isNotNull()).select("race_id", "race_year", "round")
    rows = placings(results).withColumnRenamed("position_order", "po").join(season, "race_id")
    return elo_ratings(rows, work_dir)


def driver_and_car_strength(results: DataFrame, races: DataFrame, work_dir: str) -> DataFrame:
    """What part of the results is the driver's and what part the car's, over all seasons.

    An entry's share is the part of its rivals in the race that it beat, ties
    counting half; 0.5 is an average driver or car.  A car is one team in one
    season.  Both strengths are fitted together, so a driver is measured
    against what others reached in the same cars.
    """
    season = races.where(F.col("race_year").isNotNull()).select("race_id", "race_year")
    entries = (
        results.where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull()
                      & F.col("position_order").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.min_by(F.struct("constructor_id", "position_order"), "result_id").alias("e"))
        .select("race_id", "driver_id", "e.*")
        .join(season, "race_id")
    )
    race = Window.partitionBy("race_id")
    behind = F.rank().over(race.orderBy(F.col("position_order").desc())) - 1
    level = F.count(F.lit(1)).over(Window.partitionBy("race_id", "position_order")) - 1
    shares = (
        entries.withColumn("rivals", F.count(F.lit(1)).over(race) - 1)
        .withColumn("share", (behind + level / 2) / F.nullif("rivals", F.lit(0)))
        .where("rivals > 0")
        .select(F.col("driver_id").alias("a"), F.struct("constructor_id", "race_year").alias("b"), "share")
    )
    drivers, cars = two_way_strengths(shares, work_dir)
    measures = ("entries", "mean_share", "strength")
    return drivers.select(
        F.lit("driver").alias("kind"), F.col("a").alias("id"), F.lit(None).cast("int").alias("race_year"), *measures,
    ).unionByName(cars.select(
        F.lit("car").alias("kind"), F.col("b.constructor_id").alias("id"), F.col("b.race_year").alias("race_year"), *measures,
    ))
