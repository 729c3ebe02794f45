"""Learned models over the processed tables (Spark MLlib, trained and applied in Spark).

* ``podium_finish_model``: logistic regression on facts known before the
  start (grid, qualifying, earlier results of driver and team) giving each
  starter's chance of a podium.
* ``driver_pace_clusters``: k-means over each driver's lap-time profile
  (pace, consistency, pit behaviour).
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.scalars import duration_ms
from pitlane.operators.scans import prefix_sums_before

PODIUM_FEATURES = (
    "grid_pos", "pit_lane", "quali_pos", "quali_gap_pct", "driver_starts", "driver_podium_rate",
    "driver_win_rate", "team_entries", "team_podium_rate",
)
# Stand-ins for facts unknown before a race (no grid slot, no qualifying time).
BACK_OF_GRID = 30.0
NO_QUALIFYING_GAP = 10.0


def _history(rows: DataFrame, key: str) -> DataFrame:
    """Starts, podiums and wins of ``key`` in races strictly before each race."""
    per_race = rows.where(F.col(key).isNotNull()).groupBy(key, "race_year", "round", "race_id").agg(
        F.lit(1).alias("starts"),
        F.max(F.col("position").between(1, 3).cast("int")).alias("podiums"),
        F.max((F.col("position") == 1).cast("int")).alias("wins"),
    ).fillna(0, ["podiums", "wins"])
    return prefix_sums_before(per_race, [key], "race_year", ["round", "race_id"],
                              ["starts", "podiums", "wins"])


def _rate(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))


def podium_features(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Pre-race features and the podium label of every result in a season."""
    season = races.where(F.col("race_year").isNotNull()).select("race_id", "race_year", "round")
    res = results.join(season, "race_id")
    quali = (
        qualifying.where(F.col("driver_id").isNotNull())
        .select("race_id", "driver_id", "qualify_id", "position",
                F.least(*[duration_ms(F.col(c), allow_seconds_only=False)
                          for c in ("q1", "q2", "q3")]).alias("best_ms"))
        .groupBy("race_id", "driver_id")
        .agg(F.min_by(F.struct("position", "best_ms"), "qualify_id").alias("q"))
        .select("race_id", "driver_id", F.col("q.position").alias("quali_position"),
                F.col("q.best_ms").alias("best_ms"))
    )
    pole = quali.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    quali = quali.join(pole, "race_id", "left").withColumn(
        "gap", 100.0 * (F.col("best_ms") / F.col("pole_ms") - 1.0))
    drv = _history(res, "driver_id").select(
        "driver_id", "race_id", F.col("before_starts").alias("d_starts"),
        F.col("before_podiums").alias("d_podiums"), F.col("before_wins").alias("d_wins"))
    team = _history(res, "constructor_id").select(
        "constructor_id", "race_id", F.col("before_starts").alias("t_entries"),
        F.col("before_podiums").alias("t_podiums"))
    return (
        res.join(quali, ["race_id", "driver_id"], "left")
        .join(drv, ["driver_id", "race_id"], "left")
        .join(team, ["constructor_id", "race_id"], "left")
        .select(
            "result_id", "race_id", "driver_id", "race_year",
            F.when(F.coalesce(F.col("position").between(1, 3), F.lit(False)), 1.0).otherwise(0.0)
            .alias("label"),
            F.when(F.col("grid") > 0, F.col("grid").cast("double")).otherwise(F.lit(BACK_OF_GRID))
            .alias("grid_pos"),
            (F.coalesce(F.col("grid"), F.lit(0)) == 0).cast("double").alias("pit_lane"),
            F.coalesce(F.col("quali_position").cast("double"), F.lit(BACK_OF_GRID))
            .alias("quali_pos"),
            F.coalesce(F.col("gap"), F.lit(NO_QUALIFYING_GAP)).alias("quali_gap_pct"),
            F.coalesce(F.col("d_starts"), F.lit(0)).cast("double").alias("driver_starts"),
            _rate("d_podiums", "d_starts").alias("driver_podium_rate"),
            _rate("d_wins", "d_starts").alias("driver_win_rate"),
            F.coalesce(F.col("t_entries"), F.lit(0)).cast("double").alias("team_entries"),
            _rate("t_podiums", "t_entries").alias("team_podium_rate"),
        )
    )


def _materialize(df: DataFrame, work_dir: str | None, label: str) -> DataFrame:
    """Write model inputs once so fitting passes read Parquet, not the whole lineage."""
    if work_dir is None:
        return df
    path = f"{work_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def podium_finish_model(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                        last_training_season: int = 2015, work_dir: str | None = None) -> DataFrame:
    """Podium probability of every later starter, from a model fit on earlier seasons."""
    feats = _materialize(podium_features(results, races, qualifying), work_dir, "podium-features")
    train = feats.where(F.col("race_year") <= last_training_season)
    score = feats.where((F.col("race_year") > last_training_season)
                        & F.col("driver_id").isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(PODIUM_FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.001),
    ])
    model = pipeline.fit(train)
    return model.transform(score).select(
        "result_id", "race_id", vector_to_array("probability")[1].alias("probability")
    )


def driver_pace_profiles(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Per driver: relative pace, its spread, pit stops per race and mean stop time."""
    laps = lap_times.where(F.col("milliseconds").isNotNull()).select(
        "race_id", "driver_id", "milliseconds")
    w = Window.partitionBy("race_id")
    rel = laps.withColumn("rel", F.col("milliseconds") / F.min("milliseconds").over(w))
    per_race = rel.groupBy("race_id", "driver_id").agg(
        F.percentile_approx("rel", 0.5, 1000).alias("race_pace"), F.count(F.lit(1)).alias("laps"))
    stops = pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"), F.avg("milliseconds").alias("stop_ms"))
    joined = per_race.join(stops, ["race_id", "driver_id"], "left").fillna(0, ["stops"])
    return joined.groupBy("driver_id").agg(
        F.avg("race_pace").alias("pace"),
        F.coalesce(F.stddev_samp("race_pace"), F.lit(0.0)).alias("consistency"),
        F.avg("stops").alias("stops_per_race"),
        F.avg("stop_ms").alias("mean_stop_ms"),
        F.sum("laps").alias("laps"),
        F.count(F.lit(1)).alias("races"),
    )


def driver_pace_clusters(lap_times: DataFrame, pit_stops: DataFrame, k: int = 4,
                         seed: int = 7, work_dir: str | None = None) -> DataFrame:
    """Driving-style groups: k-means over standardized pace profiles."""
    prof = _materialize(driver_pace_profiles(lap_times, pit_stops).withColumn(
        "stop_feature", F.coalesce(F.col("mean_stop_ms"), F.lit(0.0))), work_dir, "pace-profiles")
    cols = ["pace", "consistency", "stops_per_race", "stop_feature"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(prof)
    return model.transform(prof).select(
        "driver_id", F.col("cluster").cast("int").alias("cluster"), "pace", "consistency",
        "stops_per_race", "mean_stop_ms", "races", "laps",
    )
