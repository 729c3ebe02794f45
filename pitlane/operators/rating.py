"""Pairwise Elo ratings updated race by race.

Each race's update depends on the ratings every entrant carried into it, so
races must be taken in order: there is no associative way to split the
history.  The work is cut by season instead: one Spark step per season
joins the season's placings with the current ratings of its drivers and
folds the season's races in order inside one ``applyInPandas`` group (a
season, never the whole history).  Ratings carried between seasons are a
table with one row per driver, written to the work folder after each step.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.operators.steps import StepTables

INITIAL_RATING = 1500.0
K_FACTOR = 32.0

_STATE_SCHEMA = "driver_id BIGINT, rating DOUBLE, races_rated BIGINT"


def _fold_season(rows: pd.DataFrame) -> pd.DataFrame:
    """Apply one season's races in (round, race_id) order to the carried ratings."""
    rows = rows.sort_values(["round", "race_id"], na_position="first", kind="mergesort")
    rating: dict[int, float] = {}
    rated: dict[int, int] = {}
    for d, r0, n0 in zip(rows["driver_id"], rows["rating"], rows["races_rated"]):
        rating.setdefault(int(d), float(r0))
        rated.setdefault(int(d), int(n0))
    drivers = rows["driver_id"].to_numpy("int64")
    orders = rows["po"].to_numpy("float64", na_value=np.nan)
    races = rows["race_id"].to_numpy("int64")
    borders = [0, *(np.flatnonzero(np.diff(races)) + 1), len(rows)]
    for start, end in zip(borders, borders[1:]):
        n = end - start
        if n < 2:
            continue
        ids, po = drivers[start:end], orders[start:end]
        r = np.array([rating[int(i)] for i in ids])
        expected = 1.0 / (1.0 + 10.0 ** ((r[None, :] - r[:, None]) / 400.0))
        score = np.where(po[:, None] < po[None, :], 1.0,
                         np.where(po[:, None] == po[None, :], 0.5, 0.0))
        np.fill_diagonal(expected, 0.0)
        np.fill_diagonal(score, 0.0)
        delta = (K_FACTOR / (n - 1)) * (score - expected).sum(axis=1)
        for i, d in enumerate(ids):
            rating[int(d)] = r[i] + delta[i]
            rated[int(d)] += 1
    return pd.DataFrame({
        "driver_id": list(rating.keys()),
        "rating": [rating[d] for d in rating],
        "races_rated": [rated[d] for d in rating],
    })


def elo_ratings(placings: DataFrame, work_dir: str) -> DataFrame:
    """Final Elo rating and number of rated races per driver.

    ``placings``: race_year, round, race_id, driver_id, po (one row per race
    and driver; races with a NULL year are not passed in).
    """
    spark = placings.sparkSession
    tables = StepTables(spark, work_dir, "elo")
    rows = tables.write("placings", placings.select("race_year", "round", "race_id", "driver_id", "po"),
                        partition_by="race_year")
    seasons = sorted(r[0] for r in rows.select("race_year").distinct().collect())
    state = spark.createDataFrame([], _STATE_SCHEMA)
    for season in seasons:
        season_rows = rows.where(F.col("race_year") == season)
        carried = season_rows.join(state, "driver_id", "left").select(
            "race_year", "round", "race_id", "driver_id", "po",
            F.coalesce("rating", F.lit(INITIAL_RATING)).alias("rating"),
            F.coalesce("races_rated", F.lit(0)).cast("bigint").alias("races_rated"),
        )
        updated = carried.groupBy("race_year").applyInPandas(_fold_season, _STATE_SCHEMA)
        kept = state.join(season_rows.select("driver_id"), "driver_id", "left_anti")
        state = tables.write("ratings", kept.unionByName(updated))
    tables.remove("placings")
    return state.where(F.col("races_rated") > 0)
