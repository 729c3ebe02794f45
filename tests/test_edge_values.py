"""Missing values in conflict checks, untimed opening laps and overlong durations."""

from pyspark.sql import functions as F

from pitlane.feeds import feed
from pitlane.functions.scalars import duration_ms
from pitlane.operators.drops import conflicting_drops, latest_per_key
from pitlane.plans.racing import gap_to_leader


def constructors(spark, rows):
    spec = feed("constructors")
    return spark.createDataFrame(rows, "constructorId long, constructorRef string, name string, nationality string, url string, file_date string").select(
        *spec.columns, "file_date"), spec


def test_values_that_trade_places_with_null_conflict(spark):
    rows, spec = constructors(spark, [(1, "x", None, "n", "u", "2021-03-21"), (1, None, "x", "n", "u", "2021-03-21"),
                                      (2, "x", None, "n", "u", "2021-03-28"), (2, "x", None, "n", "u", "2021-03-28")])
    assert [r[0] for r in conflicting_drops(rows, spec).collect()] == ["2021-03-21"]


def test_latest_drop_wins_and_keeps_its_date(spark):
    rows, spec = constructors(spark, [(1, "a", "old", "n", "u", "2021-03-21"), (1, "a", "new", "n", "u", "2021-04-04")])
    assert [(r.name, r.file_date) for r in latest_per_key(rows, spec).collect()] == [("new", "2021-04-04")]


def test_gap_leaves_out_lap_zero(spark):
    laps = spark.createDataFrame([(1, 1, 0, 5000), (1, 1, 1, 90000), (1, 2, 1, 91000)], "race_id long, driver_id long, lap int, milliseconds int")
    assert sorted((r.driver_id, r.elapsed_ms, r.gap_ms) for r in gap_to_leader(laps).collect()) == [(1, 90000, 0), (2, 91000, 1000)]


def test_overlong_duration_is_null(spark):
    texts = spark.createDataFrame([("1:02.003",), ("9" * 30 + ".000",), ("9" * 30 + ":01.000",)], "t string")
    assert [r[0] for r in texts.select(duration_ms(F.col("t"))).collect()] == [62003, None, None]
