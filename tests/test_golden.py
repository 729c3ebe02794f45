"""The two-drop golden case: ties, NULLs, orphans, a duplicate and a correction."""

from pyspark.sql import functions as F

from feeds_fixture import write_golden_drops
from pitlane.plans import ingest
from pitlane.sinks.writers import read_table

SOURCE = "test feed"


def _standings(spark, store, name, key):
    df = read_table(spark, store.presentation(name))
    return {(r["race_year"], r[key]): (r["total_points"], r["wins"], r["rank"]) for r in df.collect()}


def test_golden_two_drops(spark, scratch):
    raw = f"{scratch}/raw"
    dates = write_golden_drops(raw)
    store = ingest.Store(f"{scratch}/store")

    ingest.replay_drops(spark, raw, store, SOURCE, dates[:1], drops_per_step=1)
    assert ingest.processed_table(spark, store, "results").count() == 6
    assert read_table(spark, store.presentation("race_results")).count() == 6
    drivers = _standings(spark, store, "driver_standings", "driver_name")
    assert drivers[(2021, "Ada North")] == (10.0, 1, 1)
    assert drivers[(2021, "Ben South")] == (6.0, 0, 2)

    ingest.replay_drops(spark, raw, store, SOURCE, dates, drops_per_step=1)
    assert ingest.processed_table(spark, store, "results").count() == 11
    assert read_table(spark, store.presentation("race_results")).count() == 9

    drivers = _standings(spark, store, "driver_standings", "driver_name")
    assert drivers[(2020, "Ada North")] == (10.0, 1, 1)
    assert drivers[(2020, "Ben South")] == (4.5, 0, 2)
    assert drivers[(2020, "Cy East")] == (4.5, 0, 2)
    assert drivers[(2020, "Di West")] == (0.0, 0, 4)
    assert drivers[(2021, "Ada North")] == (10.0, 1, 1)
    assert drivers[(2021, "Cy East")] == (10.0, 1, 1)
    assert drivers[(2021, "Ben South")] == (10.0, 0, 3)
    assert drivers[(2021, "Di West")] == (None, 0, 4)

    teams = _standings(spark, store, "constructor_standings", "team")
    assert teams[(2020, "Red")] == (10.0, 1, 1)
    assert teams[(2020, "Blue")] == (9.0, 0, 2)
    assert teams[(2021, "Blue")] == (20.0, 1, 1)
    assert teams[(2021, "Red")] == (10.0, 1, 2)


def test_golden_replay_changes_nothing(spark, scratch):
    raw = f"{scratch}/raw"
    dates = write_golden_drops(raw)
    store = ingest.Store(f"{scratch}/store")
    ingest.replay_drops(spark, raw, store, SOURCE, dates)
    before = {tuple(r) for r in ingest.processed_table(spark, store, "results")
              .drop("ingestion_date").collect()}
    report = ingest.ingest_drops(spark, "results", raw, store, SOURCE, dates)
    assert report.drops == [] and report.skipped == dates
    after = {tuple(r) for r in ingest.processed_table(spark, store, "results")
             .drop("ingestion_date").collect()}
    assert before == after


def test_golden_start_time_and_names(spark, scratch):
    raw = f"{scratch}/raw"
    dates = write_golden_drops(raw)
    store = ingest.Store(f"{scratch}/store")
    for name in ("races", "drivers"):
        ingest.ingest_drops(spark, name, raw, store, SOURCE, dates)
    races = {r["race_id"]: r["race_timestamp"] for r in
             ingest.processed_table(spark, store, "races").collect()}
    assert races[1] is not None and races[1].hour == 14
    assert races[3] is None and races[4] is None
    names = {r["driver_id"]: r["name"] for r in
             ingest.processed_table(spark, store, "drivers").collect()}
    assert names[1] == "Ada North"
    assert ingest.processed_table(spark, store, "drivers").where(F.col("file_date") == dates[-1]) \
        .count() == 4
