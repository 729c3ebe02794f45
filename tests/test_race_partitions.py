"""Laps stored by race: each drop replaces its races, and all tasks share the races' files."""

import os

from pitlane.plans import ingest


def test_races_are_written_by_several_tasks_and_replaced_whole(spark, scratch):
    raw, path = os.path.join(scratch, "raw"), os.path.join(scratch, "laps")
    # Laps made up for the test; the second drop has one race again and one lap without a race.
    for date, lines in (("2021-03-21", [f"{r},1,{n},1,,90000" for r in range(1, 21) for n in (1, 2)]), ("2021-03-28", ["3,1,1,1,,91000", ",1,1,1,,1"])):
        os.makedirs(os.path.join(raw, date, "lap_times"))
        with open(os.path.join(raw, date, "lap_times", "part.csv"), "w") as f:
            f.write("\n".join(lines) + "\n")
        ingest.overwrite_race_partitions(spark, raw, path, "t", [date])
    rows = spark.read.parquet(path)
    assert rows.count() == 19 * 2 + 2
    assert [(r.lap, r.milliseconds) for r in rows.where("race_id = 3").collect()] == [(1, 91000)]
    tasks = {f.split("-")[1] for _, _, files in os.walk(path) for f in files if f.startswith("part-")}
    assert len(tasks) > 1
