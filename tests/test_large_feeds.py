"""Rows of large feeds are brought together by race once, and reduced to the same rows."""

from pyspark.sql import functions as F

from pitlane.feeds import feed
from pitlane.operators import drops
from pitlane.operators.drops import by_race, drop_rows, latest_per_key, rejected_drop_dates, to_processed
from pitlane.plans import ingest
from pitlane.sinks import writers
from pitlane.sinks.writers import RACE_BUCKET
from pitlane.sources.readers import list_drops, read_drops, small_scan_tasks


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_feed_is_shuffled_once_and_not_reduced_before(spark):
    spec = feed("lap_times")
    laps = [(r, d, n, d, None, 90000 + w, f"2021-03-0{w}") for r in (1, 2, None) for d in (1, 2) for n in (1, 2) for w in (1, 2)]
    laps += [laps[0], (2, 1, 1, 9, None, 1, "2021-03-02")]
    raw = spark.createDataFrame(laps, spec.ddl + ", file_date STRING")
    small, large = (drop_rows(by_race(raw, spec, size, piece_bytes=10), spec) for size in (10, 11))
    assert rejected_drop_dates(small, spec) == rejected_drop_dates(large, spec) == ["2021-03-02"]
    expected, found = (latest_per_key(rows, spec) for rows in (small, large))
    assert sorted(map(str, expected.collect())) == sorted(map(str, found.collect()))
    plan = _plan(found.groupBy("raceId", "driverId").count())
    assert plan.count("Exchange") == 1
    assert plan.index("Aggregate") < plan.index("Exchange") and "Aggregate" not in plan[plan.index("Exchange"):]


def _lap_drops(folder, laps_by_date):
    for date, laps in laps_by_date.items():
        (folder / date / "lap_times").mkdir(parents=True)
        (folder / date / "lap_times" / "laps.csv").write_text("".join(f"{lap}\n" for lap in laps))


def test_loads_of_large_feeds_shuffle_rows_once_and_store_the_same_table(spark, tmp_path, monkeypatch):
    _lap_drops(tmp_path / "raw", {
        "2021-03-07": [f"{race},{driver},1,{driver},1:30.0,90000" for race in (1, 2, 5) for driver in (1, 2)] + [",1,1,1,1:30.0,90000"],
        "2021-03-14": ["1,1,1,2,1:31.0,91000", "5,3,1,3,1:32.0,92000"],
        "2021-03-21": ["1,1,1,2,1:33.0,93000", "1,1,1,3,1:34.0,94000"],
        "2021-03-28": ["2,1,1,1,1:29.0,89000", "9,1,1,1,1:28.0,88000"],
    })
    raw, found = str(tmp_path / "raw"), {}
    for kind, piece_bytes in (("small", 1 << 30), ("large", 1)):
        monkeypatch.setattr(drops, "PIECE_BYTES", piece_bytes)
        store = ingest.Store(str(tmp_path / kind), race_bucket_width=2)
        reports = [ingest.ingest_drops(spark, "lap_times", raw, store, "t", dates, register=False)
                   for dates in (["2021-03-07", "2021-03-14", "2021-03-21"], ["2021-03-28"])]
        full = ingest.Store(str(tmp_path / f"{kind}-full"), race_bucket_width=2)
        ingest.full_load(spark, raw, full, "t")
        tables = [ingest.processed_table(spark, s, "lap_times").drop("ingestion_date").collect() for s in (store, full)]
        found[kind] = [sorted(map(str, t)) for t in tables], [(r.rejected, r.counts) for r in reports]
    assert found["small"] == found["large"]
    assert len(found["large"][0][0]) == 8 and found["large"][1][0][0] == ["2021-03-21"]

    spec = feed("lap_times")
    rows, together = ingest.stage_rows(read_drops(spark, spec, raw, ["2021-03-07"]), spec, 100, str(tmp_path / "staged"), 2)
    assert together and "Exchange" not in _plan(latest_per_key(drop_rows(rows, spec), spec))
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("staged_")]


def test_keys_of_a_dealt_feed_are_checked_without_a_shuffle(spark, tmp_path):
    _lap_drops(tmp_path / "raw", {"2021-03-07": [f"{race},1,1,1,1:30.0,90000" for race in (1, 2, 5)]})
    spec = feed("lap_times")
    rows, _ = ingest.stage_rows(read_drops(spark, spec, str(tmp_path / "raw"), ["2021-03-07"]), spec, 32 << 20, str(tmp_path / "staged"), 2)
    batch = to_processed(latest_per_key(drop_rows(rows, spec), spec), spec, "t")
    per_key = batch.groupBy(RACE_BUCKET, *spec.processed_key).count()
    assert per_key.count() == 3 and "Exchange" not in _plan(per_key)


def test_files_of_a_large_drop_are_shared_by_tasks(spark, tmp_path):
    _lap_drops(tmp_path, {f"2021-{month:02}-{day:02}": ["1,1,1,1,1:30.0,90000"] for month in (4, 5) for day in range(1, 31)})
    _lap_drops(tmp_path, {"2021-03-07": []})
    for n in range(4):
        (tmp_path / "2021-03-07" / "lap_times" / f"{n}.csv").write_text("1,1,1,1,1:30.0,90000\n" * 1000)
    raw = read_drops(spark, feed("lap_times"), str(tmp_path), list_drops(spark, str(tmp_path)))

    def tasks():
        return raw.select("file_date", F.spark_partition_id().alias("task")).where("file_date = '2021-03-07'").distinct().count()

    before = tasks()
    with small_scan_tasks(spark, 30_000):
        assert tasks() == 4 > before
    assert tasks() == before


def test_rewriting_a_partition_leaves_the_rows_that_stay_where_they_are(spark, tmp_path, monkeypatch):
    path, gathered, write = str(tmp_path / "t"), [], writers.write_partitions
    spark.range(20).selectExpr("id", "id % 2 AS part", "'old' AS file_date").repartition(1).write.partitionBy("part").parquet(path)
    monkeypatch.setattr(writers, "write_partitions", lambda df, to, by, gather=True: (gathered.append(gather), write(df, to, by, gather)))
    restored = spark.createDataFrame([(3, 1, "new")], "id LONG, part LONG, file_date STRING")
    writers.rewrite_rows(spark, path, "part", F.col("id").isin(3, 5), restored)
    rows = {r.id: r.file_date for r in spark.read.parquet(path).collect()}
    assert rows == {n: "new" if n == 3 else "old" for n in range(20) if n != 5}
    assert gathered == [False]


def test_merging_into_race_buckets_shuffles_the_stored_rows_once(spark, tmp_path, monkeypatch):
    path, gathered, write = str(tmp_path / "t"), [], writers.write_partitions
    monkeypatch.setattr(writers, "write_partitions", lambda df, to, by, gather=True: (gathered.append(gather), write(df, to, by, gather)))

    def rows(ids, value):
        return writers.with_race_bucket(spark.createDataFrame([(i, value) for i in ids], "race_id LONG, value STRING"), 4)

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for ids, value in ((range(12), "old"), ((1, 5, 13), "new")):
            writers.merge_into(spark, rows(ids, value), path, ["race_id"], writers.RACE_BUCKET)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r.race_id: r.value for r in spark.read.parquet(path).collect()} == {i: "new" if i in (1, 5, 13) else "old" for i in range(14) if i != 12}
    assert spark.read.parquet(path).count() == 13 and gathered == [False]
