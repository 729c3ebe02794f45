"""Physical plans: no Python evaluation or Cartesian products, filters reach the scans."""

from pyspark.sql import functions as F

from pitlane import jobs
from pitlane.plans.processed import processed
from pitlane.sinks.writers import merge_into, scoped_target

BAD_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_stay_in_the_jvm(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    for job in (jobs.race_results, jobs.driver_standings, jobs.rolling_form,
                jobs.lap_record_progression, jobs.top_lap_times_per_circuit, jobs.race_report):
        plan = _plan(job(spark, tables))
        assert not any(op in plan for op in BAD_OPERATORS), (job.__name__, plan)


def test_key_filters_reach_the_parquet_scan(spark, data_dir):
    df = processed(spark, f"{data_dir}/sf0.001", "lap_times").select("race_id", "lap")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(raceId), IsNotNull(driverId), IsNotNull(lap)" in plan
    # One scan, reading only the key columns the projection needs (the
    # rejected-drop list is known up front and applied as a scan filter).
    schemas = [part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]]
    assert schemas == ["raceId:bigint,driverId:bigint,lap:int"], schemas


def test_top_k_is_cut_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.top_lap_times_per_circuit(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_merge_reads_only_touched_partitions(spark, scratch):
    path = f"{scratch}/t"
    schema = "k BIGINT, v STRING, b BIGINT"
    merge_into(spark, spark.createDataFrame([(1, "a", 0), (1500, "c", 1)], schema), path, ["k"],
               partition_by="b")
    target = scoped_target(spark.read.parquet(path), "b", [1])
    plan = _plan(target)
    assert "PartitionFilters: [isnotnull(b" in plan and "b#" in plan
    assert target.select(F.count(F.lit(1))).collect()[0][0] == 1
