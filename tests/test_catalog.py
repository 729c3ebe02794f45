"""Layers hold table names; emptying a layer never costs files."""

import pytest
from pyspark.sql import functions as F
from pitlane.functions.scalars import partition_column_last
from pitlane.sources import catalog


def test_reset_layer_forgets_names_and_keeps_files(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t")
    catalog.ensure_database(spark, "reset_test", f"{scratch}/reset_test.db")
    catalog.register_table(spark, "reset_test.t", f"{scratch}/t")
    catalog.reset_layer(spark, "reset_test")
    assert spark.catalog.listTables("reset_test") == []
    assert spark.read.parquet(f"{scratch}/t").count() == 3


def test_managed_table_is_replaced_but_never_dropped(spark, scratch):
    catalog.ensure_database(spark, "managed_test", f"{scratch}/managed_test.db")
    df = spark.createDataFrame([(2021, "Red"), (2022, "Blue")], "race_year INT, team STRING")
    for rows in (df, df.where("race_year = 2022")):
        catalog.save_managed_table(partition_column_last(rows, "race_year"), "managed_test.t", "race_year")
    with pytest.raises(ValueError):
        catalog.reset_layer(spark, "managed_test")
    with pytest.raises(ValueError):
        catalog.register_table(spark, "managed_test.t", f"{scratch}/other")
    table = spark.table("managed_test.t")
    assert table.columns == ["team", "race_year"]
    assert [tuple(r) for r in table.collect()] == [("Blue", 2022)]


def test_stopped_overwrite_leaves_the_old_table_in_use(spark, scratch):
    catalog.ensure_database(spark, "switch_test", f"{scratch}/switch_test.db")
    name = "switch_test.teams"
    spark.createDataFrame([(2020, "Red")], "race_year INT, team STRING").write.parquet(f"{scratch}/teams")
    catalog.register_table(spark, name, f"{scratch}/teams")

    stopped = spark.table(name).withColumn("team", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        catalog.overwrite_by_name(stopped, name, scratch, "race_year")
    assert [tuple(r) for r in spark.table(name).collect()] == [(2020, "Red")]

    # The new rows come from the table that they replace, first an external one and then a view.
    for year in (2021, 2022):
        old = spark.table(name)
        more = old.select("race_year", "team").union(spark.createDataFrame([(year, "Blue")], old.select("race_year", "team").schema))
        catalog.overwrite_by_name(more.withColumn("points", F.lit(1.5)), name, scratch, "race_year")
    table = spark.table(name)
    assert table.columns == ["team", "points", "race_year"]
    assert sorted(map(tuple, table.collect())) == [("Blue", 1.5, 2021), ("Blue", 1.5, 2022), ("Red", 1.5, 2020)]
    assert "PartitionFilters: [isnotnull(race_year" in table.where("race_year = 2021")._jdf.queryExecution().toString()
    assert spark.read.parquet(f"{scratch}/teams").count() == 1


def test_overwrite_by_name_spares_managed_tables(spark, scratch):
    catalog.ensure_database(spark, "spare_test", f"{scratch}/spare_test.db")
    catalog.save_managed_table(spark.range(2), "spare_test.t")
    with pytest.raises(ValueError):
        catalog.overwrite_by_name(spark.range(3), "spare_test.t", scratch)
    assert spark.table("spare_test.t").count() == 2
