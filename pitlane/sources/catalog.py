"""Catalog tables: external tables over raw files, and names for written tables.

Uses the session catalog through Spark SQL and ``spark.catalog``; names are
two-part (``database.table``).  Dropping a name never touches its files: a
managed table, whose files would go with its name, is refused.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitlane.feeds import FEEDS, FeedSpec
from pitlane.sinks.writers import clustered, write_overwrite

RAW_DATABASE = "f1_raw"
PROCESSED_DATABASE = "f1_processed"
PRESENTATION_DATABASE = "f1_presentation"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def reset_layer(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Leave a layer's database without table names, and create it if it is missing."""
    ensure_database(spark, database, location)
    tables = [t for t in spark.catalog.listTables(database) if not t.isTemporary]
    if managed := [t.name for t in tables if t.tableType == "MANAGED"]:
        raise ValueError(f"{database} holds managed tables, which would lose their files: {managed}")
    for table in tables:
        drop_name(spark, f"`{database}`.`{table.name}`")


def drop_name(spark: SparkSession, name: str) -> None:
    """Forget a table's name, if there is one; its files stay."""
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind == "MANAGED":
            raise ValueError(f"{name} is a managed table and would lose its files")
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")


def external_table(spark: SparkSession, name: str, path: str, fmt: str,
                   schema: StructType | str, **options) -> DataFrame:
    """Declare (or re-declare) ``name`` over files at ``path`` read with ``schema``."""
    drop_name(spark, name)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **options)


def external_csv_table(spark: SparkSession, name: str, path: str, schema, header: bool = False):
    return external_table(spark, name, path, "csv", schema, header=str(header).lower())


def external_json_table(spark: SparkSession, name: str, path: str, schema,
                        multi_line: bool = False):
    return external_table(spark, name, path, "json", schema, multiLine=str(multi_line).lower())


def register_feed(spark: SparkSession, spec: FeedSpec, path: str,
                  database: str = RAW_DATABASE) -> DataFrame:
    """An external table over one raw feed, with the feed's format, options and schema."""
    return external_table(spark, f"{database}.{spec.name}", path, spec.fmt, spec.schema,
                          **spec.options)


def register_raw_layer(spark: SparkSession, raw_root: str, database: str = RAW_DATABASE,
                       location: str | None = None) -> dict[str, DataFrame]:
    """Make all eight raw feeds under ``raw_root`` queryable by name."""
    ensure_database(spark, database, location)
    root = raw_root.rstrip("/")
    return {
        name: register_feed(spark, spec, f"{root}/{spec.file_name}", database)
        for name, spec in FEEDS.items()
    }


def register_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> bool:
    """Point ``name`` at a written Parquet table, replacing an earlier declaration.

    Returns False (and registers nothing) while the table holds no data file
    to take a schema from.
    """
    drop_name(spark, name)
    try:
        spark.catalog.createTable(name, path=path, source="parquet")
    except AnalysisException:
        return False
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return True


def overwrite_by_name(df: DataFrame, name: str, root: str, partition_by: str | None = None) -> str:
    """Replace what ``name`` shows, schema included, so that readers find the old or the new table whole.

    The rows go to a new folder under ``root``; only when all are written does
    the name, a view, lead there in one step.  A stopped overwrite therefore
    leaves the old table in use, and ``df`` may read the very table that it
    replaces.  Earlier folders stay for jobs that still read them.  An external
    table of that name is forgotten first, and a managed one refused.

    Returns:
        The new folder.
    """
    spark = df.sparkSession
    kind = spark.catalog.getTable(name).tableType if spark.catalog.tableExists(name) else None
    if kind == "MANAGED":
        raise ValueError(f"{name} is a managed table and would lose its files")
    path = f"{root.rstrip('/')}/{name.rpartition('.')[2]}-{uuid.uuid4().hex}"
    write_overwrite(df, path, partition_by)
    if kind != "VIEW":
        drop_name(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return path


def save_managed_table(df: DataFrame, name: str, partition_by: str | None = None, gather: bool = True) -> None:
    """Create or replace a managed Parquet table (data under the database location).

    ``gather`` brings the rows of a partition together, so that it gets few files.
    """
    df = clustered(df, partition_by) if partition_by and gather else df
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(name)
