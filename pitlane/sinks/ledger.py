"""Small tables that record what each job has applied.

``drops`` has one row for every drop that a job handled, appended after the
job's writes succeeded: what became of the drop, and of its rows.  ``files``
has one row for every text file that a keyed load has read, with its size
and time, so that a file that arrives or changes later is noticed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.sources.files import path_exists

COUNTS = ("accepted_rows", "inserted_rows", "replaced_rows", "outdated_rows")
LEDGER_SCHEMA = "job STRING, file_date STRING, outcome STRING, applied_at TIMESTAMP, run STRING, " + ", ".join(
    f"{c} BIGINT" for c in COUNTS)
FILES_SCHEMA = "job STRING, file_date STRING, file STRING, length BIGINT, modified TIMESTAMP"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def drop_records(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Every record of every job, with the row counts of keyed loads."""
    return _read(spark, ledger_path, LEDGER_SCHEMA)


def drop_outcomes(spark: SparkSession, ledger_path: str, job: str) -> dict[str, str]:
    """What last became of each drop that a job handled; one entry for each drop."""
    if not path_exists(spark, ledger_path):
        return {}
    last = drop_records(spark, ledger_path).where(F.col("job") == job).groupBy("file_date").agg(F.max_by("outcome", "applied_at"))
    return {r[0]: r[1] for r in last.collect()}


def applied_drops(spark: SparkSession, ledger_path: str, job: str) -> set[str]:
    return set(drop_outcomes(spark, ledger_path, job))


def record_drops(spark: SparkSession, ledger_path: str, job: str, outcomes: Iterable[tuple[str, str]], run: str | None = None,
                 counts: dict[str, tuple[int, ...]] | None = None) -> None:
    """Append (file_date, outcome) rows for ``job``; ``counts`` has the ``COUNTS`` of a drop's rows."""
    rows = [(job, d, o, run, *(counts or {}).get(d, (None,) * len(COUNTS))) for d, o in outcomes]
    if not rows:
        return
    schema = "job STRING, file_date STRING, outcome STRING, run STRING, " + ", ".join(f"{c} BIGINT" for c in COUNTS)
    df = spark.createDataFrame(rows, schema).withColumn("applied_at", F.current_timestamp())
    df.coalesce(1).write.mode("append").parquet(ledger_path)


def new_files(found: DataFrame, files_path: str, job: str) -> DataFrame:
    """Those of the ``found`` files that the job has not read, or that have changed since."""
    spark = found.sparkSession
    if not path_exists(spark, files_path):
        return found
    known = _read(spark, files_path, FILES_SCHEMA).where(F.col("job") == job)
    return found.join(known, ["file", "length", "modified"], "left_anti")


def record_files(found: DataFrame, files_path: str, job: str) -> None:
    found.select(F.lit(job).alias("job"), "file_date", "file", "length", "modified").coalesce(1).write.mode("append").parquet(files_path)
