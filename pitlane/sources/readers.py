"""Readers for raw feeds: dated text drops, whole feeds and Parquet feed archives.

Schemas are always declared, never inferred, and Spark's PERMISSIVE defaults
are the contract: an unparsable field becomes NULL and the row survives.
"""

from __future__ import annotations

import contextlib
import re
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlane.feeds import FeedSpec
from pitlane.sources.files import path_exists

DATE_FOLDER = r"(\d{4}-\d{2}-\d{2})"


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: StructType | str,
             header: bool = True, **options) -> DataFrame:
    """One CSV file, or a folder of them, under a fixed schema (header optional)."""
    return spark.read.schema(schema).options(header=str(header).lower(), **options).csv(
        _as_list(paths)
    )


def read_json(spark: SparkSession, paths: str | Sequence[str], schema: StructType | str,
              multi_line: bool = False, **options) -> DataFrame:
    """JSON lines, or multi-line JSON documents (a top-level array gives rows)."""
    return spark.read.schema(schema).options(multiLine=str(multi_line).lower(), **options).json(
        _as_list(paths)
    )


def read_feed(spark: SparkSession, spec: FeedSpec, paths: str | Sequence[str]) -> DataFrame:
    """A feed's file(s) or folder(s) with the feed's format, options and schema."""
    reader = spark.read.schema(spec.schema).options(**spec.options)
    paths = _as_list(paths)
    return reader.csv(paths) if spec.fmt == "csv" else reader.json(paths)


def drop_path(raw_root: str, file_date: str, spec: FeedSpec) -> str:
    return f"{raw_root.rstrip('/')}/{file_date}/{spec.file_name}"


def read_drop(spark: SparkSession, spec: FeedSpec, raw_root: str, file_date: str) -> DataFrame:
    """One dated drop of a feed, stamped with its ``file_date``."""
    return read_feed(spark, spec, drop_path(raw_root, file_date, spec)).withColumn(
        "file_date", F.lit(file_date)
    )


def read_drops(spark: SparkSession, spec: FeedSpec, raw_root: str,
               file_dates: Iterable[str]) -> DataFrame | None:
    """Several dated drops of a feed in one scan; ``file_date`` comes from each file's folder.

    Drops whose folder lacks the feed are skipped.  Returns None when none exists.
    """
    paths = [drop_path(raw_root, d, spec) for d in sorted(set(file_dates))]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return None
    pattern = "/" + DATE_FOLDER + "/" + re.escape(spec.file_name) + "(/|$)"
    df = read_feed(spark, spec, paths)
    return df.select(*spec.columns,
                     F.regexp_extract(F.col("_metadata.file_path"), pattern, 1).alias("file_date"))


@contextlib.contextmanager
def small_scan_tasks(spark: SparkSession, size: int = 16 << 20) -> Iterator[None]:
    """Let each task of a scan read about ``size`` bytes, or one larger file that cannot be split.

    Spark adds 4 MB for opening each file.  With hundreds of small drops beside a
    large one, tasks would get so much to read that a single one has most of the large drop.
    """
    own = {"spark.sql.files.maxPartitionBytes": size, "spark.sql.files.openCostInBytes": max(1, size // 256)}
    before = {name: spark.conf.get(name) for name in own}
    try:
        for name, value in own.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def list_files(spark: SparkSession, spec: FeedSpec, raw_root: str, file_dates: Iterable[str]) -> DataFrame | None:
    """The text files of a feed in the given drops: ``file_date``, ``file`` (its path from the drop's folder on), ``length``, ``modified``.

    Spark lists them; their contents are not read.  Returns None when no drop has the feed.
    """
    paths = [p for p in (drop_path(raw_root, d, spec) for d in sorted(set(file_dates))) if path_exists(spark, p)]
    if not paths:
        return None
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    file = F.regexp_extract("path", "/(" + DATE_FOLDER + "/" + re.escape(spec.file_name) + "(/.*)?)$", 1)
    return files.select(F.substring(file, 1, 10).alias("file_date"), file.alias("file"), "length", F.col("modificationTime").alias("modified"))


def list_drops(spark: SparkSession, raw_root: str) -> list[str]:
    """Dated drop folders under a raw root, ascending (a bounded, calendar-sized list)."""
    from pitlane.sources.files import list_dirs

    return sorted(d for d in list_dirs(spark, raw_root) if re.fullmatch(DATE_FOLDER, d))


def read_archive(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    """A Parquet archive of a feed: every drop's raw rows with their ``file_date``.

    Columns are cast to the declared feed schema, so an archive and text
    drops feed the same code.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{spec.name}.parquet")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    return df.select(*cols, F.col("file_date").cast("string").alias("file_date"))


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)
