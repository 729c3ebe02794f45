"""Parquet table writers: overwrite, append, partition overwrite and keyed merge.

No table format with a transaction log ships with plain Spark, so the keyed
merge is built from public DataFrame operations:

1. the batch is validated (schema equal to the table's, keys unique and,
   unless asked otherwise, non-NULL) before anything is written;
2. only the table partitions holding batch keys are read (a literal
   partition filter, so Spark prunes every other folder);
3. those rows are anti-joined with the batch on the key and the batch is
   added, which replaces matched rows whole, inserts new ones and deletes
   nothing;
4. the result is written to a staging folder beside the table, so a failed
   computation cannot harm the table;
5. the touched partitions are overwritten from staging with dynamic
   partition overwrite and staging is removed.

Step 5 is not atomic.  A staging folder that was fully written survives a
crash, and the next merge into the table finishes it first, so an
interrupted merge ends as if it had completed.  A merge removes only its own
staging; the folder of an interrupted one stays, marked ``_APPLIED``.  One
writer per table is assumed.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.sources.files import create_file, delete_path, list_dirs, modified, move_new, path_exists
from pitlane.sources.readers import small_scan_tasks

RACE_BUCKET = "race_bucket"
# Races per storage partition of the race-keyed tables.  A partition column
# must be a function of the merge key so an update never moves a row; ranges
# of neighbouring race ids keep a weekly drop inside a few partitions.
DEFAULT_RACE_BUCKET_WIDTH = 1024
# Files for each partition, on average, from which on a rewrite brings its rows together.
MOST_FILES = 4


class MergeRejected(ValueError):
    """A batch failed validation; the table was not touched."""


@dataclass
class MergeReport:
    table: str
    created: bool
    rows_in_batch: int
    partitions_rewritten: int
    partitions: tuple = ()


def with_race_bucket(df: DataFrame, width: int = DEFAULT_RACE_BUCKET_WIDTH) -> DataFrame:
    return df.withColumn(RACE_BUCKET, F.floor(F.col("race_id") / F.lit(width)).cast("bigint"))


def table_exists(spark: SparkSession, path: str) -> bool:
    """A written table: a committed folder, or one holding partitions or data files."""
    if not path_exists(spark, path):
        return False
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS") or bool(
        list_dirs(spark, path) or _has_files(spark, path)
    )


def _has_files(spark: SparkSession, path: str) -> bool:
    from pitlane.sources.files import _fs_and_path

    fs, hpath = _fs_and_path(spark, path)
    return any(
        st.isFile() and not st.getPath().getName().startswith(("_", "."))
        for st in fs.listStatus(hpath)
    )


def read_table(spark: SparkSession, path: str, keep_partition_column: bool = False) -> DataFrame:
    """A stored table by path; the storage-only race bucket is hidden."""
    df = spark.read.parquet(path)
    if not keep_partition_column and RACE_BUCKET in df.columns:
        df = df.drop(RACE_BUCKET)
    return df


def read_table_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A stored table, or no rows shaped like ``like`` while it holds no data file yet."""
    if table_exists(spark, path):
        try:
            return read_table(spark, path)
        except AnalysisException:
            pass
    return like.limit(0)


def clustered(df: DataFrame, partition_by: str) -> DataFrame:
    """Rows of one partition brought together, so that it gets few files; large partitions stay split."""
    return df.hint("rebalance", partition_by)


def write_overwrite(df: DataFrame, path: str, partition_by: str | None = None, gather: bool = True) -> None:
    """Replace a whole table, schema included; partitions missing from ``df`` go away.

    ``gather`` brings the rows of a partition together; without it they are written by the tasks that hold them.
    """
    df = clustered(df, partition_by) if partition_by and gather else df
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_append(spark: SparkSession, df: DataFrame, path: str,
                 partition_by: str | None = None) -> None:
    """Append rows after checking that the columns match the stored table (not idempotent)."""
    if table_exists(spark, path):
        check_same_schema(df, spark.read.parquet(path), partition_by)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: str, gather: bool = True) -> None:
    """Replace only the partitions present in ``df``; create the table if missing.

    ``gather`` brings the rows of a partition together; without it they are written by the tasks that hold them.
    """
    ((clustered(df, partition_by) if gather else df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_by).parquet(path))


def check_same_schema(batch: DataFrame, target: DataFrame, partition_by: str | None = None) -> None:
    def shape(df):
        return {f.name: f.dataType.simpleString() for f in df.schema.fields if f.name != partition_by}

    b, t = shape(batch), shape(target)
    if b != t:
        missing = sorted(set(t) - set(b))
        extra = sorted(set(b) - set(t))
        changed = sorted(k for k in set(b) & set(t) if b[k] != t[k])
        raise MergeRejected(
            f"batch schema differs from the table: missing {missing}, extra {extra}, changed {changed}"
        )


def _staging_root(path: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_staging/{name}"


def _key_condition(left: DataFrame, right: DataFrame, keys, null_safe: bool):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def _finish_staged(spark: SparkSession, staged: str, path: str, partition_by: str | None, gather: bool = True) -> None:
    df = spark.read.parquet(staged)
    if partition_by:
        write_partitions(df, path, partition_by, gather)
    else:
        write_overwrite(df, path)


def recover_pending_merge(spark: SparkSession, path: str, partition_by: str | None) -> bool:
    """Finish a merge whose staging was complete when its writer stopped.

    A table that was written as a whole after that no longer needs the merge.
    """
    root = _staging_root(path)
    done = False
    for txn in sorted(list_dirs(spark, root)):
        merged = f"{root}/{txn}/merged"
        mark = f"{root}/{txn}/_APPLIED"
        staged = modified(spark, f"{merged}/_SUCCESS")
        if not staged or path_exists(spark, mark):
            continue
        if staged >= modified(spark, f"{path}/_SUCCESS"):
            _finish_staged(spark, merged, path, partition_by)
            done = True
        create_file(spark, mark)
    return done


def remove_partitions(spark: SparkSession, path: str, partition_by: str, values: list) -> None:
    """Leave the given partitions without rows; no other partition is touched.

    Each gets one file without rows in place of its files, so a stop in between harms nothing.
    """
    none = spark.read.parquet(path).drop(partition_by).limit(0).coalesce(1)
    for value in values:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        none.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_by}={name}")


def rewrite_rows(spark: SparkSession, path: str, partition_by: str | None, gone: Column, restored: DataFrame) -> None:
    """Take the rows for which ``gone`` holds out of a table and put ``restored`` ones, of the same partitions, in.

    Only partitions with such rows are read and written.  The new content is staged first.
    Rows that stay are not shuffled, since those of a partition lie together already.
    """
    table = spark.read.parquet(path)
    # After a stop, the partitions that were done have no such rows left and stay as they are.
    touched = [r[0] for r in table.where(gone).select(F.col(partition_by) if partition_by else F.lit(None)).distinct().collect()]
    if not touched:
        return
    scope = table
    if partition_by:
        scope, restored = (scoped_target(df, partition_by, touched) for df in (table, restored))
        restored = clustered(restored, partition_by)
    content = scope.where(~F.coalesce(gone, F.lit(False))).unionByName(restored.select(*[
        F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema]))
    txn = f"{_staging_root(path)}/{uuid.uuid4().hex}"
    # Each time, a partition may get a file more; once it has many, its rows are brought together again.
    scattered = len(scope.inputFiles()) > MOST_FILES * len(touched)
    with small_scan_tasks(spark):
        content.write.parquet(f"{txn}/merged")
        _finish_staged(spark, f"{txn}/merged", path, partition_by, gather=scattered)
    if partition_by:
        left = {r[0] for r in spark.read.parquet(f"{txn}/merged").select(partition_by).distinct().collect()}
        remove_partitions(spark, path, partition_by, [v for v in touched if v not in left])
    delete_path(spark, txn)


def merge_into(spark: SparkSession, batch: DataFrame, path: str, keys: list[str] | tuple[str, ...],
               partition_by: str | None = None, null_safe_keys: bool = False,
               replace_scope: bool = False, gathered: bool = False) -> MergeReport:
    """Upsert ``batch`` into the Parquet table at ``path`` on ``keys``.

    ``replace_scope`` makes the batch the complete new content of every
    partition it touches (rows of those partitions missing from the batch are
    removed); marts use it to recompute whole seasons.  ``gathered`` says that
    the batch's rows of each partition lie in one task: a new table is then
    the staged batch itself, not written again.
    """
    keys = list(keys)
    recover_pending_merge(spark, path, partition_by)
    txn_root = f"{_staging_root(path)}/{uuid.uuid4().hex}"
    try:
        report = _merge_staged(spark, batch, path, keys, partition_by, null_safe_keys,
                               replace_scope, txn_root, gathered)
    except Exception:
        # Keep a fully staged merge for recovery; drop anything incomplete.
        if not path_exists(spark, f"{txn_root}/merged/_SUCCESS"):
            delete_path(spark, txn_root)
        raise
    delete_path(spark, txn_root)
    return report


def _merge_staged(spark, batch, path, keys, partition_by, null_safe_keys, replace_scope,
                  txn_root, gathered=False) -> MergeReport:
    # Stage the batch once: validation, partition listing and the merge then
    # read compact Parquet instead of recomputing the batch's lineage.
    if gathered:
        # Grouped by partition as well, keys that lie together are compared without a shuffle.
        rows = _validate_keys(batch, keys, null_safe_keys, [partition_by])
        write_overwrite(batch, f"{txn_root}/batch", partition_by, gather=False)
        staged = spark.read.schema(batch.schema).parquet(f"{txn_root}/batch")
    else:
        batch.write.mode("overwrite").parquet(f"{txn_root}/batch")
        staged = spark.read.parquet(f"{txn_root}/batch")
        rows = _validate_keys(staged, keys, null_safe_keys)
    touched = _touched_partitions(staged, partition_by) if partition_by else []

    target = None
    if table_exists(spark, path):
        try:
            target = spark.read.parquet(path)
        except AnalysisException:
            target = None  # written but still without any data file
    if target is None:
        if not (gathered and rows and move_new(spark, f"{txn_root}/batch", path)):
            write_overwrite(staged, path, partition_by)
        return MergeReport(path, True, rows, len(touched) if partition_by else 1)

    check_same_schema(staged, target, partition_by)
    # Partition values are re-typed by discovery on read; align the batch to them.
    staged = staged.select(*[
        F.col(c).cast(target.schema[c].dataType).alias(c) if c == partition_by else F.col(c)
        for c in target.columns
    ])
    if partition_by:
        if not touched:
            return MergeReport(path, False, 0, 0)
        # Re-typed like the stored partition column.
        touched = [r[0] for r in spark.createDataFrame([(v,) for v in touched], "v STRING")
                   .select(F.col("v").cast(target.schema[partition_by].dataType)).collect()] \
            if any(v is not None for v in touched) else touched
        target = scoped_target(target, partition_by, touched)
    else:
        touched = [None]
    if replace_scope:
        # The batch is the complete new content of its partitions: swap them in.
        _finish_staged(spark, f"{txn_root}/batch", path, partition_by)
        return MergeReport(path, False, rows, len(touched), tuple(touched))
    # Equal keys share a race and so a race bucket: rows dealt out by bucket are joined, and written, as they lie.
    by_bucket = partition_by == RACE_BUCKET
    batch_keys = staged.select(*keys, *[partition_by] * by_bucket)
    same_key = _key_condition(target, batch_keys, keys, null_safe_keys)
    if by_bucket:
        same_key = same_key & target[partition_by].eqNullSafe(batch_keys[partition_by])
        target, batch_keys, staged = (df.repartition(partition_by) for df in (target, batch_keys, staged))
    with joins_keep_partitions(spark):
        merged = target.join(batch_keys, same_key, "left_anti").unionByName(staged)
        merged.write.mode("overwrite").parquet(f"{txn_root}/merged")
    _finish_staged(spark, f"{txn_root}/merged", path, partition_by, gather=not by_bucket)
    return MergeReport(path, False, rows, len(touched))


@contextlib.contextmanager
def joins_keep_partitions(spark: SparkSession) -> Iterator[None]:
    """Join rows where they lie if both sides are dealt out by some of the join's columns."""
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def scoped_target(target: DataFrame, partition_by: str, values: list) -> DataFrame:
    """The target rows in the given partitions: a literal filter Spark prunes folders with."""
    scope = F.col(partition_by).isin([v for v in values if v is not None])
    if any(v is None for v in values):
        scope = scope | F.col(partition_by).isNull()
    return target.where(scope)


def _touched_partitions(batch: DataFrame, partition_by: str) -> list:
    """The partitions that a batch touches: a list bounded by the storage layout, never by the data size."""
    found = {r[0] for r in batch.select(F.col(partition_by).cast("string")).distinct().collect()}
    return sorted(found - {None}) + [None] * (None in found)


def _validate_keys(batch: DataFrame, keys: list[str], null_safe: bool, together: Sequence[str] = ()) -> int:
    """Check a batch for NULL and duplicate keys and return its row count.

    Raises ``MergeRejected`` before anything is written to the table.  Columns
    that follow from the key, and by which the rows lie ``together``, may be named.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    per_key = batch.groupBy(*together, *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(null_key.cast("int")).alias("nk"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.max("nk"), F.lit(0)).alias("nulls"),
        F.coalesce(F.max((F.col("n") > 1).cast("int")), F.lit(0)).alias("dups"),
    ).collect()[0]
    if totals["nulls"] and not null_safe:
        raise MergeRejected(f"batch holds NULL keys in {keys}")
    if totals["dups"]:
        raise MergeRejected(f"batch holds duplicate keys on {keys}")
    return int(totals["rows"])
