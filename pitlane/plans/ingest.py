"""Loading raw feed drops into the processed layer, and refreshing the marts.

Layout under a store root::

    processed/<feed>/          Parquet, facts partitioned by race_bucket
    presentation/<mart>/       Parquet, partitioned by race_year
    quarantine/<feed>/         set-aside rows, partitioned by file_date and reason
    feed_text/                 records saved from the feeds' text lines
    undone/<file_date>/        what taking a drop back changed
    _ledger/                   which drops each job applied, and what became of their rows
    _files/                    which text files the keyed loads have read
    _staging/                  transient, removed after each step

``ingest_drops`` is the weekly load of one feed: one dated drop, or a
backlog of them applied together.  A drop is loaded when one of its files is
new or has changed, so re-running a load changes nothing, and a file that
arrives late is loaded once.  The order of arrival does not matter: a key
shows its row of the latest drop that has it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.feeds import FEEDS, FeedSpec, feed
from pitlane.functions.scalars import nulls_last_order
from pitlane.operators.drops import (
    drop_rows,
    latest_per_key,
    race_pieces,
    rejected_drop_dates,
    set_aside_rows,
    storage_bucket,
    to_processed,
)
from pitlane.plans import marts
from pitlane.sinks.ledger import applied_drops, drop_outcomes, drop_records, new_files, record_drops, record_files
from pitlane.sinks.writers import (
    DEFAULT_RACE_BUCKET_WIDTH,
    RACE_BUCKET,
    MergeReport,
    merge_into,
    read_table,
    read_table_or_empty,
    remove_partitions,
    rewrite_rows,
    scoped_target,
    table_exists,
    with_race_bucket,
    write_append,
    write_overwrite,
    write_partitions,
)
from pitlane.sources.catalog import (
    PRESENTATION_DATABASE,
    PROCESSED_DATABASE,
    ensure_database,
    register_table,
)
from pitlane.sources.files import delete_path, path_exists
from pitlane.sources.readers import list_drops, list_files, read_drops, small_scan_tasks


# How many times as large the feeds' text is as the same rows in Parquet; compressed text is about as small.
TEXT_TO_PARQUET = 5
COMPRESSED = r"\.(gz|bz2|lz4|snappy|zst|deflate)$"


@dataclass
class Store:
    """Paths of one deployment's processed, presentation and bookkeeping data."""

    root: str
    race_bucket_width: int = DEFAULT_RACE_BUCKET_WIDTH

    def processed(self, name: str) -> str:
        return f"{self.root}/processed/{name}"

    def presentation(self, name: str) -> str:
        return f"{self.root}/presentation/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    @property
    def feed_text(self) -> str:
        return f"{self.root}/feed_text"

    @property
    def ledger(self) -> str:
        return f"{self.root}/_ledger"

    @property
    def files(self) -> str:
        return f"{self.root}/_files"

    def staging(self, label: str) -> str:
        return f"{self.root}/_staging/{label}/{uuid.uuid4().hex}"


@dataclass
class IngestReport:
    feed: str
    drops: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    rejected: list[str] = field(default_factory=list)
    counts: dict[str, tuple[int, ...]] = field(default_factory=dict)
    merge: MergeReport | None = None


def parquet_bytes(files: DataFrame) -> int:
    """About how many bytes the rows of listed text files take as Parquet."""
    ratio = F.when(F.col("file").rlike(COMPRESSED), 1).otherwise(TEXT_TO_PARQUET)
    return int(files.agg(F.sum(F.col("length") / ratio)).first()[0] or 0)


def stage_rows(raw: DataFrame, spec: FeedSpec, size: int, path: str, race_bucket_width: int) -> tuple[DataFrame, bool]:
    """Parse raw rows once into Parquet, which every later step of a load reads; ``size`` is about what they take there.

    Rows of a large feed are stored by the storage bucket of their race.
    Spark then knows which rows lie together, so checking them, reducing them
    per key and writing their partitions shuffles none of them again.

    Returns:
        The stored rows, and whether those of each storage bucket lie together.
    """
    spark = raw.sparkSession
    pieces = race_pieces(spark, spec, size, steps=4)
    if not pieces:
        raw.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path), False
    name = f"staged_{uuid.uuid4().hex}"
    bucketed = raw.withColumn(RACE_BUCKET, F.floor(F.col("raceId") / F.lit(race_bucket_width)).cast("bigint"))
    with small_scan_tasks(spark):
        bucketed.repartition(pieces, RACE_BUCKET).write.bucketBy(pieces, RACE_BUCKET).option("path", path).saveAsTable(name)
    rows = spark.table(name)
    # Only the name goes; the files stay until the load is done.
    spark.sql(f"DROP TABLE {name}")
    return rows, True


def _partition_column(spec) -> str | None:
    return RACE_BUCKET if spec.race_partitioned else None


def ingest_drops(spark: SparkSession, feed_name: str, raw_root: str, store: Store,
                 data_source: str, file_dates: Iterable[str] | None = None,
                 force: bool = False, register: bool = True, run: str | None = None) -> IngestReport:
    """Apply dated drops of one feed to its processed table by keyed upsert.

    Per drop, NULL-key rows and every row of a drop holding conflicting keys
    are written to quarantine; the rest replace stored rows of their keys,
    unless those came with a later drop.  Several drops are applied as one
    merge whose result equals applying them one at a time in date order.

    Only drops with a file that is new or changed are read, unless ``force``
    is set.  They are read whole, and rows that an earlier version of the drop
    had brought are taken back first.  ``run`` marks the load in the ledger.
    """
    spec = feed(feed_name)
    job = f"ingest_{spec.name}"
    wanted = sorted(set(file_dates)) if file_dates is not None else list_drops(spark, raw_root)
    found = list_files(spark, spec, raw_root, wanted)
    if found is None:
        return IngestReport(spec.name, skipped=wanted)
    # The files as they are now; one that changes from here on is loaded again next time.
    # A list of files is no larger than what Spark keeps to plan the scan of them.
    files = (found if force else new_files(found, store.files, job)).toArrow()
    pending = sorted(set(files["file_date"].to_pylist()))
    report = IngestReport(spec.name, drops=pending, skipped=[d for d in wanted if d not in pending])
    if not pending:
        return report
    if again := stored_drops(spark, store, feed_name, pending):
        earlier = store.staging(f"{job}_earlier")
        take_back(spark, feed_name, raw_root, store, data_source, again, earlier)
        delete_path(spark, earlier)
    read = spark.createDataFrame(files)
    apply_drops(spark, feed_name, read_drops(spark, spec, raw_root, pending), store, data_source, pending, job=job,
                register=register, report=report, run=run, size=parquet_bytes(read))
    record_files(read, store.files, job)
    return report


def apply_drops(spark: SparkSession, feed_name: str, raw: DataFrame, store: Store,
                data_source: str, file_dates: Sequence[str], job: str | None = None,
                register: bool = True, report: IngestReport | None = None, run: str | None = None, size: int = 0) -> IngestReport:
    """Apply the raw rows of the given drops (feed columns plus ``file_date``).

    ``size`` is about what the rows take as Parquet; large feeds need it to
    be shuffled only once.  The drops are recorded once every write has succeeded.
    """
    spec = feed(feed_name)
    job = job or f"ingest_{spec.name}"
    pending = sorted(set(file_dates))
    report = report or IngestReport(spec.name, drops=pending)
    rejected: list[str] = []
    part = _partition_column(spec)
    staging = store.staging(job)
    try:
        raw, together = stage_rows(raw.where(F.col("file_date").isin(pending)), spec, size, f"{staging}/raw", store.race_bucket_width)
        rows = drop_rows(raw, spec)
        rejected = rejected_drop_dates(rows, spec)
        report.rejected = rejected
        _write_quarantine(set_aside_rows(raw, spec, rejected), store.quarantine(spec.name))
        if rejected:
            rows = rows.where(~F.col("file_date").isin(rejected))

        stored = stored_keys(spark, spec, store, rows)
        report.counts = count_outcomes(rows, stored, spec)
        net = latest_per_key(rows, spec)
        if any(outdated for *_, outdated in report.counts.values()):
            # A large join deals the rows out anew.
            together = False
            same_key = [net[k] == stored[k] for k in spec.key]
            net = net.join(stored, [*same_key, stored["stored_date"] > net["file_date"]], "left_anti")
        batch = to_processed(net, spec, data_source)
        if part and not together:
            batch = with_race_bucket(batch, store.race_bucket_width)
        report.merge = merge_into(spark, batch, store.processed(spec.name),
                                  list(spec.processed_key), partition_by=part, gathered=together)
    finally:
        delete_path(spark, staging)
    if register:
        ensure_database(spark, PROCESSED_DATABASE, f"{store.root}/{PROCESSED_DATABASE}.db")
        register_table(spark, f"{PROCESSED_DATABASE}.{spec.name}", store.processed(spec.name),
                       partitioned=part is not None)
    record_drops(spark, store.ledger, job,
                 [(d, "rejected" if d in rejected else "applied") for d in pending], run, report.counts)
    return report


def stored_table(spark: SparkSession, store: Store, name: str) -> DataFrame | None:
    """A processed table with its storage bucket, or None while no drop has created it."""
    path = store.processed(name)
    if not table_exists(spark, path):
        return None
    try:
        return read_table(spark, path, keep_partition_column=True)
    except AnalysisException:
        return None


def stored_drops(spark: SparkSession, store: Store, name: str, file_dates: Sequence[str]) -> list[str]:
    """Those of the given drops that rows of the processed table came with."""
    table = stored_table(spark, store, name)
    if table is None:
        return []
    return sorted(r[0] for r in table.where(F.col("file_date").isin(list(file_dates))).select("file_date").distinct().collect())


def stored_keys(spark: SparkSession, spec: FeedSpec, store: Store, rows: DataFrame) -> DataFrame:
    """The feed's key and ``stored_date`` of the stored rows, from the partitions that ``rows`` fall into."""
    table = stored_table(spark, store, spec.name)
    if table is None:
        # The limit tells Spark that there is nothing to join with.
        table = empty_processed(spark, spec.name).limit(0)
    elif spec.race_partitioned:
        bucket = F.floor(F.col("raceId") / store.race_bucket_width)
        table = scoped_target(table, RACE_BUCKET, [r[0] for r in rows.select(bucket).distinct().collect()])
    return table.select(*[F.col(p).alias(k) for p, k in zip(spec.processed_key, spec.key)],
                        F.col("file_date").alias("stored_date"), F.lit(True).alias("was_stored"))


def count_outcomes(rows: DataFrame, stored: DataFrame, spec: FeedSpec) -> dict[str, tuple[int, ...]]:
    """For each drop the number of its accepted keys, and how many were new, replaced a row or came too late.

    The answer has one entry for each drop.
    """
    own = [*storage_bucket(rows), *spec.key]
    # The keys of each drop, and the first drop of each key; both lie together where the rows do.
    keys = rows.select(*own, "file_date").distinct()
    new = keys.groupBy(*own).agg(F.min(F.to_date("file_date")).alias("first")).join(stored, list(spec.key), "left_anti")
    late = keys.join(stored, list(spec.key)).where(F.col("stored_date") > F.col("file_date"))
    accepted, inserted, outdated = ({r[0]: r[1] for r in part.groupBy("file_date").count().collect()} for part in (
        keys, new.select(F.col("first").cast("string").alias("file_date")), late))
    return {d: (n, inserted.get(d, 0), n - inserted.get(d, 0) - outdated.get(d, 0), outdated.get(d, 0)) for d, n in accepted.items()}


def take_back(spark: SparkSession, feed_name: str, raw_root: str, store: Store, data_source: str, file_dates: Sequence[str],
              folder: str) -> DataFrame | None:
    """Bring a processed table to the state that it would have without the given drops.

    Rows that came with them are replaced by the rows of the latest other drop
    that was applied, read again from its text files, or removed.  What is to
    change is written to ``folder`` first; a run that stopped is finished from there.

    Returns:
        The processed key and ``restored_from``, NULL for a removed row; None if nothing is stored.
    """
    spec = feed(feed_name)
    table = stored_table(spark, store, feed_name)
    if table is None:
        return None
    gone = F.col("file_date").isin(list(file_dates))
    part = _partition_column(spec)
    if not path_exists(spark, f"{folder}/keys/_SUCCESS"):
        table.where(gone).select(*[F.col(p).alias(k) for p, k in zip(spec.processed_key, spec.key)]).write.mode("overwrite").parquet(f"{folder}/gone")
        keys = spark.read.parquet(f"{folder}/gone")
        others = [d for d, o in drop_outcomes(spark, store.ledger, f"ingest_{spec.name}").items()
                  if o == "applied" and d not in file_dates and d < max(file_dates)]
        raw = read_drops(spark, spec, raw_root, others)
        if raw is None:
            raw = spark.createDataFrame([], spec.schema).withColumn("file_date", F.lit(None).cast("string"))
        if spec.dedupe_within_drop:
            # The choice of one row per driver needs all rows of a race.
            raw = raw.join(keys.select("raceId").distinct(), "raceId", "left_semi")
        rows = drop_rows(raw, spec).join(keys, list(spec.key), "left_semi")
        restored = to_processed(latest_per_key(rows, spec), spec, data_source)
        if part:
            restored = with_race_bucket(restored, store.race_bucket_width)
        restored.write.mode("overwrite").parquet(f"{folder}/restored")
        back = spark.read.parquet(f"{folder}/restored").select(
            *[F.col(p).alias(k) for p, k in zip(spec.processed_key, spec.key)], F.col("file_date").alias("restored_from"))
        keys.join(back, list(spec.key), "left").write.mode("overwrite").parquet(f"{folder}/keys")
    rewrite_rows(spark, store.processed(feed_name), part, gone, spark.read.parquet(f"{folder}/restored"))
    return spark.read.parquet(f"{folder}/keys")


def _write_quarantine(df: DataFrame, path: str) -> None:
    """Replace the quarantine partitions of the drops in ``df`` (re-runs stay idempotent)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("file_date", "reason").parquet(path))


def empty_processed(spark: SparkSession, name: str) -> DataFrame:
    """A processed table with no rows yet, with its full schema."""
    spec = feed(name)
    raw = spark.createDataFrame([], spec.schema).withColumn("file_date", F.lit(None).cast("string"))
    return to_processed(raw, spec, None)


def processed_table(spark: SparkSession, store: Store, name: str) -> DataFrame:
    """A stored processed table; an empty one when no drop has created it yet."""
    path = store.processed(name)
    if table_exists(spark, path):
        try:
            return read_table(spark, path)
        except AnalysisException:
            pass
    return empty_processed(spark, name)


# ---------------------------------------------------------------- full reload


def accepted_drop_rows(spark: SparkSession, raw_root: str, spec: FeedSpec, file_dates: Sequence[str], staging: str,
                       race_bucket_width: int = DEFAULT_RACE_BUCKET_WIDTH) -> tuple[DataFrame, bool] | None:
    """All rows of a feed's drops that its keyed load accepts; None if no drop has the feed.

    They are read from ``staging``, which the caller removes; the second value
    tells whether the rows of each storage bucket lie together.
    """
    raw = read_drops(spark, spec, raw_root, file_dates)
    if raw is None:
        return None
    size = parquet_bytes(list_files(spark, spec, raw_root, file_dates))
    raw, together = stage_rows(raw, spec, size, staging, race_bucket_width)
    rows = drop_rows(raw, spec)
    rejected = rejected_drop_dates(rows, spec)
    return rows.where(~F.col("file_date").isin(rejected)) if rejected else rows, together


def full_load(spark: SparkSession, raw_root: str, store: Store, data_source: str,
              file_dates: Iterable[str] | None = None) -> dict[str, str]:
    """Rebuild all eight processed tables from every drop at once, by overwrite.

    Each feed's drops are read in one scan and reduced to the rows that
    ingesting them in date order keeps; ``file_date`` is NULL.  Old files and
    partitions are replaced, then every table is registered by name.
    """
    dates = sorted(set(file_dates)) if file_dates is not None else list_drops(spark, raw_root)
    ensure_database(spark, PROCESSED_DATABASE, f"{store.root}/{PROCESSED_DATABASE}.db")
    out = {}
    for name, spec in FEEDS.items():
        staging = store.staging(f"full_load_{name}")
        try:
            accepted = accepted_drop_rows(spark, raw_root, spec, dates, staging, store.race_bucket_width)
            if accepted is None:
                continue
            rows, together = accepted
            table = to_processed(latest_per_key(rows, spec), spec, data_source, keep_file_date=False)
            part = _partition_column(spec)
            if part:
                table = with_race_bucket(table, store.race_bucket_width)
            path = store.processed(name)
            write_overwrite(table, path, part, gather=not together)
        finally:
            delete_path(spark, staging)
        register_table(spark, f"{PROCESSED_DATABASE}.{name}", path, partitioned=part is not None)
        out[name] = path
    return out


# ------------------------------------------------------- partition overwrite


def rename_feed(df: DataFrame, name: str, data_source: str, file_date: Column | None = None):
    """Feed rows renamed to processed columns, stamped with lineage (no key checks)."""
    spec = feed(name)
    return df.select(
        *spec.processed_columns(),
        F.lit(data_source).cast("string").alias("data_source"),
        (file_date if file_date is not None else F.col("file_date")).alias("file_date"),
        F.current_timestamp().alias("ingestion_date"),
    )


def overwrite_race_partitions(spark: SparkSession, raw_root: str, path: str, data_source: str,
                              file_dates: Sequence[str] | None = None) -> None:
    """Write lap-time drops partitioned by race_id, each drop replacing its races' partitions.

    Several drops are written at once: each race keeps the rows of the latest
    drop that carried it (NULL race ids form one partition), which is what
    writing the drops one by one in date order leaves.
    """
    dates = sorted(set(file_dates)) if file_dates is not None else list_drops(spark, raw_root)
    raw = read_drops(spark, feed("lap_times"), raw_root, dates)
    if raw is None:
        return
    rows = rename_feed(raw, "lap_times", data_source)
    latest = rows.groupBy("race_id").agg(F.max("file_date").alias("__latest"))
    keep = rows.join(
        latest,
        rows["race_id"].eqNullSafe(latest["race_id"]) & (rows["file_date"] == latest["__latest"]),
        "left_semi",
    )
    # Each race is a file of its own, which takes longer to create than to fill: all tasks
    # share them, however few bytes there are.  Rows without a race are spread.
    spread = F.when(F.col("race_id").isNull(), F.xxhash64("driver_id", "lap"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    write_partitions(keep.repartition(tasks, "race_id", spread), path, "race_id", gather=False)


def append_drops(spark: SparkSession, raw_root: str, path: str, data_source: str,
                 file_dates: Sequence[str] | None = None,
                 bucket_width: int = DEFAULT_RACE_BUCKET_WIDTH) -> None:
    """Append result drops, renamed and stamped, with no key check (not idempotent)."""
    dates = sorted(set(file_dates)) if file_dates is not None else list_drops(spark, raw_root)
    raw = read_drops(spark, feed("results"), raw_root, dates)
    if raw is None:
        return
    rows = with_race_bucket(rename_feed(raw, "results", data_source), bucket_width)
    write_append(spark, rows, path, RACE_BUCKET)


def latest_rows_by_key(raw: DataFrame, name: str) -> DataFrame:
    """One feed row per key: the latest drop, then the other columns ascending, NULLs last.

    Unlike the weekly load this never rejects a drop: conflicting rows of one
    key are settled by the column order.
    """
    spec = feed(name)
    keyed = raw
    for k in spec.key:
        keyed = keyed.where(F.col(k).isNotNull())
    others = [c for c in spec.columns if c not in spec.key]
    order = nulls_last_order(
        [-F.datediff(F.to_date("file_date"), F.lit("1970-01-01")), *[F.col(c) for c in others]]
    )
    row = F.struct(*[F.col(c) for c in spec.columns], F.col("file_date"))
    return (
        keyed.groupBy(*[F.col(k).alias(f"__k_{k}") for k in spec.key])
        .agg(F.min(F.struct(order.alias("o"), row.alias("r"))).alias("m"))
        .select("m.r.*")
    )


def upsert_batch(spark: SparkSession, raw_batch: DataFrame, name: str, store: Store,
                 data_source: str) -> MergeReport:
    """Upsert one large batch of feed rows into a processed table."""
    spec = feed(name)
    batch = to_processed(latest_rows_by_key(raw_batch, name), spec, data_source)
    part = _partition_column(spec)
    if part:
        batch = with_race_bucket(batch, store.race_bucket_width)
    return merge_into(spark, batch, store.processed(name), list(spec.processed_key),
                      partition_by=part)


# -------------------------------------------------------------------- marts


MART_KEYS = {
    "race_results": ("race_id", "driver_name"),
    "driver_standings": ("race_year", "driver_name"),
    "constructor_standings": ("race_year", "team"),
}


def season_race_results(spark: SparkSession, store: Store, seasons: Sequence[int | None]) -> DataFrame:
    """The race results of whole seasons, from the races of these seasons and the storage partitions that hold them."""
    races = processed_table(spark, store, "races")
    races = scoped_target(races, "race_year", list(seasons))
    results = stored_table(spark, store, "results")
    if results is None:
        results = processed_table(spark, store, "results")
    else:
        buckets = races.select(F.floor(F.col("race_id") / store.race_bucket_width)).distinct()
        results = scoped_target(results, RACE_BUCKET, [r[0] for r in buckets.collect()])
    return marts.race_results(results, races, *[processed_table(spark, store, n) for n in ("circuits", "drivers", "constructors")])


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a mart's last rewrite as a whole has finished."""
    return path_exists(spark, f"{path}/_SUCCESS")


def refresh_marts(spark: SparkSession, store: Store, seasons: Iterable[int | None] | None = None,
                  register: bool = True) -> list[int | None]:
    """Recompute race_results and both standings for whole seasons and store them.

    ``seasons=None`` rebuilds everything.  Each season is a partition of the
    marts; a refresh reads only the storage partitions of its races and
    replaces exactly the partitions of the chosen seasons, so rows whose name
    changed do not linger and other seasons keep their files.  A mart that is
    missing, or was being rebuilt when a run stopped, gets all its seasons.
    """
    chosen = None if seasons is None else sorted(set(seasons), key=lambda s: (s is not None, s))
    rr_path = store.presentation("race_results")
    everything = marts.race_results(*[processed_table(spark, store, n) for n in ("results", "races", "circuits", "drivers", "constructors")])
    full = chosen is None or not _complete(spark, rr_path)
    emptied: list[int | None] = []
    if full:
        write_overwrite(everything, rr_path, "race_year")
    elif chosen:
        report = merge_into(spark, season_race_results(spark, store, chosen), rr_path, list(MART_KEYS["race_results"]), "race_year",
                            null_safe_keys=True, replace_scope=True)
        # A season may have lost its last race; its stored rows go away.
        emptied = [s for s in chosen if s not in report.partitions]
        remove_partitions(spark, rr_path, "race_year", emptied)
    stored_rr = read_table_or_empty(spark, rr_path, everything)
    for name, standings in (("driver_standings", marts.driver_standings), ("constructor_standings", marts.constructor_standings)):
        path = store.presentation(name)
        if full or not _complete(spark, path):
            write_overwrite(standings(stored_rr), path, "race_year")
        elif chosen:
            merge_into(spark, standings(stored_rr, [s for s in chosen if s is not None]), path, list(MART_KEYS[name]), "race_year",
                       null_safe_keys=True, replace_scope=True)
            remove_partitions(spark, path, "race_year", [s for s in emptied if s is not None])
    if register:
        ensure_database(spark, PRESENTATION_DATABASE, f"{store.root}/{PRESENTATION_DATABASE}.db")
        for name in MART_KEYS:
            register_table(spark, f"{PRESENTATION_DATABASE}.{name}", store.presentation(name),
                           partitioned=True)
    return chosen or []


def store_mart(spark: SparkSession, store: Store, name: str, rows: DataFrame, keys: Sequence[str],
               partition_by: str) -> DataFrame:
    """Upsert a complete mart partition by partition, and return it as stored.

    A partition is replaced whole, and one that ``rows`` no longer has goes away.
    """
    path = store.presentation(name)
    report = merge_into(spark, rows, path, keys, partition_by, null_safe_keys=True, replace_scope=True)
    if not report.created:
        stored = {r[0] for r in spark.read.parquet(path).select(partition_by).distinct().collect()}
        if gone := sorted(stored - set(report.partitions), key=str):
            remove_partitions(spark, path, partition_by, gone)
    kept = read_table_or_empty(spark, path, rows)
    return kept.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in rows.schema])


def seasons_of_races_in_drops(spark: SparkSession, raw_root: str, store: Store,
                              file_dates: Sequence[str]) -> set[int | None]:
    """Seasons the stored races of a drop's race ids belong to now (before applying it).

    A race moved to another season in the drop also changes its old season.
    """
    drop = read_drops(spark, feed("races"), raw_root, file_dates)
    if drop is None:
        return set()
    races = processed_table(spark, store, "races")
    ids = drop.where(F.col("raceId").isNotNull()).select(F.col("raceId").alias("race_id"))
    return {r[0] for r in races.join(ids.distinct(), "race_id", "left_semi")
            .select("race_year").distinct().collect()}


def applied_seasons(spark: SparkSession, store: Store, file_dates: Sequence[str]) -> set[int | None]:
    """Seasons whose marts can change after applying these drops.

    Rows a drop changed carry its ``file_date`` in the processed tables, so
    the changed races, results, drivers, teams and circuits are found with
    a filter that reaches the Parquet scans; their seasons come from the
    stored races.  One job; the answer has one value per season.
    """
    dates = sorted(set(file_dates))

    def changed(name: str) -> DataFrame:
        return processed_table(spark, store, name).where(F.col("file_date").isin(dates))

    races = processed_table(spark, store, "races").select("race_id", "race_year", "circuit_id")
    results = processed_table(spark, store, "results").select(
        "race_id", "driver_id", "constructor_id", "file_date")
    race_ids = changed("races").select("race_id").unionByName(
        results.where(F.col("file_date").isin(dates)).select("race_id"))
    for name, key in (("drivers", "driver_id"), ("constructors", "constructor_id")):
        ids = changed(name).select(key)
        race_ids = race_ids.unionByName(results.join(ids, key, "left_semi").select("race_id"))
    by_race = races.join(race_ids.distinct(), "race_id", "left_semi").select("race_year")
    by_circuit = races.join(changed("circuits").select("circuit_id"), "circuit_id",
                            "left_semi").select("race_year")
    return {r[0] for r in by_race.unionByName(by_circuit).distinct().collect()}


def changed_drops(spark: SparkSession, raw_root: str, store: Store, file_dates: Sequence[str]) -> set[str]:
    """Drops with a file of any feed that is new or has changed since it was loaded."""
    found = [(n, list_files(spark, spec, raw_root, file_dates)) for n, spec in FEEDS.items()]
    changed = [new_files(files, store.files, f"ingest_{n}").select("file_date") for n, files in found if files is not None]
    return {r[0] for r in reduce(DataFrame.unionByName, changed).distinct().collect()} if changed else set()


def undo_drop(spark: SparkSession, raw_root: str, store: Store, data_source: str, file_date: str) -> DataFrame:
    """Take one drop back out of all processed tables and refresh the seasons that it touched.

    Rows that the drop had replaced come back whole, rows of later drops stay.
    The drop is recorded as undone: its files count as read, so replays leave
    it out until one of them changes.  A run that stopped is started again and
    goes on where it was.

    Returns:
        For each row that came from the drop ``table_name``, ``row_key`` (its key, joined by slashes), ``change``
        ('restored' if a row of an earlier drop is back, else 'removed') and that row's drop as ``restored_from``.
    """
    job = "undo"
    last = drop_records(spark, store.ledger).where((F.col("job") == job) & (F.col("file_date") == file_date)) \
        .orderBy(F.desc("applied_at")).select("outcome", "run").first()
    run = last["run"] if last and last["outcome"] == "started" else uuid.uuid4().hex
    folder = f"{store.root}/undone/{file_date}/{run}"
    if not path_exists(spark, f"{folder}/seasons/_SUCCESS"):
        # Noted before anything changes, since rows may leave a season.
        seasons = applied_seasons(spark, store, [file_date])
        spark.createDataFrame([(s,) for s in seasons], "race_year INT").coalesce(1).write.mode("overwrite").parquet(f"{folder}/seasons")
        record_drops(spark, store.ledger, job, [(file_date, "started")], run)
    changes = []
    for name, spec in FEEDS.items():
        keys = take_back(spark, name, raw_root, store, data_source, [file_date], f"{folder}/{name}")
        if keys is None:
            continue
        changes.append(keys.select(
            F.lit(name).alias("table_name"), F.concat_ws("/", *[F.col(k).cast("string") for k in spec.key]).alias("row_key"),
            F.when(F.col("restored_from").isNull(), "removed").otherwise("restored").alias("change"), "restored_from"))
        record_drops(spark, store.ledger, f"ingest_{name}", [(file_date, "undone")], run)
    touched = {r[0] for r in spark.read.parquet(f"{folder}/seasons").collect()}
    if path_exists(spark, f"{folder}/races/restored"):
        touched |= {r[0] for r in spark.read.parquet(f"{folder}/races/restored").select("race_year").distinct().collect()}
    refresh_marts(spark, store, touched, register=False)
    record_drops(spark, store.ledger, job, [(file_date, "finished")], run)
    if not changes:
        return spark.createDataFrame([], "table_name STRING, row_key STRING, change STRING, restored_from STRING")
    return reduce(DataFrame.unionByName, changes)


def replay_drops(spark: SparkSession, raw_root: str, store: Store, data_source: str,
                 file_dates: Sequence[str] | None = None, drops_per_step: int | None = None,
                 job: str = "replay") -> list[list[str]]:
    """Apply drops in date order to all eight processed tables, refreshing touched seasons.

    Drops that were applied before come back only if a file of theirs is new
    or has changed.  Steps of ``drops_per_step`` consecutive drops (all
    pending drops when None) are applied as one merge per feed, then the marts
    of the seasons they touch are recomputed.  A step is recorded in the ledger
    only after all its writes; a stopped run is simply started again and skips
    the recorded drops.
    """
    wanted = sorted(set(file_dates)) if file_dates is not None else list_drops(spark, raw_root)
    done = applied_drops(spark, store.ledger, job)
    known = set(done)
    if done:
        done -= changed_drops(spark, raw_root, store, sorted(done.intersection(wanted)))
    pending = [d for d in wanted if d not in done]
    size = drops_per_step or max(1, len(pending))
    steps = [pending[i:i + size] for i in range(0, len(pending), size)]
    for step in steps:
        # Races may leave a season, so the seasons are noted before anything changes;
        # a run that starts again here finds them.
        note = f"{job}-seasons-before-{step[0]}"
        before = seasons_of_races_in_drops(spark, raw_root, store, step)
        if again := sorted(known.intersection(step)):
            before |= applied_seasons(spark, store, again)
        before |= {None if s == "" else int(s) for s in applied_drops(spark, store.ledger, note)}
        record_drops(spark, store.ledger, note, [("" if s is None else str(s), "touched") for s in before])
        for name in FEEDS:
            ingest_drops(spark, name, raw_root, store, data_source, step, register=False)
        refresh_marts(spark, store, before | applied_seasons(spark, store, step), register=False)
        record_drops(spark, store.ledger, job, [(d, "applied") for d in step])
    register_store(spark, store)
    return steps


def register_store(spark: SparkSession, store: Store) -> None:
    """Point the processed and presentation names at the store's tables."""
    ensure_database(spark, PROCESSED_DATABASE, f"{store.root}/{PROCESSED_DATABASE}.db")
    ensure_database(spark, PRESENTATION_DATABASE, f"{store.root}/{PRESENTATION_DATABASE}.db")
    for name, spec in FEEDS.items():
        register_table(spark, f"{PROCESSED_DATABASE}.{name}", store.processed(name),
                       partitioned=spec.race_partitioned)
    for name in MART_KEYS:
        register_table(spark, f"{PRESENTATION_DATABASE}.{name}", store.presentation(name),
                       partitioned=True)
