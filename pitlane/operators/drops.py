"""Set-based checks and merges of dated feed drops.

A keyed load applies weekly drops in date order: per drop, rows with a NULL
key are set aside, exact repeats count once, and a drop that still holds two
different rows for one key is rejected whole.  The surviving rows replace the
stored row of their key.

Upserts that replace whole rows and never delete compose: applying drops
``d1 .. dn`` one after the other leaves, for every key, the row of the latest
accepted drop that carried it.  The functions here compute exactly that with
aggregations, which lets one Spark job apply a single drop, a backlog of
drops or the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlane.feeds import FeedSpec
from pitlane.functions.scalars import nulls_last_order
from pitlane.sinks.writers import RACE_BUCKET

REASON_NULL_KEY = "null_key"
REASON_CONFLICT = "conflicting_key"
REASON_REJECTED_DROP = "drop_rejected"


# Parquet bytes for each piece of a large feed: about three million laps.
PIECE_BYTES = 16 << 20


def race_pieces(spark: SparkSession, spec: FeedSpec, size: int, piece_bytes: int | None = None, steps: int = 1) -> int:
    """Into how many pieces the races of a feed are dealt; 0 for a small feed, which stays as it is.

    The more ``steps`` use the dealt rows, the smaller a feed may be for that to pay off.
    """
    piece_bytes = piece_bytes or PIECE_BYTES
    if not spec.race_partitioned or steps * size <= piece_bytes:
        return 0
    return max(-(-size // piece_bytes), int(spark.conf.get("spark.sql.shuffle.partitions")))


def by_race(rows: DataFrame, spec: FeedSpec, size: int, piece_bytes: int | None = None) -> DataFrame:
    """Bring the rows of a large feed together by race; ``size`` is what they take as Parquet.

    Nearly every key of such a feed occurs once, so reducing its rows before
    they are shuffled only fills memory and spills.  Its keys, and most
    reports, group within races and need no further shuffle of the rows.
    Small feeds stay as they are.
    """
    pieces = race_pieces(rows.sparkSession, spec, size, piece_bytes)
    return rows.repartition(pieces, "raceId") if pieces else rows


def storage_bucket(rows: DataFrame) -> list[str]:
    """The races' storage bucket, where rows carry it.

    It follows from the race, so grouping by it as well changes no result, but
    spares rows that are stored by bucket a shuffle.
    """
    return [RACE_BUCKET] if RACE_BUCKET in rows.columns else []


def _key_not_null(keys) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def null_key_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows with a NULL in any key column (repeats kept)."""
    return raw.where(~_key_not_null(spec.key))


def drop_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Non-NULL-key rows of every drop: the feed columns plus ``file_date``.

    For results this also keeps one row per (race, driver) within each drop:
    the lowest ``resultId``, then the other feed columns ascending, NULLs last.
    Exact repeats are kept; every later step reduces per key anyway.
    """
    cols, bucket = spec.columns, storage_bucket(raw)
    keyed = raw.where(_key_not_null(spec.key)).select(*cols, "file_date", *bucket)
    if not spec.dedupe_within_drop:
        return keyed
    row = F.struct(*[F.col(c) for c in cols])
    order_cols = [spec.key[0]] + [c for c in cols if c != spec.key[0]]
    pick = F.min(F.struct(nulls_last_order(order_cols).alias("o"), row.alias("r")))
    return (
        keyed.groupBy("file_date", *bucket, *[F.col(c).alias(f"__g_{c}") for c in spec.dedupe_within_drop])
        .agg(pick.alias("m"))
        .select(*[F.col(f"m.r.{c}").alias(c) for c in cols], "file_date", *bucket)
    )


def _missing_flags(schema: StructType, prefix: str = "") -> list[Column]:
    """Whether each column, nested ones included, is NULL."""
    flags = []
    for field in schema:
        name = f"{prefix}`{field.name}`"
        flags.append(F.col(name).isNull())
        if isinstance(field.dataType, StructType):
            flags += _missing_flags(field.dataType, f"{name}.")
    return flags


def _row_fingerprints(spec: FeedSpec) -> list[Column]:
    """Two independent hashes of the whole feed row (96 bits together).

    Spark's hashes skip NULLs, so the places of missing values are hashed too.
    """
    cols = [*(F.col(c) for c in spec.columns), *_missing_flags(spec.schema)]
    return [F.xxhash64(*cols), F.hash(*cols)]


def conflicting_drops(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Drops holding two different rows for one key: one row per ``file_date``.

    Compares row fingerprints with min/max in a hash aggregation (fixed-width
    buffers, partial aggregation before the shuffle), so the check costs one
    pass over the drop however skewed its keys are.
    """
    h1, h2 = _row_fingerprints(spec)
    per_key = rows.groupBy("file_date", *storage_bucket(rows), *spec.key).agg(
        F.min(h1).alias("a1"), F.max(h1).alias("b1"), F.min(h2).alias("a2"), F.max(h2).alias("b2")
    )
    return (
        per_key.where((F.col("a1") != F.col("b1")) | (F.col("a2") != F.col("b2")))
        .select("file_date")
        .distinct()
    )


def rejected_drop_dates(rows: DataFrame, spec: FeedSpec) -> list[str]:
    """``file_date`` of every rejected drop, ascending.

    The list has at most one entry per drop, a calendar-bounded size, so it
    is collected and applied as a literal filter that reaches the scan.
    """
    return sorted(r[0] for r in conflicting_drops(rows, spec).collect())


def latest_per_key(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Net effect of applying accepted drops in date order: the latest drop's row per key.

    Within an accepted drop every row of a key is the same, so each column
    is taken on its own as ``max_by(column, day)``; the day is a number, so
    numeric columns aggregate by hash, without a sort; one shuffle on the
    key, and Spark drops the aggregates of columns a query never uses, so
    the scan reads only those columns.
    """
    others = [c for c in spec.columns if c not in spec.key]
    day = F.unix_date(F.to_date("file_date"))
    agg = rows.groupBy(*storage_bucket(rows), *spec.key).agg(
        *[F.max_by(c, day).alias(c) for c in others],
        F.max(day).alias("file_date"),
    )
    return agg.select(*spec.columns, F.date_from_unix_date("file_date").cast("string").alias("file_date"), *storage_bucket(rows))


def accepted_rows(raw: DataFrame, spec: FeedSpec, rejected: list[str] | None = None) -> DataFrame:
    """Drop rows (feed columns and ``file_date``) that survive the per-drop checks.

    With ``rejected`` given (a list the caller collected) it becomes a literal
    filter that reaches the scan.  Otherwise the check stays inside the same
    plan as an anti join against the rejected drops, broadcast because that
    table holds at most one row per drop (bounded by the calendar, not by the
    data size).
    """
    rows = drop_rows(raw, spec)
    if rejected is not None:
        return rows.where(~F.col("file_date").isin(rejected)) if rejected else rows
    return rows.join(F.broadcast(conflicting_drops(rows, spec)), "file_date", "left_anti")


def net_feed_rows(raw: DataFrame, spec: FeedSpec, rejected: list[str] | None = None) -> DataFrame:
    """Winning raw feed rows (feed columns plus ``file_date``) after all drops of ``raw``."""
    return latest_per_key(accepted_rows(raw, spec, rejected), spec)


def to_processed(net: DataFrame, spec: FeedSpec, data_source: str | None,
                 ingestion_time: Column | None = None, keep_file_date: bool = True) -> DataFrame:
    """Rename and clean winning feed rows into the processed table layout."""
    stamp = ingestion_time if ingestion_time is not None else F.current_timestamp()
    fd = F.col("file_date") if keep_file_date else F.lit(None).cast("string")
    return net.select(
        *spec.processed_columns(),
        F.lit(data_source).cast("string").alias("data_source"),
        fd.alias("file_date"),
        stamp.alias("ingestion_date"),
        *storage_bucket(net),
    )


def processed_from_raw(raw: DataFrame, spec: FeedSpec, data_source: str | None = None,
                       ingestion_time: Column | None = None) -> DataFrame:
    """The processed table that ingesting every drop of ``raw`` in date order yields."""
    return to_processed(net_feed_rows(raw, spec), spec, data_source, ingestion_time)


def set_aside_rows(raw: DataFrame, spec: FeedSpec, rejected: list[str]) -> DataFrame:
    """The rows that a keyed load sets aside: feed columns, ``file_date`` and ``reason``.

    Rows with a NULL key keep their repeats.  Of the rejected drops, every
    distinct row is listed; those that share their key with a different row
    are the conflicting ones.
    """
    nulls = null_key_rows(raw, spec).select(*spec.columns, "file_date", F.lit(REASON_NULL_KEY).alias("reason"))
    if not rejected:
        return nulls
    rows = drop_rows(raw.where(F.col("file_date").isin(rejected)), spec).distinct()
    key = ["file_date", *spec.key]
    shared = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    reason = F.when(F.col("__n").isNotNull(), REASON_CONFLICT).otherwise(REASON_REJECTED_DROP)
    return nulls.unionByName(
        rows.join(shared, key, "left").select(*spec.columns, "file_date", reason.alias("reason")))
