"""Processed tables derived from a Parquet archive of the raw feeds.

An archive holds every drop of a feed in one Parquet table, each row with
its ``file_date``.  ``processed`` returns what ingesting all those drops in
date order yields, without writing anything, so reports and marts can run
straight from the archive.  Inputs are lazily built DataFrames; Spark plans
each report end to end, pushing filters and column pruning into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.feeds import FeedSpec, feed
from pitlane.operators.drops import (
    by_race,
    drop_rows,
    net_feed_rows,
    rejected_drop_dates,
    to_processed,
)
from pitlane.plans import marts
from pitlane.sources.files import stored_bytes
from pitlane.sources.readers import read_archive

# Source label stamped into data_source when the caller gives none (the upstream feed).
DEFAULT_SOURCE = "Ergast API"


def raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """All raw rows of one feed in the archive, under the declared schema."""
    return read_archive(spark, tables_dir, feed(name))


# Rejected drops per archive feed, keyed by the feed files' names, sizes and
# modification times: an archive file that changes gets a new entry.
_REJECTED: dict[tuple, list[str]] = {}


def _files_identity(spark: SparkSession, path: str) -> tuple:
    from pitlane.sources.files import _fs_and_path

    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return (path,)
    return (path, *sorted((st.getPath().getName(), st.getLen(), st.getModificationTime())
                          for st in fs.listStatus(hpath)))


def _spread(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    """The raw rows of a feed; those of a large archive are brought together by race."""
    size = stored_bytes(spark, f"{tables_dir.rstrip('/')}/{spec.name}.parquet")
    return by_race(read_archive(spark, tables_dir, spec), spec, size)


def rejected_drops(spark: SparkSession, tables_dir: str, name: str) -> list[str]:
    """Drops of an archive feed that hold conflicting keys (computed once per file state)."""
    spec = feed(name)
    key = _files_identity(spark, f"{tables_dir.rstrip('/')}/{spec.name}.parquet")
    if key not in _REJECTED:
        rows = drop_rows(_spread(spark, tables_dir, spec), spec)
        _REJECTED[key] = rejected_drop_dates(rows, spec)
    return _REJECTED[key]


def processed(spark: SparkSession, tables_dir: str, name: str,
              data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """The processed table of one feed after every drop in the archive.

    The archive's rejected drops are known up front (``rejected_drops``), so
    they are left out by a literal filter on ``file_date`` at the scan.
    """
    spec = feed(name)
    net = net_feed_rows(_spread(spark, tables_dir, spec), spec, rejected_drops(spark, tables_dir, name))
    return to_processed(net, spec, data_source)


def race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The race_results mart over the archive's processed tables."""
    names = ("results", "races", "circuits", "drivers", "constructors")
    return marts.race_results(*[processed(spark, tables_dir, n) for n in names])
