"""Column expressions shared by the loaders and the reports.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 24-hour wall-clock time written HH:mm:ss, two digits per field.
CLOCK_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# A lap or stop duration: minutes, two-digit seconds below 60, three decimals.
MINUTES_DURATION_PATTERN = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})$"
# A short duration written as seconds with three decimals.
SECONDS_DURATION_PATTERN = r"^([0-9]+)\.([0-9]{3})$"


def full_name(forename: Column, surname: Column) -> Column:
    """Forename, one space, surname; NULL when either part is NULL.

    ``concat`` (not ``concat_ws``) keeps that NULL rule, and nothing is
    trimmed: names are stored exactly as the feed sends them.
    """
    return F.concat(forename, F.lit(" "), surname)


def is_clock_time(text: Column) -> Column:
    """TRUE when the text is a valid HH:mm:ss clock time (no trimming)."""
    return F.coalesce(text.rlike(CLOCK_TIME_PATTERN), F.lit(False))


def race_start_timestamp(date: Column, time: Column) -> Column:
    """Race date plus local start time as a timestamp read in UTC.

    NULL when the time is NULL, the two characters ``\\N`` or any text that
    is not a valid clock time, so a bad value never fails the load.
    """
    valid = is_clock_time(time) & date.isNotNull()
    ts = F.make_timestamp(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        F.substring(time, 1, 2).cast("int"),
        F.substring(time, 4, 2).cast("int"),
        F.substring(time, 7, 2).cast("decimal(8,6)"),
        F.lit("UTC"),
    )
    return F.when(valid, ts)


def duration_ms(text: Column, allow_seconds_only: bool = True) -> Column:
    """Milliseconds of a ``m:ss.SSS`` (or ``s.SSS``) duration, else NULL."""
    mins = F.regexp_extract(text, MINUTES_DURATION_PATTERN, 1).try_cast("int").cast("bigint")
    secs = F.regexp_extract(text, MINUTES_DURATION_PATTERN, 2).try_cast("int").cast("bigint")
    frac = F.regexp_extract(text, MINUTES_DURATION_PATTERN, 3).try_cast("int").cast("bigint")
    with_minutes = (mins * 60000 + secs * 1000 + frac).try_cast("int")
    out = F.when(F.coalesce(text.rlike(MINUTES_DURATION_PATTERN), F.lit(False)), with_minutes)
    if allow_seconds_only:
        s_secs = F.regexp_extract(text, SECONDS_DURATION_PATTERN, 1).try_cast("int").cast("bigint")
        s_frac = F.regexp_extract(text, SECONDS_DURATION_PATTERN, 2).try_cast("int").cast("bigint")
        seconds_only = (s_secs * 1000 + s_frac).try_cast("int")
        out = out.when(F.coalesce(text.rlike(SECONDS_DURATION_PATTERN), F.lit(False)), seconds_only)
    return out


def add_lineage(df, data_source: str | None, file_date: Column | str | None = None,
                ingestion_time: Column | None = None):
    """Stamp ``data_source``, ``file_date`` and ``ingestion_date`` last, in that order."""
    if file_date is None:
        fd = F.lit(None).cast("string")
    elif isinstance(file_date, Column):
        fd = file_date.cast("string")
    else:
        fd = F.lit(file_date)
    stamp = ingestion_time if ingestion_time is not None else F.current_timestamp()
    others = [c for c in df.columns if c not in ("data_source", "file_date", "ingestion_date")]
    return df.select(
        *others,
        F.lit(data_source).cast("string").alias("data_source"),
        fd.alias("file_date"),
        stamp.alias("ingestion_date"),
    )


def nulls_last_order(cols: Iterable[str | Column], descending: Iterable[bool] | None = None) -> Column:
    """A struct whose natural ordering is the columns ascending, NULLs last.

    ``min`` of it picks the first row of that order inside an ordinary
    (partially aggregated) ``groupBy``, so a hot key never needs all its rows
    in one window partition.
    """
    fields = []
    cols = list(cols)
    desc = list(descending) if descending is not None else [False] * len(cols)
    for i, (c, d) in enumerate(zip(cols, desc)):
        col = F.col(c) if isinstance(c, str) else c
        fields.append(col.isNull().alias(f"n{i}"))
        fields.append((-col if d else col).alias(f"v{i}"))
    return F.struct(*fields)


def partition_column_last(df, column: str):
    """The same columns with ``column`` moved to the end (positional inserts expect it there)."""
    return df.select(*[c for c in df.columns if c != column], column)
