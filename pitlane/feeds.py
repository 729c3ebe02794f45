"""Declarative specs of the eight raw motor-racing feeds.

One spec per feed holds everything the loaders need: the file name inside a
dated drop folder, the text format and reader options, the declared schema,
the key (in feed column names), how a raw row maps to a processed row, and
how the processed table is partitioned.  Full loads, dated-drop loads, the
raw SQL layer and the archive-based analytics all read from these specs, so
they cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlane.functions.scalars import full_name, race_start_timestamp


@dataclass(frozen=True)
class FeedSpec:
    """How one feed is read, keyed, cleaned and stored."""

    name: str
    file_name: str
    fmt: str  # "csv" or "json"
    options: dict
    ddl: str
    key: tuple[str, ...]
    # processed column name -> expression over the raw feed columns
    projection: tuple[tuple[str, object], ...]
    processed_key: tuple[str, ...]
    # True when the table is stored partitioned by a bucket of race_id
    race_partitioned: bool = False
    # extra per-drop deduplication before the key check (results only)
    dedupe_within_drop: tuple[str, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def processed_columns(self) -> list[Column]:
        """Raw feed columns to processed columns, in stored order."""
        out = []
        for name, expr in self.projection:
            col = expr() if callable(expr) else F.col(expr)
            out.append(col.alias(name))
        return out


CIRCUITS = FeedSpec(
    name="circuits",
    file_name="circuits.csv",
    fmt="csv",
    options={"header": "true"},
    ddl=(
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
    key=("circuitId",),
    projection=(
        ("circuit_id", "circuitId"),
        ("circuit_ref", "circuitRef"),
        ("name", "name"),
        ("location", "location"),
        ("country", "country"),
        ("latitude", "lat"),
        ("longitude", "lng"),
        ("altitude", "alt"),
    ),
    processed_key=("circuit_id",),
)

RACES = FeedSpec(
    name="races",
    file_name="races.csv",
    fmt="csv",
    options={"header": "true"},
    ddl=(
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
        "time STRING, url STRING"
    ),
    key=("raceId",),
    projection=(
        ("race_id", "raceId"),
        ("race_year", "year"),
        ("round", "round"),
        ("circuit_id", "circuitId"),
        ("name", "name"),
        ("race_timestamp", lambda: race_start_timestamp(F.col("date"), F.col("time"))),
    ),
    processed_key=("race_id",),
)

CONSTRUCTORS = FeedSpec(
    name="constructors",
    file_name="constructors.json",
    fmt="json",
    options={},
    ddl="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    key=("constructorId",),
    projection=(
        ("constructor_id", "constructorId"),
        ("constructor_ref", "constructorRef"),
        ("name", "name"),
        ("nationality", "nationality"),
    ),
    processed_key=("constructor_id",),
)

DRIVERS = FeedSpec(
    name="drivers",
    file_name="drivers.json",
    fmt="json",
    options={},
    ddl=(
        "driverId BIGINT, driverRef STRING, number INT, code STRING, "
        "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
    ),
    key=("driverId",),
    projection=(
        ("driver_id", "driverId"),
        ("driver_ref", "driverRef"),
        ("number", "number"),
        ("code", "code"),
        ("name", lambda: full_name(F.col("name.forename"), F.col("name.surname"))),
        ("dob", "dob"),
        ("nationality", "nationality"),
    ),
    processed_key=("driver_id",),
)

RESULTS = FeedSpec(
    name="results",
    file_name="results.json",
    fmt="json",
    options={},
    ddl=(
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
        "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
        "fastestLapSpeed FLOAT, statusId STRING"
    ),
    key=("resultId", "raceId"),
    projection=(
        ("result_id", "resultId"),
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("constructor_id", "constructorId"),
        ("number", "number"),
        ("grid", "grid"),
        ("position", "position"),
        ("position_text", "positionText"),
        ("position_order", "positionOrder"),
        ("points", "points"),
        ("laps", "laps"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
        ("fastest_lap", "fastestLap"),
        ("rank", "rank"),
        ("fastest_lap_time", "fastestLapTime"),
        ("fastest_lap_speed", "fastestLapSpeed"),
    ),
    processed_key=("result_id", "race_id"),
    race_partitioned=True,
    dedupe_within_drop=("raceId", "driverId"),
)

PIT_STOPS = FeedSpec(
    name="pit_stops",
    file_name="pit_stops.json",
    fmt="json",
    options={"multiLine": "true"},
    ddl=(
        "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
        "milliseconds INT"
    ),
    key=("raceId", "driverId", "stop"),
    projection=(
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("stop", "stop"),
        ("lap", "lap"),
        ("time", "time"),
        ("duration", "duration"),
        ("milliseconds", "milliseconds"),
    ),
    processed_key=("race_id", "driver_id", "stop"),
    race_partitioned=True,
)

LAP_TIMES = FeedSpec(
    name="lap_times",
    file_name="lap_times",
    fmt="csv",
    options={"header": "false"},
    ddl="raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    key=("raceId", "driverId", "lap"),
    projection=(
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("lap", "lap"),
        ("position", "position"),
        ("time", "time"),
        ("milliseconds", "milliseconds"),
    ),
    processed_key=("race_id", "driver_id", "lap"),
    race_partitioned=True,
)

QUALIFYING = FeedSpec(
    name="qualifying",
    file_name="qualifying",
    fmt="json",
    options={"multiLine": "true"},
    ddl=(
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
    key=("qualifyId", "raceId"),
    projection=(
        ("qualify_id", "qualifyId"),
        ("race_id", "raceId"),
        ("driver_id", "driverId"),
        ("constructor_id", "constructorId"),
        ("number", "number"),
        ("position", "position"),
        ("q1", "q1"),
        ("q2", "q2"),
        ("q3", "q3"),
    ),
    processed_key=("qualify_id", "race_id"),
    race_partitioned=True,
)

# Load order of a full pipeline run: dimensions first, then facts.
FEEDS: dict[str, FeedSpec] = {
    spec.name: spec
    for spec in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}

LINEAGE_COLUMNS = ("data_source", "file_date", "ingestion_date")


def feed(name: str) -> FeedSpec:
    try:
        return FEEDS[name]
    except KeyError as exc:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS)}") from exc
