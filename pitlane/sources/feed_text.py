"""Feed text line by line: typed records, also from damaged lines, and what is wrong with each bad line.

The readers of whole files never fail on dirty input, but they lose a record
whenever its line is damaged: the second of two joined JSON objects, a number
in quotes, a key in another letter case.  Here every line is a row of a table
(``lineId``, ``feed``, ``file``, ``lineNo``, ``line``, ``file_date``), so each can be taken
apart on its own and named in a report.  All of it is column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, FractionalType, IntegralType, StringType, StructType

from pitlane.feeds import FEEDS, FeedSpec, feed

# Feeds that arrive as one record for each line.
LINE_FEEDS = ("races", "drivers", "results")
RECORD_COLUMNS = (
    "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, time STRING, url STRING, driverId BIGINT, "
    "driverRef STRING, number INT, code STRING, forename STRING, surname STRING, dob DATE, nationality STRING, resultId BIGINT, "
    "constructorId BIGINT, grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
    "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, fastestLapSpeed FLOAT, statusId STRING"
)

# A CSV value may have quoted parts; a JSON object may hold objects, but those hold none.
CSV_VALUE = r'(?:[^",]++|"(?:[^"]++|"")*+")*+'
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_INNER = r"\{(?:[^{}\"]++|" + _STRING + r")*+\}"
JSON_OBJECT = r"\{(?:[^{}\"]++|" + _STRING + "|" + _INNER + r")*+\}"
FITTING = ((IntegralType, r"[+-]?[0-9]+"), (FractionalType, r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"), (DateType, r"[0-9]{4}-[0-9]{2}-[0-9]{2}"))
OBJECT = "map<string,string>"


def _typed(text: Column, kind) -> Column:
    """Text as a value of its column's type, or NULL if it does not fit."""
    for of, pattern in FITTING:
        if isinstance(kind, of):
            return F.when(text.rlike(f"^\\s*{pattern}\\s*$"), F.trim(text)).try_cast(kind)
    return text


def _unfit(given: Column, value: Column) -> Column:
    return given.isNotNull() & value.isNull()


def _fields(spec: FeedSpec) -> list[tuple[str, object]]:
    """Column names and types of a feed's records, with a nested name as two columns."""
    out = []
    for f in spec.schema:
        out += [(g.name, g.dataType) for g in f.dataType] if isinstance(f.dataType, StructType) else [(f.name, f.dataType)]
    return out


def _csv_records(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """One record for a line with as many values as the feed has columns, in their order; line 1 is the header."""
    line, width = F.col("line"), len(spec.columns)
    header = F.col("lineNo") == 1
    whole = F.coalesce(line.rlike(f"^{CSV_VALUE}(,{CSV_VALUE}){{{width - 1}}}$"), F.lit(False))
    value = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({CSV_VALUE})"), 1), lambda v: F.nullif(
        F.when(v.rlike('(?s)^".*"$'), F.replace(F.substring(v, F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"'))).otherwise(v), F.lit("")))
    cut = lines.withColumn("given", F.when(whole & ~header, value))
    given = {}
    for i, (name, kind) in enumerate(_fields(spec)):
        text = F.get("given", F.lit(i))
        # A missing number or date may be marked; in a text column the mark is text like any other.
        given[name] = text if isinstance(kind, StringType) else F.nullif(text, F.lit("\\N"))
    problem = (F.when(header, F.when(~line.eqNullSafe(F.lit(",".join(spec.columns))), "unexpected_header"))
               .when(F.coalesce(F.trim(line), F.lit("")) == "", "blank_line").when(~whole, "wrong_field_count"))
    return _with_values(cut.withColumns({"problem": problem, "record_no": F.lit(1)}), spec, given, F.col("given").isNotNull())


def _json_records(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """One record for each whole JSON object from the line's start on, one after the other."""
    line = F.col("line")
    objects = F.transform(F.regexp_extract_all(line, F.lit(f"\\G\\s*({JSON_OBJECT})"), 1), lambda o: F.from_json(o, OBJECT))
    read = lines.withColumn("objects", F.coalesce(objects, F.array().cast(f"array<{OBJECT}>")))
    broken = F.array_position(F.transform("objects", lambda o: o.isNull()), True)
    read = read.withColumn("objects", F.when(broken > 0, F.slice("objects", 1, broken.cast("int") - 1)).otherwise(F.col("objects")))
    alone = line.rlike(f"^\\s*{JSON_OBJECT}\\s*$") & (F.size("objects") == 1)
    problem = (F.when(F.coalesce(F.trim(line), F.lit("")) == "", "blank_line")
               .when(F.size("objects") == 0, "broken_json").when(~alone, "joined_objects"))
    each = read.withColumn("problem", problem).select("*", F.posexplode_outer("objects").alias("place", "given"))
    # Keys in another letter case are looked for only where an object has unknown ones.
    known = F.array(*[F.lit(c) for c in spec.columns])
    strange = F.size(F.array_except(F.map_keys("given"), known)) > 0

    def found(source: Column, name: str, search: Column) -> Column:
        anywhere = F.get(F.map_values(F.map_filter(source, lambda k, v: (F.lower(k) == name.lower()) & v.isNotNull())), F.lit(0))
        return F.coalesce(source[name], F.when(search, anywhere))

    nested = F.from_json(found(F.col("given"), "name", strange), OBJECT)
    each = each.withColumns({"strange": strange, "nested": nested if "name" in spec.columns else F.lit(None).cast(OBJECT)})
    given = {name: found(F.col("given"), name, F.col("strange")) for name, _ in _fields(spec)}
    for part in ("forename", "surname"):
        if part in given:
            given[part] = F.coalesce(found(F.col("nested"), part, F.lit(True)), given[part])
    each = each.withColumns({
        "record_no": F.col("place") + 1, "problem": F.coalesce("problem", F.when(F.col("strange"), "unknown_field"))})
    return _with_values(each, spec, {n: F.nullif(v, F.lit("\\N")) for n, v in given.items()}, F.col("given").isNotNull())


def _with_values(rows: DataFrame, spec: FeedSpec, given: dict[str, Column], is_record: Column) -> DataFrame:
    """Typed values of each record, and the columns whose text did not fit or, in JSON, was a number in quotes."""
    fields = _fields(spec)
    rows = rows.select("lineId", "feed", "file", "lineNo", "line", "file_date", "record_no", "problem", is_record.alias("is_record"),
                       F.struct(*[v.alias(n) for n, v in given.items()]).alias("text"))
    values = F.struct(*[_typed(F.col(f"text.{n}"), t).alias(n) for n, t in fields]).alias("value")
    rows = rows.select("*", values)
    unfit = [F.when(_unfit(F.col(f"text.{n}"), F.col(f"value.{n}")), F.lit(n)) for n, _ in fields]
    if spec.fmt == "json":
        quoted = [n for n, t in fields if isinstance(t, (IntegralType, FractionalType))]
        unfit += [F.when(F.col("line").rlike(f'"{n}"\\s*:\\s*"(?!\\\\\\\\N")'), F.lit(n)) for n in quoted]
    return rows.withColumn("fields", F.array_distinct(F.array_compact(F.array(*unfit))))


def read_lines(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """The records of one feed's lines; a line without any is one row for which ``is_record`` is false."""
    own = lines.where(F.col("feed") == spec.name)
    rows = _csv_records(own, spec) if spec.fmt == "csv" else _json_records(own, spec)
    return rows.withColumn("problem", F.coalesce("problem", F.when(F.size("fields") > 0, "unfit_value")))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not one clean record, with its ``problem`` and the ``fields`` that it concerns.

    A first line is only listed if it is not the header that the feed should have.
    Equal names in another letter case, and names outside their object, count as unknown fields.
    """
    found = reduce(DataFrame.unionByName, [
        read_lines(lines, feed(n)).select("lineId", "feed", "file", "lineNo", "file_date", "line", "problem", "fields") for n in LINE_FEEDS])
    # The records of one line share its problem, unless only one of them has a value that does not fit.
    return found.where("problem is not null").groupBy("lineId", "feed", "file", "lineNo", "file_date", "line").agg(
        F.min("problem").alias("problem"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("fields")))).alias("fields"))


def feed_records(lines: DataFrame) -> DataFrame:
    """All records of all lines in common columns; those that a feed lacks are NULL.

    ``damaged`` marks records of lines that ``bad_lines`` lists.
    """
    columns = StructType.fromDDL(RECORD_COLUMNS)

    def one(spec: FeedSpec) -> DataFrame:
        own = {n for n, _ in _fields(spec)}
        return read_lines(lines, spec).where("is_record").select(
            F.col("lineId").alias("line_id"), "record_no", "feed", "file_date", F.col("problem").isNotNull().alias("damaged"),
            *[(F.col(f"value.{f.name}") if f.name in own else F.lit(None)).cast(f.dataType).alias(f.name) for f in columns])

    return reduce(DataFrame.unionByName, [one(feed(n)) for n in LINE_FEEDS])


def feed_rows(records: DataFrame, name: str) -> DataFrame:
    """The records of one feed in the feed's own columns and ``file_date``, as the keyed loads take them."""
    spec = FEEDS[name]

    def column(f) -> Column:
        if isinstance(f.dataType, StructType):
            return F.struct(*[F.col(g.name) for g in f.dataType]).alias(f.name)
        return F.col(f.name)

    return records.where(F.col("feed") == name).select(*[column(f) for f in spec.schema], "file_date")
