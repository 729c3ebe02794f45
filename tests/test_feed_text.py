"""Records saved from damaged feed lines, against a plain parser, and the report of bad lines."""

import csv
import json
import math
import re
from datetime import date

import duckdb
import pytest

from pitlane import jobs
from pitlane.feeds import feed
from pitlane.plans import ingest
from pitlane.sources.feed_text import LINE_FEEDS, RECORD_COLUMNS, bad_lines, feed_records, feed_rows

SCHEMA = "lineId BIGINT, feed STRING, file STRING, lineNo BIGINT, line STRING, file_date STRING"
TYPES = dict(c.strip().split(" ") for c in RECORD_COLUMNS.split(","))


def fitting(text, kind):
    if text is None:
        return None
    try:
        if kind in ("INT", "BIGINT"):
            return int(text) if re.fullmatch(r"[+-]?\d+", text) and abs(int(text)) < (2**31 if kind == "INT" else 2**63) else None
        if kind == "FLOAT":
            return float(text)
        return date.fromisoformat(text) if kind == "DATE" else text
    except ValueError:
        return None


def plain_records(name, number, line):
    """Text values of each record of a line, by column."""
    columns = [c for c in feed(name).columns]
    if line is None:
        return
    if name == "races":
        values = next(csv.reader([line]), [])
        if number != 1 and len(values) == len(columns) and line.count('"') % 2 == 0:
            yield {c: v or None for c, v in zip(columns, values)}
        return
    decoder, at = json.JSONDecoder(parse_float=str, parse_int=str), 0
    while at < len(line):
        at += len(line[at:]) - len(line[at:].lstrip())
        try:
            found, at = decoder.raw_decode(line, at)
        except json.JSONDecodeError:
            return
        if not isinstance(found, dict):
            return
        flat = {k.lower(): v for k, v in found.items()}
        if isinstance(flat.get("name"), dict):
            flat |= {k.lower(): v for k, v in flat.pop("name").items()}
        wanted = [c for c in columns if c != "name"] + ["forename", "surname"] * (name == "drivers")
        yield {c: None if flat.get(c.lower()) == "\\N" else flat.get(c.lower()) for c in wanted}


def expected(lines):
    for line_id, name, _, number, line, _ in lines:
        for k, record in enumerate(plain_records(name, number, line), 1):
            yield (line_id, k), {c: fitting(record.get(c), t) for c, t in TYPES.items()}


def compare(frame, lines):
    want, got = dict(expected(lines)), {(r.line_id, r.record_no): r.asDict() for r in frame.collect()}
    assert got.keys() == want.keys()
    for key, record in want.items():
        for c, value in record.items():
            mine = got[key][c]
            assert mine == value or (isinstance(value, float) and math.isclose(mine, value, rel_tol=1e-6)), (key, c, mine, value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_and_report_of_the_archive(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    lines = duckdb.sql(f"SELECT lineId, feed, file, lineNo, line, file_date FROM '{tables}/feed_lines.parquet'").fetchall()
    records = jobs.load_feed_text(spark, tables).cache()
    compare(records, lines)
    report = jobs.read_malformed_feed_text(spark, tables).cache()
    listed = {r.lineId for r in report.collect()}
    assert len(listed) == report.count() and 50 < len(listed) < len(lines) / 10
    # A line that is not listed is one record, except for headers.
    found = {}
    for r in records.collect():
        found[r.line_id] = found.get(r.line_id, 0) + 1
        assert r.damaged == (r.line_id in listed)
    assert all(found.get(i) == 1 for i, name, _, number, _, _ in lines if i not in listed and not (name == "races" and number == 1))


# Made-up lines, each damaged in one way.
LINES = [
    ("races", 1, "raceId,year,round,circuitId,date,name,time,url", 0, "unexpected_header"),
    ("races", 2, ',2020,1,3,"Grand, ""Big"" Prix",2020-02-30,\\N,', 1, "unfit_value"),
    ("races", 3, '7,2020,1,3,"Open quote,2020-02-03,\\N,', 0, "wrong_field_count"),
    ("races", 4, "8,\\N,,3,,,,", 1, None),
    ("races", 5, " ", 0, "blank_line"),
    ("results", 1, '{"resultId":1,"time":"}{\\"","raceId":2} {"resultId":2}\t{"resultId":3', 2, "joined_objects"),
    ("results", 2, '{"resultId":1,}{"resultId":2}', 0, "broken_json"),
    ("results", 3, '{"RESULTID":"5","points":"2.5","laps":"1.5","statusId":11}', 1, "unknown_field"),
    ("results", 4, '{"resultId":4,"laps":"12"}', 1, "unfit_value"),
    ("results", 5, '[{"resultId":4}]', 0, "broken_json"),
    ("results", 6, None, 0, "blank_line"),
    ("results", 7, "{" * 3000, 0, "broken_json"),
    ("results", 8, '{"resultId":6,"time":"' + "x" * 100_000 + '"}', 1, None),
    ("drivers", 1, '{"driverId":1,"name":{"Forename":"A","surname":null},"dob":"2001-13-01"}', 1, "unfit_value"),
    ("drivers", 2, '{"driverId":2,"forename":"B","surname":"C","number":"\\\\N"}', 1, "unknown_field"),
]


def test_damaged_lines(spark):
    rows = [(i, name, "f", number, line, "2021-03-21") for i, (name, number, line, _, _) in enumerate(LINES)]
    frame = spark.createDataFrame(rows, SCHEMA)
    compare(feed_records(frame), rows)
    problems = {r.lineId: (r.problem, r.fields) for r in bad_lines(frame).collect()}
    assert {i: p for i, (p, _) in problems.items()} == {i: p for i, (*_, p) in enumerate(LINES) if p}
    assert problems[1][1] == ["date"] and problems[8][1] == ["laps"]
    assert bad_lines(frame.limit(0)).count() == feed_records(frame.limit(0)).count() == 0


def test_saved_records_can_be_loaded(spark, scratch):
    rows = [(i, name, "f", number, line, "2021-03-21") for i, (name, number, line, _, _) in enumerate(LINES)]
    records = feed_records(spark.createDataFrame(rows, SCHEMA))
    store = ingest.Store(f"{scratch}/store")
    for name in LINE_FEEDS:
        ingest.apply_drops(spark, name, feed_rows(records, name), store, "t", ["2021-03-21"], register=False)
    drivers = {r.driver_id: r.name for r in ingest.processed_table(spark, store, "drivers").collect()}
    assert drivers == {1: None, 2: "B C"}
