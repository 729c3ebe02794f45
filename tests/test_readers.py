"""The permissive reading rules the loaders rely on (inputs made up for the tests)."""

import json
import os

from feeds_fixture import write_lines
from pitlane.feeds import feed
from pitlane.sources.readers import read_drops, read_feed


def test_csv_rules(spark, scratch):
    path = os.path.join(scratch, "races.csv")
    write_lines(path, [
        "id,yr,rnd,circuit,name,date,time,url",          # header names differ: bound by position
        '1,2020,1,3,"Grand Prix, North",2020-05-01,\\N,https://example.org',
        "2,2020,2",                                      # short row: padded with NULL
        "3,\\N,3,3,Ünïcode Prix,2020-05-03,14:00:00,u,extra",  # long row cut; \\N number is NULL
    ])
    rows = {r["raceId"]: r for r in read_feed(spark, feed("races"), path).collect()}
    assert rows[1]["name"] == "Grand Prix, North" and rows[1]["time"] == "\\N"
    assert rows[2]["round"] == 2 and rows[2]["name"] is None
    assert rows[3]["year"] is None and rows[3]["name"] == "Ünïcode Prix"
    assert rows[3]["url"] == "u"


def test_json_rules(spark, scratch):
    path = os.path.join(scratch, "results.json")
    write_lines(path, [
        json.dumps({"resultId": 1, "raceId": 1, "driverId": "3", "points": 2.5}),
        json.dumps({"resultId": 2, "raceId": 1, "statusId": 11}),
        '{"resultId": 3, "raceId": ',
    ])
    rows = read_feed(spark, feed("results"), path).collect()
    by_id = {r["resultId"]: r for r in rows}
    assert by_id[1]["driverId"] is None and by_id[1]["points"] == 2.5
    assert by_id[2]["statusId"] == "11"
    assert len(rows) == 3 and by_id.get(None) is not None


def test_multiline_array_and_folders(spark, scratch):
    folder = os.path.join(scratch, "2021-03-21", "qualifying")
    write_lines(os.path.join(folder, "a.json"), ["[", json.dumps({"qualifyId": 1, "raceId": 1}),
                                                 ",", json.dumps({"qualifyId": 2, "raceId": 1}),
                                                 "]"])
    write_lines(os.path.join(folder, "b.json"), ["[", json.dumps({"qualifyId": 3, "raceId": 2}),
                                                 "]"])
    df = read_drops(spark, feed("qualifying"), scratch, ["2021-03-21", "2021-03-28"])
    rows = df.collect()
    assert sorted(r["qualifyId"] for r in rows) == [1, 2, 3]
    assert {r["file_date"] for r in rows} == {"2021-03-21"}


def test_missing_drop_folder_is_skipped(spark, scratch):
    assert read_drops(spark, feed("results"), scratch, ["2030-01-06"]) is None
