"""Small hand-made feed drops written as the feeds' own files (made up for the tests)."""

from __future__ import annotations

import json
import os

CIRCUITS_HEADER = "circuitId,circuitRef,name,location,country,lat,lng,alt,url"
RACES_HEADER = "raceId,year,round,circuitId,name,date,time,url"

GOLDEN_CIRCUITS = [
    "1,north,North Ring,Northville,Nowhere,1.0,2.0,10,https://example.org/c1",
    "2,south,South Ring,Southville,Nowhere,3.0,4.0,20,https://example.org/c2",
]
GOLDEN_RACES = [
    "1,2020,1,1,Race One,2020-05-01,14:00:00,https://example.org/r1",
    "2,2021,1,1,Race Two,2021-05-01,14:00:00,https://example.org/r2",
    "3,2021,2,2,Race Three,2021-06-01,TBC,https://example.org/r3",
    "4,2021,3,99,Race Four,2021-07-01,\\N,https://example.org/r4",
]
GOLDEN_DRIVERS = [
    {"driverId": 1, "driverRef": "ada", "name": {"forename": "Ada", "surname": "North"}},
    {"driverId": 2, "driverRef": "ben", "name": {"forename": "Ben", "surname": "South"}},
    {"driverId": 3, "driverRef": "cy", "name": {"forename": "Cy", "surname": "East"}},
    {"driverId": 4, "driverRef": "di", "name": {"forename": "Di", "surname": "West"}},
]
GOLDEN_CONSTRUCTORS = [
    {"constructorId": 1, "constructorRef": "red", "name": "Red"},
    {"constructorId": 2, "constructorRef": "blue", "name": "Blue"},
]


def _result(rid, race, driver, team, position, points):
    row = {"resultId": rid, "raceId": race, "driverId": driver, "constructorId": team,
           "positionOrder": position if position is not None else 9}
    if position is not None:
        row["position"] = position
    if points is not None:
        row["points"] = points
    return row


GOLDEN_RESULTS = {
    "2021-03-21": [
        _result(1, 1, 1, 1, 1, 10), _result(2, 1, 2, 2, 2, 4.5), _result(3, 1, 3, 2, 3, 4.5),
        _result(4, 1, 4, 1, None, 0), _result(5, 1, 1, 2, 4, 3), _result(6, 2, 1, 1, 1, 10),
        _result(7, 2, 2, 2, 2, 6),
    ],
    "2021-03-28": [
        _result(7, 2, 2, 2, 2, 4), _result(8, 3, 3, 2, 1, 10), _result(9, 3, 2, 2, 2, 6),
        _result(10, 3, 4, 1, None, None), _result(11, 4, 1, 1, 1, 10),
        _result(12, 3, 99, 1, 3, 4),
    ],
}


def write_lines(path: str, lines) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        for line in lines:
            f.write(line + "\n")


def write_golden_drops(raw_root: str) -> list[str]:
    """Both golden drops under ``raw_root/<date>/``; returns the dates."""
    for date, results in GOLDEN_RESULTS.items():
        base = os.path.join(raw_root, date)
        write_lines(os.path.join(base, "circuits.csv"), [CIRCUITS_HEADER, *GOLDEN_CIRCUITS])
        write_lines(os.path.join(base, "races.csv"), [RACES_HEADER, *GOLDEN_RACES])
        write_lines(os.path.join(base, "drivers.json"), [json.dumps(d) for d in GOLDEN_DRIVERS])
        write_lines(os.path.join(base, "constructors.json"),
                    [json.dumps(c) for c in GOLDEN_CONSTRUCTORS])
        write_lines(os.path.join(base, "results.json"), [json.dumps(r) for r in results])
    return sorted(GOLDEN_RESULTS)
