"""The standings change feed against standings that are rebuilt after every drop."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from compare import FEED_TABLES
from pitlane import jobs
from pitlane.feeds import FEEDS
from pitlane.plans.marts_sql import DRIVER_STANDINGS_SQL

STANDINGS_FEEDS = ("results", "races", "circuits", "drivers", "constructors")


def states(tables):
    """The driver standings after each drop, by season and name."""
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE TABLE all_{t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    dates = " UNION ".join(f"SELECT file_date FROM all_{t}" for t in STANDINGS_FEEDS)
    for (drop,) in con.sql(f"SELECT * FROM ({dates}) ORDER BY 1").fetchall():
        for t in FEED_TABLES:
            con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM all_{t} WHERE file_date <= '{drop}'")
        rows = con.sql(f"SELECT race_year, driver_name, driver_nationality, total_points, wins, rank FROM ({DRIVER_STANDINGS_SQL})").fetchall()
        yield drop, {r[:2]: r[2:] for r in rows}


def expected(tables):
    want, before = [], {}
    for drop, now in states(tables):
        for key in before.keys() | now.keys():
            old, new = before.get(key), now.get(key)
            if old != new:
                kind = "insert" if old is None else "delete" if new is None else "update"
                want.append((drop, *key, kind, *(new or (None,) * 4), *(old or (None,) * 4)[1:]))
        before = now
    return want


def write_archive(folder):
    """A made-up archive of few races, whose rows come again with other names, seasons, points and ids."""
    rng = random.Random(4)
    drops = [f"2021-04-{d:02d}" for d in range(10, 26)]
    rows = {name: [] for name in FEEDS}
    for k in range(2):
        rows["circuits"].append({"circuitId": k, "file_date": rng.choice(drops[:4])})
        rows["constructors"].append({"constructorId": k, "file_date": rng.choice(drops[:4])})
    for drop in drops:
        for race in rng.sample(range(6), 2):
            rows["races"].append({"raceId": race, "year": rng.choice((2020, 2021, None)), "circuitId": rng.randrange(2), "file_date": drop})
        for driver in rng.sample(range(5), 1):
            name = {"forename": "A", "surname": rng.choice(("X", "Y", "Z", None))}
            rows["drivers"].append({"driverId": driver, "name": name, "nationality": rng.choice(("a", "b", None)), "file_date": drop})
        for result in rng.sample(range(40), 8):
            rows["results"].append({"resultId": result, "raceId": result % 6, "driverId": rng.randrange(5), "constructorId": rng.randrange(2),
                                    "position": rng.choice((1, 2, None)), "points": rng.choice((10.0, 4.5, 0.0, None)), "file_date": drop})
    for name, spec in FEEDS.items():
        schema = to_arrow_schema(spec.schema).append(pa.field("file_date", pa.string()))
        pq.write_table(pa.Table.from_pylist(rows[name], schema), f"{folder}/{name}.parquet")


def compare(spark, tables):
    want = expected(tables)
    got = [tuple(r) for r in jobs.driver_standings_changes(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    return Counter(r[3] for r in want)


def test_renamed_moved_and_corrected_rows(spark, scratch):
    write_archive(scratch)
    kinds = compare(spark, scratch)
    assert min(kinds[k] for k in ("insert", "update", "delete")) >= 10


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archives(spark, data_dir, folder):
    assert compare(spark, f"{data_dir}/{folder}")["insert"]
