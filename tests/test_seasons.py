"""Season jobs on small made-up championships."""

from pitlane.plans import ingest
from pitlane.plans.racing import championship_clinch_round

RESULTS = "race_id BIGINT, race_year INT, driver_name STRING, points FLOAT, position INT"


def _clinched(spark, seasons):
    """``seasons``: per year, the rounds in order, each a list of (driver, points, position)."""
    races, results = [], []
    for year, rounds in seasons.items():
        for number, entries in enumerate(rounds, 1):
            races.append((len(races) + 1, number))
            results += [(len(races), year, *entry) for entry in entries]
    rows = championship_clinch_round(spark.createDataFrame(results, RESULTS),
                                     spark.createDataFrame(races, "race_id BIGINT, round INT")).collect()
    return {r["race_year"]: tuple(r)[1:] for r in rows}


def test_clinch_round(spark):
    win = [("Ada", 25.0, 1), ("Ben", 18.0, 2)]
    got = _clinched(spark, {
        # After round 3 Ada leads by 57 with 25 points left.
        2020: [win, [("Ada", 25.0, 1)], [("Ada", 25.0, 1)], [("Ben", 25.0, 1)]],
        # Level on points, apart by wins: certain only at the end.
        2021: [win, [("Cy", 25.0, 1), ("Ben", 18.0, 2), ("Ada", 11.0, 3)]],
        # Level on points and wins.
        2022: [win, [("Ben", 25.0, 1), ("Ada", 18.0, 2)]],
        # A driver without a name takes part.
        2023: [[(None, 25.0, 1), ("Ada", None, None)]],
    })
    assert got == {
        2020: ("Ada", 3, 4, 1, 75.0, 43.0),
        2021: ("Ada", 2, 2, 0, 36.0, 36.0),
        2022: (None, None, 2, None, 43.0, 43.0),
        2023: (None, 1, 1, 0, 25.0, 0.0),
    }


def test_stored_mart_follows_new_rows(spark, scratch):
    store = ingest.Store(f"{scratch}/store")
    schema = "race_year INT, team STRING, wins BIGINT"

    def stored(rows):
        df = spark.createDataFrame(rows, schema)
        kept = ingest.store_mart(spark, store, "teams", df, ["race_year", "team"], "race_year")
        assert kept.schema.simpleString() == df.schema.simpleString()
        return sorted(map(tuple, kept.collect()))

    first = [(2020, "Red", 1), (2021, "Blue", 2)]
    assert stored(first) == first
    # 2020 lost its rows, a team of 2021 has another name, and 2022 is new.
    second = [(2021, "Navy", 2), (2022, "Red", 3)]
    assert stored(second) == second
