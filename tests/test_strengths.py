"""Driver and car strengths against a dense least-squares solution, on made-up results."""

import random

import numpy as np
import pytest

from pitlane.operators.strengths import two_way_strengths
from pitlane.plans.graphs import driver_and_car_strength

RESULTS = "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, position_order INT"


def _season(seed=4):
    rnd = random.Random(seed)
    races = [(r, 2000 + r % 4 if r != 7 else None) for r in range(1, 41)]
    rows = []
    for race, _ in races:
        field = rnd.sample(range(1, 16), 1 if race == 3 else rnd.randint(2, 9))
        for place, driver in enumerate(field, 1):
            rows.append((len(rows), race, driver, rnd.randint(1, 5), place - (rnd.random() < 0.2)))
    # A second result of one driver in a race, results without a driver, team or place, and an unknown race.
    rows += [(900, rows[0][1], rows[0][2], 5, 99), (901, 1, None, 1, 1), (902, 1, 40, None, 1), (903, 1, 40, 1, None), (904, 99, 1, 1, 1)]
    return rows, races


def _dense(rows, races):
    years = {r: y for r, y in races if y is not None}
    first = {}
    for _, race, driver, team, place in sorted(rows):
        if None not in (driver, team, place) and race in years:
            first.setdefault((race, driver), (team, place))
    shares = []
    for (race, driver), (team, place) in first.items():
        others = [p for (r, d), (_, p) in first.items() if r == race and d != driver]
        if others:
            beaten = sum(1.0 if p > place else 0.5 if p == place else 0.0 for p in others)
            shares.append((("driver", driver, None), ("car", team, years[race]), beaten / len(others)))
    things = sorted({t for s in shares for t in s[:2]}, key=str)
    left = np.zeros((len(shares) + len(things), len(things)))
    right = np.zeros(len(left))
    for i, (driver, car, share) in enumerate(shares):
        left[i, [things.index(driver), things.index(car)]] = 1
        right[i] = share + 0.5
    left[len(shares):] = np.eye(len(things))
    right[len(shares):] = 0.5
    strength = np.linalg.lstsq(left, right, rcond=None)[0]
    own = {t: [s[2] for s in shares if t in s[:2]] for t in things}
    return {t: (len(own[t]), np.mean(own[t]), strength[i]) for i, t in enumerate(things)}


def _fitted(spark, scratch, rows, races):
    found = driver_and_car_strength(spark.createDataFrame(rows, RESULTS),
                                    spark.createDataFrame(races, "race_id BIGINT, race_year INT"), scratch)
    return {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}


def test_strengths_equal_least_squares(spark, scratch):
    rows, races = _season()
    found, expected = _fitted(spark, scratch, rows, races), _dense(rows, races)
    assert found.keys() == expected.keys()
    for thing, measures in expected.items():
        assert found[thing] == pytest.approx(measures, abs=1e-8), thing


def test_reversed_races_mirror_the_strengths(spark, scratch):
    rows, races = _season()
    found = _fitted(spark, scratch, rows, races)
    mirrored = _fitted(spark, scratch, [(*r[:4], None if r[4] is None else -r[4]) for r in rows], races)
    assert found.keys() == mirrored.keys()
    for thing, (_, _, strength) in found.items():
        assert mirrored[thing][2] == pytest.approx(1 - strength, abs=1e-8), thing


def test_no_results(spark, scratch):
    assert _fitted(spark, scratch, [], []) == {}


def test_strengths_are_joined_without_broadcasts(spark, scratch):
    shares = spark.createDataFrame([(1, 1, 1.0), (2, 1, 0.0), (1, 2, 0.5), (2, 2, 0.5)], "a INT, b INT, share DOUBLE")
    of_a, _ = two_way_strengths(shares, scratch)
    assert of_a.count() == 2
    assert "Broadcast" not in of_a._jdf.queryExecution().executedPlan().toString()
