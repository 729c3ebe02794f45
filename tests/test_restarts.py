"""Loads that stop between their writes end, once started again, as if they had not stopped."""

import os
import shutil

import pytest

from feeds_fixture import GOLDEN_RACES, RACES_HEADER, write_golden_drops, write_lines
from pitlane.plans import ingest
from pitlane.sinks.writers import read_table


def _stop_once(monkeypatch, module, name):
    """Make the next call of a function fail, as a lost session would."""
    function, calls = getattr(module, name), []

    def call(*args, **kwargs):
        calls.append(name)
        if len(calls) == 1:
            raise RuntimeError("stopped")
        return function(*args, **kwargs)

    monkeypatch.setattr(module, name, call)


def _marts(spark, store):
    return {name: sorted((tuple(r) for r in read_table(spark, store.presentation(name)).drop("created_date").collect()), key=str)
            for name in ingest.MART_KEYS}


def test_replay_stopped_between_load_and_refresh(spark, scratch, monkeypatch):
    raw = f"{scratch}/raw"
    dates = write_golden_drops(raw)
    # The second drop moves the only race of 2020 to another season.
    moved = [GOLDEN_RACES[0].replace("1,2020,", "1,2019,"), *GOLDEN_RACES[1:]]
    write_lines(f"{raw}/{dates[1]}/races.csv", [RACES_HEADER, *moved])
    whole, stopped = ingest.Store(f"{scratch}/whole"), ingest.Store(f"{scratch}/stopped")
    for store in (whole, stopped):
        ingest.replay_drops(spark, raw, store, "t", dates[:1])
    ingest.replay_drops(spark, raw, whole, "t", dates)
    _stop_once(monkeypatch, ingest, "refresh_marts")
    with pytest.raises(RuntimeError):
        ingest.replay_drops(spark, raw, stopped, "t", dates)
    ingest.replay_drops(spark, raw, stopped, "t", dates)
    assert _marts(spark, stopped) == _marts(spark, whole)
    assert 2020 not in {r[0] for r in read_table(spark, whole.presentation("driver_standings")).select("race_year").collect()}
