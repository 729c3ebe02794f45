"""Feed files that arrive late, change, or are taken back: the tables end as if that had not happened."""

import json
import os
import re
import shutil

import pytest

from feeds_fixture import GOLDEN_CONSTRUCTORS, GOLDEN_RESULTS, write_golden_drops, write_lines
from pitlane.feeds import FEEDS
from pitlane.plans import ingest
from pitlane.sinks.ledger import drop_records
from pitlane.sinks.writers import read_table

FIRST, SECOND = sorted(GOLDEN_RESULTS)


def rows(spark, store, name):
    return sorted((tuple(r) for r in ingest.processed_table(spark, store, name).drop("ingestion_date").collect()), key=str)


def marts(spark, store):
    return {name: sorted((tuple(r) for r in read_table(spark, store.presentation(name)).drop("created_date").collect()), key=str)
            for name in ingest.MART_KEYS}


def counts(spark, store, run):
    kept = drop_records(spark, store.ledger).where(f"run = '{run}'")
    return {r.file_date: tuple(r)[1:] for r in kept.select("file_date", "accepted_rows", "inserted_rows", "replaced_rows", "outdated_rows").collect()}


def test_late_file_is_loaded_once_and_newer_rows_stay(spark, scratch):
    raw, landing = f"{scratch}/raw", f"{scratch}/landing"
    write_golden_drops(raw)
    shutil.copytree(f"{raw}/{SECOND}", f"{landing}/{SECOND}")
    store = ingest.Store(f"{scratch}/store")
    ingest.ingest_drops(spark, "results", landing, store, "t", run="one")
    shutil.copytree(f"{raw}/{FIRST}", f"{landing}/{FIRST}")
    report = ingest.ingest_drops(spark, "results", landing, store, "t", run="two")
    assert (report.drops, report.skipped) == ([FIRST], [SECOND])
    assert ingest.ingest_drops(spark, "results", landing, store, "t", run="three").drops == []

    in_order = ingest.Store(f"{scratch}/in-order")
    ingest.ingest_drops(spark, "results", raw, in_order, "t")
    assert rows(spark, store, "results") == rows(spark, in_order, "results")
    assert counts(spark, store, "one") == {SECOND: (6, 6, 0, 0)}
    # Result 7 came with the newer drop; result 5 shares its race and driver with result 1 of the same drop.
    assert counts(spark, store, "two") == {FIRST: (6, 5, 0, 1)}
    assert counts(spark, store, "three") == {}


def test_replay_takes_a_feed_file_that_was_missing(spark, scratch):
    raw, landing = f"{scratch}/raw", f"{scratch}/landing"
    dates = write_golden_drops(raw)
    shutil.copytree(raw, landing)
    os.remove(f"{landing}/{FIRST}/results.json")
    store, whole = ingest.Store(f"{scratch}/store"), ingest.Store(f"{scratch}/whole")
    ingest.replay_drops(spark, landing, store, "t", dates)
    shutil.copy(f"{raw}/{FIRST}/results.json", f"{landing}/{FIRST}/results.json")
    assert ingest.replay_drops(spark, landing, store, "t", dates) == [[FIRST]]
    assert ingest.replay_drops(spark, landing, store, "t", dates) == []
    ingest.replay_drops(spark, raw, whole, "t", dates)
    assert rows(spark, store, "results") == rows(spark, whole, "results")
    assert marts(spark, store) == marts(spark, whole)


def test_changed_drop_leaves_nothing_of_its_earlier_version(spark, scratch):
    raw = f"{scratch}/raw"
    dates = write_golden_drops(raw)
    store, fresh = ingest.Store(f"{scratch}/store"), ingest.Store(f"{scratch}/fresh")
    ingest.replay_drops(spark, raw, store, "t", dates)
    # The second drop is sent again with fewer rows: result 7 is the first drop's again, race 4 has no result left.
    write_lines(f"{raw}/{SECOND}/results.json", [json.dumps(r) for r in GOLDEN_RESULTS[SECOND] if r["resultId"] in (8, 9)])
    ingest.replay_drops(spark, raw, store, "t", dates)
    ingest.replay_drops(spark, raw, fresh, "t", dates)
    assert rows(spark, store, "results") == rows(spark, fresh, "results")
    assert marts(spark, store) == marts(spark, fresh)
    # Then with two teams under one id, so that it is set aside whole.
    clash = [*GOLDEN_CONSTRUCTORS, {"constructorId": 1, "constructorRef": "red", "name": "Other"}]
    write_lines(f"{raw}/{SECOND}/constructors.json", [json.dumps(c) for c in clash])
    assert ingest.ingest_drops(spark, "constructors", raw, store, "t").rejected == [SECOND]
    assert {r[5] for r in rows(spark, store, "constructors")} == {FIRST}


def test_tables_without_partitions(spark, scratch):
    raw = f"{scratch}/raw"
    write_golden_drops(raw)
    backwards, in_order = ingest.Store(f"{scratch}/backwards"), ingest.Store(f"{scratch}/in-order")
    for name in ("circuits", "races", "drivers"):
        for date in (SECOND, FIRST):
            ingest.ingest_drops(spark, name, raw, backwards, "t", [date])
        ingest.ingest_drops(spark, name, raw, in_order, "t")
        assert rows(spark, backwards, name) == rows(spark, in_order, name)


def test_undone_drop_leaves_no_trace(spark, scratch, monkeypatch):
    raw, without = f"{scratch}/raw", f"{scratch}/without"
    dates = write_golden_drops(raw)
    shutil.copytree(f"{raw}/{FIRST}", f"{without}/{FIRST}")
    store, clean = ingest.Store(f"{scratch}/store"), ingest.Store(f"{scratch}/clean")
    ingest.replay_drops(spark, raw, store, "t", dates)
    # The first attempt stops before the marts are refreshed; the second still reports every row.
    refresh = ingest.refresh_marts
    monkeypatch.setattr(ingest, "refresh_marts", lambda *args, **kwargs: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        ingest.undo_drop(spark, raw, store, "t", SECOND)
    monkeypatch.setattr(ingest, "refresh_marts", refresh)
    changes = {(r.table_name, r.row_key): (r.change, r.restored_from) for r in ingest.undo_drop(spark, raw, store, "t", SECOND).collect()}
    assert changes["results", "7/2"] == ("restored", FIRST)
    assert changes["results", "8/3"] == ("removed", None)
    assert changes["drivers", "1"] == ("restored", FIRST)
    assert len([k for k in changes if k[0] == "results"]) == 6
    ingest.replay_drops(spark, without, clean, "t")
    assert ingest.replay_drops(spark, raw, store, "t", dates) == []
    for name in FEEDS:
        assert rows(spark, store, name) == rows(spark, clean, name)
    assert marts(spark, store) == marts(spark, clean)


def test_refresh_after_a_stopped_rebuild_builds_all_seasons(spark, scratch, monkeypatch):
    raw = f"{scratch}/raw"
    dates = write_golden_drops(raw)
    store = ingest.Store(f"{scratch}/store")
    ingest.replay_drops(spark, raw, store, "t", dates)
    want = marts(spark, store)
    standings = ingest.marts.driver_standings
    monkeypatch.setattr(ingest.marts, "driver_standings", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        ingest.refresh_marts(spark, store)
    monkeypatch.setattr(ingest.marts, "driver_standings", standings)
    # The rebuild had begun to write its first standings table.
    os.remove(store.presentation("driver_standings") + "/_SUCCESS")
    shutil.rmtree(store.presentation("driver_standings") + "/race_year=2020")
    ingest.refresh_marts(spark, store, [2021])
    assert marts(spark, store) == want


def test_refresh_reads_only_the_partitions_of_its_season(spark, scratch):
    raw = f"{scratch}/raw"
    write_golden_drops(raw)
    store = ingest.Store(f"{scratch}/store", race_bucket_width=1)
    for name in ("races", "results", "circuits", "drivers", "constructors"):
        ingest.ingest_drops(spark, name, raw, store, "t", register=False)
    season = ingest.season_race_results(spark, store, [2020])
    plan = season._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*race_bucket#\d+L? = 1\)", plan)
    assert season.count() == 4
