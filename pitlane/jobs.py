"""Runnable jobs over a Parquet archive of the raw feeds.

Each function takes a SparkSession and the folder holding one Parquet table
per feed (``circuits.parquet``, ``races.parquet`` ... every row with its drop's
``file_date``) and returns a lazily planned DataFrame.  Processed tables are
derived on the fly exactly as the keyed loads would store them, so the
reports can run before, or without, a stored processed layer.

Jobs that keep a table take the ``store`` to keep it in; without one they use
a new store in the work folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.feeds import FEEDS, feed
from pitlane.operators.drops import REASON_REJECTED_DROP, net_feed_rows, set_aside_rows
from pitlane.plans import changes, graphs, marts, models, quality, racing
from pitlane.plans.ingest import MART_KEYS, Store, store_mart
from pitlane.plans.processed import processed, raw, rejected_drops
from pitlane.plans.processed import race_results as _race_results
from pitlane.session import cut_lineage, work_dir
from pitlane.sinks.writers import merge_into, read_table_or_empty, write_overwrite
from pitlane.sources import feed_text


def _p(spark, tables_dir, *names):
    return [processed(spark, tables_dir, n) for n in names]


# ------------------------------------------------------------------------ marts


def _new_store(spark: SparkSession) -> Store:
    return Store(f"{work_dir(spark)}/store-{uuid.uuid4().hex}")


def _stored_mart(spark: SparkSession, store: Store | None, name: str, rows: DataFrame) -> DataFrame:
    return store_mart(spark, store or _new_store(spark), name, rows, MART_KEYS[name], "race_year")


def race_results(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    return _stored_mart(spark, store, "race_results", _race_results(spark, tables_dir))


def driver_standings(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    return _stored_mart(spark, store, "driver_standings",
                        marts.driver_standings(_race_results(spark, tables_dir)))


def constructor_standings(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    return _stored_mart(spark, store, "constructor_standings",
                        marts.constructor_standings(_race_results(spark, tables_dir)))


def driver_standings_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which driver standings rows appeared, changed or vanished with each drop, for copies that follow them."""
    names = ("results", "races", "circuits", "drivers", "constructors")
    return changes.driver_standings_changes(*[
        changes.row_versions(raw(spark, tables_dir, n), feed(n), rejected_drops(spark, tables_dir, n)) for n in names])


def dominant_drivers_and_teams(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    ranking = marts.dominant_drivers_and_teams(_race_results(spark, tables_dir))
    return store_mart(spark, store or _new_store(spark), "dominant_drivers_and_teams", ranking,
                      ["decade", "kind", "name"], "decade")


def season_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rr = cut_lineage(_race_results(spark, tables_dir).select(
        "race_year", "driver_name", "driver_nationality", "team", "points", "position"))
    return marts.season_champions(marts.driver_standings(rr), marts.constructor_standings(rr))


def nationality_points_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.nationality_points_by_season(_race_results(spark, tables_dir))


def standings_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.standings_by_round(_race_results(spark, tables_dir),
                                     processed(spark, tables_dir, "races"))


def constructor_standings_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.constructor_standings_by_round(_race_results(spark, tables_dir),
                                                 processed(spark, tables_dir, "races"))


# ------------------------------------------------------------------------- laps


def fastest_laps_by_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.fastest_laps_by_race(processed(spark, tables_dir, "lap_times"))


def lap_record_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.lap_record_progression(*_p(spark, tables_dir, "lap_times", "races"))


def laps_led(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.laps_led(processed(spark, tables_dir, "lap_times"))


def lap_position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.lap_position_changes(processed(spark, tables_dir, "lap_times"))


def gap_to_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.gap_to_leader(processed(spark, tables_dir, "lap_times"))


def safety_car_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.safety_car_periods(processed(spark, tables_dir, "lap_times"))


def reconcile_laps_with_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.reconcile_laps_with_results(*_p(spark, tables_dir, "results", "lap_times"))


def driver_race_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.driver_race_pace(processed(spark, tables_dir, "lap_times"))


def stint_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.stint_summary(*_p(spark, tables_dir, "lap_times", "pit_stops"))


def top_lap_times_per_circuit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.top_lap_times_per_circuit(*_p(spark, tables_dir, "lap_times", "races"))


def approx_lap_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.approx_lap_time_quantiles(*_p(spark, tables_dir, "lap_times", "races"))


# -------------------------------------------------------------------- pit stops


def pit_stop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.pit_stop_summary(processed(spark, tables_dir, "pit_stops"))


def pit_stop_undercuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.pit_stop_undercuts(*_p(spark, tables_dir, "lap_times", "pit_stops"))


def pit_crew_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.pit_crew_performance(*_p(spark, tables_dir, "pit_stops", "results", "races"))


# ------------------------------------------------------------------- qualifying


def qualifying_best_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.qualifying_best_times(processed(spark, tables_dir, "qualifying"))


def qualifying_vs_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.qualifying_vs_grid(*_p(spark, tables_dir, "qualifying", "results"))


def pole_to_win_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.pole_to_win_conversion(*_p(spark, tables_dir, "qualifying", "results"))


# ---------------------------------------------------------------------- results


def race_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.race_report(
        *_p(spark, tables_dir, "races", "results", "qualifying", "lap_times", "pit_stops")
    )


def winning_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.winning_margin(*_p(spark, tables_dir, "results", "races"))


def positions_gained(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.positions_gained(*_p(spark, tables_dir, "results", "races"))


def reliability_by_constructor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.reliability_by_constructor(*_p(spark, tables_dir, "results", "races"))


def constructor_reliability_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.constructor_reliability_trend(*_p(spark, tables_dir, "results", "races"))


def rolling_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.rolling_form(*_p(spark, tables_dir, "results", "races"))


def driver_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.driver_career_summary(*_p(spark, tables_dir, "results", "races", "drivers"))


def constructor_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.constructor_career_summary(
        *_p(spark, tables_dir, "results", "races", "constructors")
    )


def circuit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.circuit_summary(
        *_p(spark, tables_dir, "circuits", "races", "results", "lap_times")
    )


def approx_distinct_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.approx_distinct_drivers(*_p(spark, tables_dir, "results", "lap_times", "races"))


# ------------------------------------------------------------ arrival / history


def batch_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = None
    for name, spec in FEEDS.items():
        df = quality.batch_row_counts(raw(spark, tables_dir, name), spec)
        out = df if out is None else out.unionByName(df)
    return out


def quarantine_rows(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """The rows that the keyed loads set aside, written per feed and drop so they can be repaired."""
    out = None
    for name, spec in FEEDS.items():
        aside = set_aside_rows(raw(spark, tables_dir, name), spec, rejected_drops(spark, tables_dir, name))
        df = quality.in_common_columns(aside, spec)
        out = df if out is None else out.unionByName(df)
    path = (store or _new_store(spark)).quarantine("all_feeds")
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "feed", "file_date").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(out.columns)


def quarantine_bad_keys(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """How many rows of each drop were set aside for a NULL or a conflicting key."""
    rows = quarantine_rows(spark, tables_dir, store).where(F.col("reason") != REASON_REJECTED_DROP)
    return rows.groupBy("feed", "file_date", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def read_malformed_feed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of the feeds' text files that are not one clean record, and what is wrong with each."""
    return feed_text.bad_lines(spark.read.parquet(f"{tables_dir}/feed_lines.parquet"))


def load_feed_text(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Store every record that the feeds' text lines hold, typed, where ``feed_text.feed_rows`` gives them to the loads."""
    records = feed_text.feed_records(spark.read.parquet(f"{tables_dir}/feed_lines.parquet"))
    path = (store or _new_store(spark)).feed_text
    write_overwrite(records, path, "feed")
    return read_table_or_empty(spark, path, records).select(records.columns)


def seasons_in_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.seasons_in_batch(raw(spark, tables_dir, "races"))


def unparsable_start_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = feed("races")
    return quality.unparsable_start_times(net_feed_rows(raw(spark, tables_dir, "races"), spec,
                                                        rejected_drops(spark, tables_dir, "races")))


def timing_text_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.timing_text_mismatches(raw(spark, tables_dir, "lap_times"),
                                          raw(spark, tables_dir, "pit_stops"))


def result_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.result_corrections(raw(spark, tables_dir, "results"), feed("results"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals(raw(spark, tables_dir, "races"), raw(spark, tables_dir, "results"),
                                 raw(spark, tables_dir, "lap_times"))


def drivers_history(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Upsert every version of each driver: a new drop closes changed versions and adds new ones."""
    versions = quality.drivers_history(raw(spark, tables_dir, "drivers"), feed("drivers"))
    path = (store or _new_store(spark)).presentation("drivers_history")
    merge_into(spark, versions, path, ["driver_id", "valid_from"])
    return read_table_or_empty(spark, path, versions)


def constructor_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.constructor_renames(raw(spark, tables_dir, "constructors"), feed("constructors"))


def namesake_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.namesake_drivers(processed(spark, tables_dir, "drivers"))


def results_reissued(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.results_reissued(processed(spark, tables_dir, "results"))


def orphan_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_results(
        *_p(spark, tables_dir, "results", "races", "circuits", "drivers", "constructors")
    )


# ----------------------------------------------------------------------- graphs


def driver_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.driver_pagerank(processed(spark, tables_dir, "results"), work_dir(spark))


def teammate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.teammate_components(*_p(spark, tables_dir, "results", "races"), work_dir(spark))


def teammate_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.teammate_head_to_head(*_p(spark, tables_dir, "results", "races"))


def driver_and_car_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.driver_and_car_strength(*_p(spark, tables_dir, "results", "races"), work_dir(spark))


def driver_elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.driver_elo_ratings(*_p(spark, tables_dir, "results", "races"), work_dir(spark))


# ----------------------------------------------------------------------- models


def podium_finish_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.podium_finish_model(*_p(spark, tables_dir, "results", "races", "qualifying"),
                                      work_dir=work_dir(spark))


def driver_pace_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.driver_pace_clusters(*_p(spark, tables_dir, "lap_times", "pit_stops"),
                                       work_dir=work_dir(spark))


def championship_clinch_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return racing.championship_clinch_round(_race_results(spark, tables_dir),
                                            processed(spark, tables_dir, "races"))
