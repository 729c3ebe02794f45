"""Race analytics over processed tables: laps, pit stops, qualifying, results.

Every function takes processed DataFrames (as the keyed loads produce them)
and returns a DataFrame.  Aggregations are ordinary grouped aggregates (map
side partial aggregation first), windows are partitioned by race-level keys
whose groups stay small, and per-driver sequences go through the chunked
scans in ``pitlane.operators.scans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.scalars import duration_ms
from pitlane.operators.scans import rolling_rows, running_min_before
from pitlane.session import cut_lineage


def _wins():
    return F.count(F.when(F.col("position") == 1, F.lit(1)))


def _podiums():
    return F.count(F.when(F.col("position").between(1, 3), F.lit(1)))


# --------------------------------------------------------------------------- laps


def fastest_laps_by_race(lap_times: DataFrame) -> DataFrame:
    """Every lap row holding its race's least non-NULL lap time (ties all listed)."""
    laps = lap_times.where(F.col("milliseconds").isNotNull()).select(
        "race_id", "driver_id", "lap", "milliseconds"
    )
    best = laps.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    return laps.join(best, ["race_id", "milliseconds"], "left_semi").select(
        "race_id", "driver_id", "lap", "milliseconds"
    )


def race_best_laps(lap_times: DataFrame) -> DataFrame:
    """Per race: least lap time and the lowest driver id holding it."""
    return fastest_laps_by_race(lap_times).groupBy("race_id").agg(
        F.min("milliseconds").alias("best_ms"), F.min("driver_id").alias("holder_driver_id")
    )


def lap_record_progression(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Each race that broke its circuit's lap record, with the record it beat.

    Races at a circuit are ordered by (race_year, round, race_id); the running
    minimum is taken per (circuit, season) with earlier seasons carried in,
    so a busy circuit is never one window partition.
    """
    best = race_best_laps(lap_times)
    rc = races.where(F.col("circuit_id").isNotNull() & F.col("race_year").isNotNull()).select(
        "race_id", "circuit_id", "race_year", "round"
    )
    seq = rc.join(best, "race_id")
    scanned = running_min_before(seq, ["circuit_id"], "race_year", ["round", "race_id"],
                                 "best_ms", "previous_record_ms")
    return scanned.where(
        F.col("previous_record_ms").isNull() | (F.col("best_ms") < F.col("previous_record_ms"))
    ).select(
        "circuit_id", "race_id", "race_year", F.col("best_ms").alias("record_ms"),
        "holder_driver_id", "previous_record_ms",
    )


def laps_led(lap_times: DataFrame) -> DataFrame:
    """Laps each driver ran in first place, per race."""
    return (
        lap_times.where(F.col("position") == 1)
        .groupBy("race_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("laps_led"))
    )


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained and lost from lap to lap, per driver and race."""
    laps = lap_times.where(F.col("position").isNotNull()).select(
        "race_id", "driver_id", "lap", "position"
    )
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    prev = laps.withColumn("prev_lap", F.lag("lap").over(w)).withColumn(
        "prev_pos", F.lag("position").over(w)
    )
    consecutive = F.col("prev_lap") == F.col("lap") - 1
    change = F.when(consecutive, F.col("prev_pos") - F.col("position"))
    return prev.groupBy("race_id", "driver_id").agg(
        F.coalesce(F.sum(F.when(change > 0, change)), F.lit(0)).cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.when(change < 0, -change)), F.lit(0)).cast("bigint").alias("places_lost"),
        F.count(change).alias("laps_compared"),
    )


def gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Elapsed race time per driver and lap, and the gap to the quickest elapsed time."""
    laps = lap_times.where("lap >= 1").select("race_id", "driver_id", "lap", "milliseconds")
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(
        Window.unboundedPreceding, 0
    )
    timed = F.col("milliseconds").isNotNull()
    elapsed = (
        laps.withColumn("elapsed_ms", F.sum(F.col("milliseconds").cast("bigint")).over(w))
        .withColumn("timed_laps", F.count(F.when(timed, F.lit(1))).over(w))
        .where(F.col("timed_laps") == F.col("lap"))
    )
    leader = Window.partitionBy("race_id", "lap")
    return elapsed.select(
        "race_id", "lap", "driver_id", "elapsed_ms",
        (F.col("elapsed_ms") - F.min("elapsed_ms").over(leader)).alias("gap_ms"),
    )


def safety_car_periods(lap_times: DataFrame, slowdown: float = 1.2, least_drivers: int = 3) -> DataFrame:
    """Runs of consecutive laps on which the whole field was slow, as under a safety car.

    A lap's field time is the median over its drivers, a race's normal time
    the median of its field times; a lap counts with ``least_drivers`` timed
    and ``slowdown`` times the normal time.
    """
    field = lap_times.where(F.col("milliseconds").isNotNull()).groupBy("race_id", "lap").agg(
        F.median("milliseconds").alias("field_ms"), F.count(F.lit(1)).alias("timed"))
    normal = field.groupBy("race_id").agg(F.median("field_ms").alias("normal_ms"))
    slow = field.join(normal, "race_id").where(
        (F.col("timed") >= least_drivers) & (F.col("field_ms") >= slowdown * F.col("normal_ms")))
    # Within a run, lap number and place in the list grow together.
    place = F.row_number().over(Window.partitionBy("race_id").orderBy("lap"))
    return (
        slow.withColumn("run", F.col("lap") - place)
        .groupBy("race_id", "run")
        .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
             F.avg(F.col("field_ms") / F.col("normal_ms")).alias("slowdown"))
        .drop("run")
    )


def reconcile_laps_with_results(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Drivers whose timed laps do not match the laps that their result states.

    Covers races with lap times.  Of several results of one driver in a race
    the latest drop counts, then the lowest result id.
    """
    pair = ["race_id", "driver_id"]
    timed = lap_times.select(*pair, "lap")
    latest = F.struct(-F.unix_date(F.to_date("file_date")), F.col("result_id"))
    stated = (
        results.where(F.col("driver_id").isNotNull())
        .join(timed.select("race_id").distinct(), "race_id", "left_semi")
        .groupBy(*pair)
        .agg(F.min_by("laps", latest).alias("result_laps"))
    )
    lap, distance = F.col("lap"), F.greatest(F.coalesce("result_laps", F.lit(0)), F.lit(0))
    # Without a gap, the nth lap from lap 1 on has number n.
    nth = F.sum((lap >= 1).cast("int")).over(
        Window.partitionBy(*pair).orderBy("lap").rowsBetween(Window.unboundedPreceding, 0))
    counted = timed.join(stated, pair, "full").withColumn("nth", nth).groupBy(*pair, "result_laps").agg(
        F.count("lap").alias("timed_laps"),
        F.count_if(lap.between(1, distance)).alias("expected"),
        F.coalesce(F.min(F.when((lap >= 1) & (lap != F.col("nth")), F.col("nth"))),
                   F.count_if(lap >= 1) + 1).alias("gap"),
    )
    missing = distance - F.col("expected")
    return counted.select(
        *pair, "result_laps", "timed_laps", missing.alias("missing_laps"),
        F.when(missing > 0, F.col("gap")).cast("int").alias("first_missing_lap"),
        (F.col("timed_laps") - F.col("expected")).alias("extra_laps"),
    ).where((F.col("missing_laps") > 0) | (F.col("extra_laps") > 0))


def driver_race_pace(lap_times: DataFrame) -> DataFrame:
    """Best lap, and mean and spread of clean laps within 107 % of it, per driver and race."""
    laps = lap_times.where(F.col("milliseconds").isNotNull()).select(
        "race_id", "driver_id", "milliseconds"
    )
    w = Window.partitionBy("race_id", "driver_id")
    with_best = laps.withColumn("best_ms", F.min("milliseconds").over(w))
    clean = F.when(F.col("milliseconds") <= F.col("best_ms") * 1.07, F.col("milliseconds"))
    return with_best.groupBy("race_id", "driver_id").agg(
        F.min("best_ms").alias("best_ms"),
        F.count(clean).alias("clean_laps"),
        F.avg(clean).alias("mean_clean_ms"),
        F.stddev_samp(clean).alias("stddev_clean_ms"),
    )


def stint_summary(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Stints split at pit-stop laps: length and mean lap time of each.

    Pit laps are merged into the lap sequence as markers ordered after the
    lap rows of the same lap, so a running count of markers gives each lap
    its stint without a range join.
    """
    laps = lap_times.select(
        "race_id", "driver_id", "lap", "milliseconds", F.lit(0).alias("__marker")
    )
    pits = (
        pit_stops.where(F.col("lap").isNotNull())
        .select("race_id", "driver_id", "lap")
        .distinct()
        .select("race_id", "driver_id", "lap", F.lit(None).cast("int").alias("milliseconds"),
                F.lit(1).alias("__marker"))
    )
    w = Window.partitionBy("race_id", "driver_id").orderBy(
        F.col("lap").asc_nulls_first(), "__marker"
    ).rowsBetween(Window.unboundedPreceding, 0)
    seq = laps.unionByName(pits).withColumn("stint", (1 + F.sum("__marker").over(w)).cast("int"))
    return (
        seq.where(F.col("__marker") == 0)
        .groupBy("race_id", "driver_id", "stint")
        .agg(
            F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
            F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms"),
        )
    )


def pit_stop_undercuts(lap_times: DataFrame, pit_stops: DataFrame, within: int = 5) -> DataFrame:
    """Attempts to overtake the car directly ahead by stopping up to ``within`` laps before it.

    An attempt is judged one lap after the rival's stop; ``succeeded`` is NULL
    if either car has no position there.  Laps and stops form one sequence per
    car, whose window gives every lap the next stop and the positions that may
    decide about it, so that the two cars meet in a single join.
    """
    laps = lap_times.where("driver_id IS NOT NULL AND lap IS NOT NULL").select(
        "race_id", "driver_id", "lap", "position", F.lit(False).alias("stopped"))
    stops = pit_stops.where("driver_id IS NOT NULL AND lap IS NOT NULL").select(
        "race_id", "driver_id", "lap", F.lit(None).cast("int").alias("position"), F.lit(True).alias("stopped"))
    ahead = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    placed = (
        laps.unionByName(stops)
        .withColumn("next_stop", F.min(F.when(F.col("stopped"), F.col("lap"))).over(ahead.rangeBetween(1, 1 + within)))
        .withColumn("later", F.collect_list(F.when(F.col("position").isNotNull(), F.struct("lap", "position")))
                    .over(ahead.rangeBetween(3, 2 + within)))
        .where("position IS NOT NULL AND next_stop IS NOT NULL")
    )
    early = placed.where("next_stop = lap + 1").alias("a")
    rivals = placed.where("next_stop > lap + 1").alias("b")

    def position_after(car: str):
        return F.get(F.filter(f"{car}.later", lambda x: x["lap"] == F.col("b.next_stop") + 1), F.lit(0))["position"]

    return early.join(
        rivals,
        (F.col("a.race_id") == F.col("b.race_id")) & (F.col("a.lap") == F.col("b.lap"))
        & (F.col("a.position") - 1 == F.col("b.position")),
    ).select(
        "a.race_id", "a.driver_id", F.col("a.next_stop").alias("stop_lap"),
        F.col("b.driver_id").alias("rival_driver_id"), F.col("b.next_stop").alias("rival_stop_lap"),
        (position_after("a") < position_after("b")).alias("succeeded"),
    )


def top_lap_times_per_circuit(lap_times: DataFrame, races: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fastest laps ever at each circuit.

    ``row_number() <= k`` lets Spark cut every map partition to its own top
    ``k`` per circuit before the shuffle, so a busy circuit moves at most
    ``k`` rows per task.
    """
    laps = lap_times.where(F.col("milliseconds").isNotNull()).select(
        "race_id", "driver_id", "lap", "milliseconds"
    )
    rc = races.where(F.col("circuit_id").isNotNull()).select("race_id", "circuit_id")
    w = Window.partitionBy("circuit_id").orderBy("milliseconds", "race_id", "driver_id", "lap")
    return (
        laps.join(rc, "race_id")
        .withColumn("place", F.row_number().over(w))
        .where(F.col("place") <= k)
        .select("circuit_id", "place", "race_id", "driver_id", "lap", "milliseconds")
    )


def approx_lap_time_quantiles(lap_times: DataFrame, races: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit (rank error 1/accuracy)."""
    laps = lap_times.where(F.col("milliseconds").isNotNull()).select("race_id", "milliseconds")
    rc = races.where(F.col("circuit_id").isNotNull()).select("race_id", "circuit_id")
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return (
        laps.join(rc, "race_id")
        .groupBy("circuit_id")
        .agg(F.count(F.lit(1)).alias("laps"), q.alias("q"))
        .select("circuit_id", "laps", F.col("q")[0].cast("int").alias("p50_ms"),
                F.col("q")[1].cast("int").alias("p90_ms"))
    )


# ------------------------------------------------------------------- pit stops


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops, total and fastest stop time and first stop lap per driver and race."""
    return pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
        F.min("milliseconds").alias("fastest_ms"),
        F.min("lap").alias("first_lap"),
    )


def result_team(results: DataFrame) -> DataFrame:
    """Constructor of each (race, driver): the result with the lowest result id."""
    return (
        results.where(F.col("driver_id").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.min_by("constructor_id", "result_id").alias("constructor_id"))
    )


def pit_crew_performance(pit_stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Timed stops, exact median and fastest stop per season and team."""
    stops = pit_stops.where(F.col("milliseconds").isNotNull()).select(
        "race_id", "driver_id", "milliseconds"
    )
    team = result_team(results).where(F.col("constructor_id").isNotNull())
    season = races.where(F.col("race_year").isNotNull()).select("race_id", "race_year")
    return (
        stops.join(team, ["race_id", "driver_id"])
        .join(season, "race_id")
        .groupBy("race_year", "constructor_id")
        .agg(
            F.count(F.lit(1)).alias("stops"),
            F.median("milliseconds").cast("double").alias("median_ms"),
            F.min("milliseconds").alias("fastest_ms"),
        )
    )


# ------------------------------------------------------------------- qualifying


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """Best session time of each qualifying entry and its gap to pole in percent."""
    q = qualifying.select(
        "qualify_id", "race_id", "driver_id",
        F.least(*[duration_ms(F.col(c), allow_seconds_only=False) for c in ("q1", "q2", "q3")])
        .alias("best_ms"),
    )
    pole = q.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    return q.join(pole, "race_id", "left").select(
        "qualify_id", "race_id", "driver_id", "best_ms",
        (100.0 * (F.col("best_ms") / F.col("pole_ms") - 1.0)).alias("gap_pct"),
    )


def qualifying_vs_grid(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Qualifying position against starting grid per race and driver."""
    q = (
        qualifying.where(F.col("driver_id").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.min_by("position", "qualify_id").alias("qualifying_position"))
    )
    r = (
        results.where(F.col("driver_id").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.min_by("grid", "result_id").alias("grid"))
    )
    pit_lane = F.col("grid") == 0
    return q.join(r, ["race_id", "driver_id"]).select(
        "race_id", "driver_id", "qualifying_position", "grid",
        F.when(~pit_lane, F.col("grid") - F.col("qualifying_position")).alias("grid_delta"),
        pit_lane.alias("pit_lane_start"),
    )


def pole_to_win_conversion(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Poles per driver and how many became wins."""
    poles = (
        qualifying.where((F.col("position") == 1) & F.col("driver_id").isNotNull())
        .select("race_id", "driver_id")
        .distinct()
    )
    wins = results.where(F.col("position") == 1).select(
        "race_id", "driver_id", F.lit(1).alias("won")
    ).distinct()
    return (
        poles.join(wins, ["race_id", "driver_id"], "left")
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("poles"), F.count("won").alias("wins_from_pole"))
        .withColumn("conversion", F.col("wins_from_pole") / F.col("poles"))
    )


# ---------------------------------------------------------------------- results


def _season_results(results: DataFrame, races: DataFrame) -> DataFrame:
    return results.join(races.select("race_id", "race_year", "round"), "race_id")


def race_report(races: DataFrame, results: DataFrame, qualifying: DataFrame,
                lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """One row per race: winner, pole sitter, fastest lap, pit stops, laps the winner led."""
    winner = (
        results.where(F.col("position") == 1)
        .groupBy("race_id")
        .agg(F.min_by("driver_id", "result_id").alias("winner_driver_id"),
             F.lit(True).alias("has_winner"))
    )
    pole = (
        qualifying.where(F.col("position") == 1)
        .groupBy("race_id")
        .agg(F.min_by("driver_id", "qualify_id").alias("pole_driver_id"))
    )
    stops = pit_stops.groupBy("race_id").agg(F.count(F.lit(1)).alias("pit_stops"))
    # One pass over the laps gives both the fastest lap and the laps led.
    laps = lap_times.groupBy("race_id", "driver_id").agg(
        F.min("milliseconds").alias("best"), F.count_if(F.col("position") == 1).alias("led"))
    by_race = laps.join(winner, "race_id", "left").groupBy("race_id").agg(
        F.min(F.when(F.col("best").isNotNull(), F.struct("best", "driver_id"))).alias("fastest"),
        F.max(F.when(F.col("driver_id") == F.col("winner_driver_id"), F.col("led"))).alias("laps_led"),
    )
    out = (
        races.select("race_id", "race_year", "name")
        .join(winner, "race_id", "left")
        .join(pole, "race_id", "left")
        .join(by_race, "race_id", "left")
        .join(stops, "race_id", "left")
    )
    return out.select(
        "race_id", "race_year", "name", "winner_driver_id", "pole_driver_id",
        F.col("fastest.driver_id").alias("fastest_lap_driver_id"), F.col("fastest.best").alias("fastest_lap_ms"),
        F.coalesce("pit_stops", F.lit(0)).cast("bigint").alias("pit_stops"),
        F.when(F.col("has_winner"), F.coalesce("laps_led", F.lit(0))).cast("bigint")
        .alias("winner_laps_led"),
    )


def winning_margin(results: DataFrame, races: DataFrame) -> DataFrame:
    """Winner, runner-up and the time gap between them, per race with a winner."""
    def placed(p: int, prefix: str) -> DataFrame:
        return (
            results.where(F.col("position") == p)
            .groupBy("race_id")
            .agg(F.min_by(F.struct("driver_id", "milliseconds"), "result_id").alias(prefix))
        )

    first = placed(1, "w")
    second = placed(2, "s")
    return (
        races.select("race_id", "race_year")
        .join(first, "race_id")
        .join(second, "race_id", "left")
        .select(
            "race_id", "race_year", F.col("w.driver_id").alias("winner_driver_id"),
            F.col("s.driver_id").alias("second_driver_id"),
            (F.col("s.milliseconds").cast("bigint") - F.col("w.milliseconds").cast("bigint"))
            .alias("margin_ms"),
        )
    )


def positions_gained(results: DataFrame, races: DataFrame) -> DataFrame:
    """Average places gained from grid to finish per driver and season."""
    counted = _season_results(results, races).where(
        F.col("driver_id").isNotNull() & (F.col("grid") > 0) & F.col("position").isNotNull()
        & F.col("race_year").isNotNull()
    )
    return (
        counted.groupBy("race_year", "driver_id")
        .agg(
            F.count(F.lit(1)).alias("races_counted"),
            F.sum((F.col("grid") - F.col("position")).cast("bigint")).alias("total_gained"),
        )
        .withColumn("avg_gained", F.col("total_gained") / F.col("races_counted"))
    )


def reliability_by_constructor(results: DataFrame, races: DataFrame) -> DataFrame:
    """Entries, classified finishes, retirements and retirement rate per season and team."""
    rows = _season_results(results, races).where(
        F.col("constructor_id").isNotNull() & F.col("race_year").isNotNull()
    )
    return (
        rows.groupBy("race_year", "constructor_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count("position").alias("classified"),
            F.count(F.when(F.col("position_text") == "R", F.lit(1))).alias("retirements"),
        )
        .withColumn("retirement_rate", F.col("retirements") / F.col("entries"))
    )


def constructor_reliability_trend(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each team's retirement rate against its season before; an older season does not stand in."""
    team = Window.partitionBy("constructor_id").orderBy("race_year").rangeBetween(-1, -1)
    rate = F.col("retirement_rate")
    return (
        reliability_by_constructor(results, races)
        .withColumn("previous_rate", F.first(rate).over(team))
        .select("race_year", "constructor_id", "retirement_rate", "previous_rate",
                (rate - F.col("previous_rate")).alias("rate_change"),
                (rate > F.col("previous_rate")).alias("getting_worse"))
    )


def rolling_form(results: DataFrame, races: DataFrame, window_races: int = 5) -> DataFrame:
    """Points over each driver's current and previous four results.

    Results are ordered per driver by (race_year, round, race_id, result_id),
    NULLs first; the scan runs per (driver, season) with the tail of earlier
    seasons carried in, so a driver who starts nearly every race is spread
    over many tasks.
    """
    rows = _season_results(results, races).where(F.col("driver_id").isNotNull()).select(
        "result_id", "race_id", "driver_id", "race_year", "round",
        F.col("race_id").alias("__race"), F.col("points").cast("double").alias("points"),
    )
    scanned = rolling_rows(rows, ["driver_id"], "race_year", ["round", "__race", "result_id"],
                           "points", window_races - 1, "form_points", "form_races")
    return scanned.select("result_id", "race_id", "driver_id", "form_points", "form_races")


def driver_career_summary(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Career totals per driver id: starts, wins, podiums, points, active seasons."""
    rows = _season_results(results, races).where(F.col("driver_id").isNotNull())
    totals = rows.groupBy("driver_id").agg(
        F.countDistinct("race_id").alias("starts"),
        _wins().alias("wins"),
        _podiums().alias("podiums"),
        F.sum("points").alias("total_points"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
        F.countDistinct("race_year").alias("seasons"),
    )
    names = drivers.select("driver_id", "name")
    return totals.join(names, "driver_id", "left").select(
        "driver_id", "name", "starts", "wins", "podiums", "total_points", "first_year",
        "last_year", "seasons",
    )


def constructor_career_summary(results: DataFrame, races: DataFrame,
                               constructors: DataFrame) -> DataFrame:
    """Totals per team id: entries, races, wins, podiums, points, seasons."""
    rows = _season_results(results, races).where(F.col("constructor_id").isNotNull())
    totals = rows.groupBy("constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("race_id").alias("races"),
        _wins().alias("wins"),
        _podiums().alias("podiums"),
        F.sum("points").alias("total_points"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
    )
    names = constructors.select("constructor_id", "name")
    return totals.join(names, "constructor_id", "left").select(
        "constructor_id", "name", "entries", "races", "wins", "podiums", "total_points",
        "first_year", "last_year",
    )


def circuit_summary(circuits: DataFrame, races: DataFrame, results: DataFrame,
                    lap_times: DataFrame) -> DataFrame:
    """Races held, seasons, distinct winners and lap record per circuit."""
    rc = races.select("race_id", "circuit_id", "race_year")
    held = rc.groupBy("circuit_id").agg(
        F.countDistinct("race_id").alias("races_held"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
    )
    winners = (
        results.where((F.col("position") == 1) & F.col("driver_id").isNotNull())
        .select("race_id", "driver_id")
        .join(rc, "race_id")
        .groupBy("circuit_id")
        .agg(F.countDistinct("driver_id").alias("distinct_winners"))
    )
    record = (
        lap_times.groupBy("race_id").agg(F.min("milliseconds").alias("best"))
        .join(rc, "race_id")
        .groupBy("circuit_id")
        .agg(F.min("best").alias("lap_record_ms"))
    )
    return (
        circuits.select("circuit_id", "name", "country")
        .join(held, "circuit_id", "left")
        .join(winners, "circuit_id", "left")
        .join(record, "circuit_id", "left")
        .select(
            "circuit_id", "name", "country",
            F.coalesce("races_held", F.lit(0)).cast("bigint").alias("races_held"),
            "first_year", "last_year",
            F.coalesce("distinct_winners", F.lit(0)).cast("bigint").alias("distinct_winners"),
            "lap_record_ms",
        )
    )


def approx_distinct_drivers(results: DataFrame, lap_times: DataFrame, races: DataFrame,
                            rsd: float = 0.01) -> DataFrame:
    """Approximate distinct drivers with results and with lap times per season (HyperLogLog++)."""
    season = races.where(F.col("race_year").isNotNull()).select("race_id", "race_year")
    res = (
        results.select("race_id", "driver_id").join(season, "race_id")
        .groupBy("race_year")
        .agg(F.approx_count_distinct("driver_id", rsd).cast("double").alias("drivers"))
    )
    laps = (
        lap_times.select("race_id", "driver_id").join(season, "race_id")
        .groupBy("race_year")
        .agg(F.approx_count_distinct("driver_id", rsd).cast("double").alias("lap_drivers"))
    )
    return res.join(laps, "race_year", "left").select(
        "race_year", "drivers", F.coalesce("lap_drivers", F.lit(0.0)).alias("lap_drivers")
    )


# ------------------------------------------------------------ race_results based


def nationality_points_by_season(race_results_df: DataFrame) -> DataFrame:
    """Points, wins and distinct drivers per driver nationality and season."""
    return (
        race_results_df.where(F.col("race_year").isNotNull())
        .groupBy("race_year", "driver_nationality")
        .agg(
            F.countDistinct("driver_name").alias("drivers"),
            F.sum("points").alias("total_points"),
            _wins().alias("wins"),
        )
    )


def _standings_by_round(race_results_df: DataFrame, races: DataFrame, name_col: str) -> DataFrame:
    rr = race_results_df.join(races.select("race_id", "round"), "race_id").where(
        F.col("race_year").isNotNull() & F.col("round").isNotNull()
    )
    per_round = rr.groupBy("race_year", "round", name_col).agg(
        F.sum("points").alias("pts"), _wins().alias("w")
    )
    w = Window.partitionBy("race_year", name_col).orderBy("round").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return per_round.select(
        "race_year", "round", name_col,
        F.sum("pts").over(w).alias("cumulative_points"),
        F.sum("w").over(w).cast("bigint").alias("cumulative_wins"),
    )


def standings_by_round(race_results_df: DataFrame, races: DataFrame) -> DataFrame:
    """Cumulative season points and wins of each driver name after every round raced."""
    return _standings_by_round(race_results_df, races, "driver_name")


def constructor_standings_by_round(race_results_df: DataFrame, races: DataFrame) -> DataFrame:
    """Cumulative season points and wins of each team after every round raced."""
    return _standings_by_round(race_results_df, races, "team")


def championship_clinch_round(race_results_df: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, the round after which the drivers' champion could no longer be caught.

    The champion leads by points, then by wins, as in the standings; a season
    that ends level on both has none.  A rival's ceiling is the most points
    they have held plus those still on offer: for every later race, the most
    that any result scored there.  A champion by wins alone is certain after
    the last round.  Points are added as decimals, so equal totals are equal.
    """
    rows = cut_lineage(
        race_results_df.join(races.select("race_id", "round"), "race_id")
        .where(F.col("race_year").isNotNull() & F.col("round").isNotNull())
        .select("race_year", "round", "race_id", "driver_name", "position",
                F.coalesce(F.col("points"), F.lit(0)).cast("decimal(18,4)").alias("points"))
    )
    offers = rows.groupBy("race_year", "round", "race_id").agg(F.max("points").alias("most")).groupBy(
        "race_year", "round").agg(F.sum("most").alias("offer"))
    so_far = Window.partitionBy("race_year", "driver_name").orderBy("round").rowsBetween(
        Window.unboundedPreceding, 0)
    scores = rows.groupBy("race_year", "round", "driver_name").agg(
        F.sum("points").alias("points"), _wins().alias("wins"),
    ).select("race_year", "round", "driver_name", F.struct(
        F.sum("points").over(so_far).alias("points"), F.sum("wins").over(so_far).alias("wins")).alias("score"))

    final = scores.groupBy("race_year", "driver_name").agg(F.max_by("score", "round").alias("score"))
    leads = F.col("score") == F.col("top")
    heads = final.join(final.groupBy("race_year").agg(F.max("score").alias("top")), "race_year").groupBy(
        "race_year", "top").agg(
        F.count_if(leads).alias("leaders"),
        F.max(F.when(leads, F.struct("driver_name"))).alias("head"),
        F.max(F.when(~leads, F.col("score.points"))).alias("behind"),
    )
    own = F.col("driver_name").eqNullSafe(F.col("head.driver_name"))
    by_round = scores.join(heads, "race_year").groupBy("race_year", "round").agg(
        F.max(F.when(own, F.col("score.points"))).alias("own"),
        F.max(F.when(~own, F.col("score.points"))).alias("rival"),
    ).join(offers, ["race_year", "round"])
    season = Window.partitionBy("race_year").orderBy("round")
    until = season.rowsBetween(Window.unboundedPreceding, 0)
    after = season.rowsBetween(1, Window.unboundedFollowing)
    standing = by_round.select(
        "race_year", "round", F.count(F.lit(1)).over(after).alias("rounds_left"),
        (F.coalesce(F.max("own").over(until), F.lit(0)) - F.coalesce(F.max("rival").over(until), F.lit(0)))
        .alias("lead"),
        F.coalesce(F.sum("offer").over(after), F.lit(0)).alias("on_offer"),
    )
    certain = (F.col("lead") > F.col("on_offer")) | (F.col("rounds_left") == 0)
    decided = standing.groupBy("race_year").agg(
        F.max("round").alias("final_round"),
        F.min(F.when(certain, F.struct("round", "rounds_left"))).alias("clinch"),
    )
    sole = F.col("leaders") == 1
    return heads.join(decided, "race_year").select(
        "race_year", F.when(sole, F.col("head.driver_name")).alias("champion"),
        F.when(sole, F.col("clinch.round")).alias("clinch_round"), "final_round",
        F.when(sole, F.col("clinch.rounds_left")).cast("int").alias("rounds_left"),
        F.col("top.points").cast("double").alias("champion_points"),
        F.when(sole, F.coalesce("behind", F.lit(0))).otherwise(F.col("top.points")).cast("double")
        .alias("runner_up_points"),
    )
