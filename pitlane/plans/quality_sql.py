"""Reference SQL (DuckDB dialect) for the arrival and history reports in ``pitlane.plans.quality``."""

from pitlane.plans.processed_sql import WITH_PROCESSED
from pitlane.plans.quality import ALL_FEED_COLUMNS

# Key columns of each feed, as the keyed loads use them.
FEED_KEYS = {
    "circuits": ["circuitId"],
    "races": ["raceId"],
    "constructors": ["constructorId"],
    "drivers": ["driverId"],
    "results": ["resultId", "raceId"],
    "pit_stops": ["raceId", "driverId", "stop"],
    "lap_times": ["raceId", "driverId", "lap"],
    "qualifying": ["qualifyId", "raceId"],
}

_BATCH_ROW_COUNTS_PART = """
SELECT '{feed}' AS feed, t.file_date, count(*) AS row_count,
       count(CASE WHEN {null_key} THEN 1 END) AS null_key_rows,
       count(*) - any_value(d.n) AS repeated_rows
FROM {feed} t
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM {feed}) GROUP BY file_date) d
  ON t.file_date = d.file_date
GROUP BY t.file_date"""

BATCH_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    _BATCH_ROW_COUNTS_PART.format(
        feed=f, null_key=" OR ".join(f"{k} IS NULL" for k in keys)
    )
    for f, keys in FEED_KEYS.items()
)

_QUARANTINE_PART = """
SELECT '{feed}' AS feed, file_date, 'null_key' AS reason, count(*) AS row_count
FROM {feed} WHERE {null_key} GROUP BY file_date
UNION ALL
SELECT '{feed}', file_date, 'conflicting_key', count(*)
FROM (
  SELECT *, count(*) OVER (PARTITION BY file_date, {keys}) AS n
  FROM (SELECT DISTINCT * FROM {source} WHERE {not_null_key}) x
) WHERE n > 1 GROUP BY file_date"""

# Results are judged after the per-drop (race, driver) reduction.
_RESULTS_DEDUPED = """(
  SELECT * FROM results WHERE resultId IS NOT NULL AND raceId IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY file_date, raceId, driverId
    ORDER BY resultId, raceId NULLS LAST, driverId NULLS LAST, constructorId NULLS LAST,
             number NULLS LAST, grid NULLS LAST, position NULLS LAST, positionText NULLS LAST,
             positionOrder NULLS LAST, points NULLS LAST, laps NULLS LAST, time NULLS LAST,
             milliseconds NULLS LAST, fastestLap NULLS LAST, rank NULLS LAST,
             fastestLapTime NULLS LAST, fastestLapSpeed NULLS LAST, statusId NULLS LAST) = 1
)"""

QUARANTINE_BAD_KEYS_SQL = "\nUNION ALL\n".join(
    _QUARANTINE_PART.format(
        feed=f,
        keys=", ".join(keys),
        null_key=" OR ".join(f"{k} IS NULL" for k in keys),
        not_null_key=" AND ".join(f"{k} IS NOT NULL" for k in keys),
        source=_RESULTS_DEDUPED if f == "results" else f,
    )
    for f, keys in FEED_KEYS.items()
)

_SET_ASIDE_PART = """
SELECT '{feed}' AS feed, 'null_key' AS reason, {columns} FROM {feed} WHERE {null_key}
UNION ALL BY NAME
SELECT '{feed}' AS feed, CASE WHEN n > 1 THEN 'conflicting_key' ELSE 'drop_rejected' END AS reason,
       {columns}
FROM (
  SELECT *, count(*) OVER (PARTITION BY file_date, {keys}) AS n
  FROM (SELECT DISTINCT * FROM {source} WHERE {not_null_key}) x
) y QUALIFY max(n) OVER (PARTITION BY file_date) > 1"""

QUARANTINE_ROWS_SQL = "SELECT feed, file_date, reason, {} FROM (\n{}\n)".format(
    ", ".join(f'"{column.split()[0]}"' for column in ALL_FEED_COLUMNS.split(", ")),
    "\nUNION ALL BY NAME\n".join(
        _SET_ASIDE_PART.format(
            feed=f,
            columns="COLUMNS(lambda c: c NOT IN ('n', 'name')), name.forename AS forename, name.surname AS surname"
            if f == "drivers" else "COLUMNS(lambda c: c <> 'n')",
            keys=", ".join(keys),
            null_key=" OR ".join(f"{k} IS NULL" for k in keys),
            not_null_key=" AND ".join(f"{k} IS NOT NULL" for k in keys),
            source=_RESULTS_DEDUPED if f == "results" else f,
        )
        for f, keys in FEED_KEYS.items()
    ),
)

SEASONS_IN_BATCH_SQL = """
SELECT DISTINCT file_date, year AS race_year FROM races WHERE year IS NOT NULL
"""

UNPARSABLE_START_TIMES_SQL = WITH_PROCESSED + r"""
SELECT raceId AS race_id, file_date, time FROM p_races_net
WHERE time IS NOT NULL AND time <> '\N'
  AND NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
"""

_PARSE_MS = """CAST(CASE
  WHEN regexp_full_match({t}, '[0-9]+:[0-5][0-9]\\.[0-9]{{3}}')
    THEN CAST(split_part({t}, ':', 1) AS BIGINT) * 60000
         + CAST(replace(split_part({t}, ':', 2), '.', '') AS BIGINT)
  WHEN regexp_full_match({t}, '[0-9]+\\.[0-9]{{3}}')
    THEN CAST(replace({t}, '.', '') AS BIGINT)
END AS INTEGER)"""

TIMING_TEXT_MISMATCHES_SQL = f"""
SELECT * FROM (
  SELECT 'lap_times' AS feed, raceId AS race_id, driverId AS driver_id,
         CAST(lap AS VARCHAR) AS item, file_date, time AS time_text, milliseconds,
         {_PARSE_MS.format(t="time")} AS parsed_ms
  FROM (SELECT DISTINCT * FROM lap_times)
  UNION ALL
  SELECT 'pit_stops', raceId, driverId, stop, file_date, duration, milliseconds,
         {_PARSE_MS.format(t="duration")}
  FROM (SELECT DISTINCT * FROM pit_stops)
) WHERE parsed_ms IS DISTINCT FROM milliseconds
"""

LATE_ARRIVALS_SQL = """
WITH rd AS (SELECT raceId, min(file_date) AS race_drop FROM races
            WHERE raceId IS NOT NULL GROUP BY raceId),
rows AS (
  SELECT 'results' AS feed, raceId, file_date FROM results
  UNION ALL SELECT 'lap_times', raceId, file_date FROM lap_times
)
SELECT feed, r.raceId AS race_id, file_date, race_drop, count(*) AS late_rows,
       CAST(floor(datediff('day', CAST(race_drop AS DATE), CAST(file_date AS DATE)) / 7)
            AS INTEGER) AS weeks_late
FROM rows r JOIN rd ON r.raceId = rd.raceId
WHERE file_date > race_drop
GROUP BY feed, r.raceId, file_date, race_drop
"""

CONSTRUCTOR_RENAMES_SQL = """
WITH v AS (
  SELECT constructorId, file_date, min(name) AS name
  FROM constructors WHERE constructorId IS NOT NULL
  GROUP BY constructorId, file_date
  HAVING count(DISTINCT coalesce(name, chr(0)) || CASE WHEN name IS NULL THEN 'n' ELSE 'v' END) = 1
),
o AS (
  SELECT *, lag(name) OVER (PARTITION BY constructorId ORDER BY file_date) AS old_name,
         row_number() OVER (PARTITION BY constructorId ORDER BY file_date) AS rn
  FROM v
)
SELECT constructorId AS constructor_id, file_date, old_name, name AS new_name
FROM o WHERE rn > 1 AND old_name IS DISTINCT FROM name
"""

NAMESAKE_DRIVERS_SQL = WITH_PROCESSED + """
SELECT name, count(DISTINCT driver_id) AS driver_count,
       list_sort(list(DISTINCT driver_id)) AS driver_ids
FROM p_drivers WHERE name IS NOT NULL
GROUP BY name HAVING count(DISTINCT driver_id) >= 2
"""

RESULTS_REISSUED_SQL = WITH_PROCESSED + """
SELECT race_id, driver_id, list_sort(list(DISTINCT result_id)) AS result_ids,
       max(file_date) AS latest_file_date
FROM p_results WHERE driver_id IS NOT NULL
GROUP BY race_id, driver_id HAVING count(DISTINCT result_id) >= 2
"""

ORPHAN_RESULTS_SQL = WITH_PROCESSED + """
SELECT * FROM (
  SELECT r.result_id, r.race_id, r.driver_id, r.constructor_id,
         ra.race_id IS NULL AS missing_race,
         ra.race_id IS NOT NULL AND c.circuit_id IS NULL AS missing_circuit,
         d.driver_id IS NULL AS missing_driver,
         k.constructor_id IS NULL AS missing_constructor
  FROM p_results r
  LEFT JOIN p_races ra ON r.race_id = ra.race_id
  LEFT JOIN p_circuits c ON ra.circuit_id = c.circuit_id
  LEFT JOIN p_drivers d ON r.driver_id = d.driver_id
  LEFT JOIN p_constructors k ON r.constructor_id = k.constructor_id
) WHERE missing_race OR missing_circuit OR missing_driver OR missing_constructor
"""

# Feed columns of results and drivers, in feed order.
RESULT_FEED_COLUMNS = [
    "resultId", "raceId", "driverId", "constructorId", "number", "grid", "position",
    "positionText", "positionOrder", "points", "laps", "time", "milliseconds", "fastestLap",
    "rank", "fastestLapTime", "fastestLapSpeed", "statusId",
]
DRIVER_COMPARED_COLUMNS = ["driverId", "driverRef", "number", "code", "name", "dob", "nationality"]

RESULT_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT * EXCLUDE (file_date), file_date FROM results
           WHERE resultId IS NOT NULL AND raceId IS NOT NULL),
v AS (
  SELECT resultId, raceId, file_date, any_value(struct_pack({pack})) AS r
  FROM d GROUP BY resultId, raceId, file_date HAVING count(*) = 1
),
p AS (
  SELECT *, lag(r) OVER w AS pr, lag(file_date) OVER w AS previous_file_date
  FROM v WINDOW w AS (PARTITION BY resultId, raceId ORDER BY file_date)
)
SELECT resultId AS result_id, raceId AS race_id, file_date, previous_file_date,
       list_filter([{changed}], lambda x: x IS NOT NULL) AS changed_columns
FROM p WHERE pr IS NOT NULL AND r IS DISTINCT FROM pr
""".format(
    pack=", ".join(f"{c} := {c}" for c in RESULT_FEED_COLUMNS),
    changed=", ".join(f"CASE WHEN r.{c} IS DISTINCT FROM pr.{c} THEN '{c}' END"
                      for c in RESULT_FEED_COLUMNS),
)

DRIVERS_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT {cols}, file_date FROM drivers WHERE driverId IS NOT NULL),
v AS (
  SELECT driverId, file_date, any_value(struct_pack({pack})) AS r
  FROM d GROUP BY driverId, file_date HAVING count(*) = 1
),
s AS (
  SELECT *, lag(r) OVER (PARTITION BY driverId ORDER BY file_date) AS pr FROM v
),
starts AS (SELECT * FROM s WHERE pr IS NULL OR r IS DISTINCT FROM pr)
SELECT driverId AS driver_id, r.driverRef AS driver_ref, r.number AS number, r.code AS code,
       struct_extract(r.name, 'forename') || ' ' || struct_extract(r.name, 'surname') AS name,
       r.dob AS dob, r.nationality AS nationality, file_date AS valid_from,
       lead(file_date) OVER (PARTITION BY driverId ORDER BY file_date) AS valid_to,
       lead(file_date) OVER (PARTITION BY driverId ORDER BY file_date) IS NULL AS is_current
FROM starts
""".format(
    cols=", ".join(DRIVER_COMPARED_COLUMNS),
    pack=", ".join(f"{c} := {c}" for c in DRIVER_COMPARED_COLUMNS),
)
