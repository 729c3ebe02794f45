"""Reference SQL (DuckDB dialect) for the processed tables of a raw-feed archive.

Written independently of the Spark code as a second statement of the load
rules, over views named after the feeds (``circuits``, ``races`` ...).  Each
constant is a list of common table expressions named ``p_<feed>``; query
constants elsewhere start with ``WITH`` + ``PROCESSED_CTES``.  Tests compare
the Spark jobs with these.
"""

# One CTE per processed feed: drop NULL-key rows, reject every drop holding
# two different rows for a key, keep the row of the latest accepted drop.
PROCESSED_CIRCUITS_CTE = """
p_circuits AS (
  SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
         lat AS latitude, lng AS longitude, alt AS altitude, file_date
  FROM (SELECT DISTINCT * FROM circuits WHERE circuitId IS NOT NULL) d
  WHERE file_date NOT IN (
    SELECT file_date FROM (SELECT DISTINCT * FROM circuits WHERE circuitId IS NOT NULL) x
    GROUP BY file_date, circuitId HAVING count(*) > 1)
  QUALIFY row_number() OVER (PARTITION BY circuitId ORDER BY file_date DESC) = 1
)"""

PROCESSED_RACES_CTE = r"""
p_races_net AS (
  SELECT *
  FROM (SELECT DISTINCT * FROM races WHERE raceId IS NOT NULL) d
  WHERE file_date NOT IN (
    SELECT file_date FROM (SELECT DISTINCT * FROM races WHERE raceId IS NOT NULL) x
    GROUP BY file_date, raceId HAVING count(*) > 1)
  QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1
),
p_races AS (
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
         CASE WHEN date IS NOT NULL AND time IS NOT NULL
                   AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN strptime(CAST(date AS VARCHAR) || ' ' || time, '%Y-%m-%d %H:%M:%S') END
           AS race_timestamp,
         file_date
  FROM p_races_net
)"""

PROCESSED_CONSTRUCTORS_CTE = """
p_constructors AS (
  SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
         file_date
  FROM (SELECT DISTINCT * FROM constructors WHERE constructorId IS NOT NULL) d
  WHERE file_date NOT IN (
    SELECT file_date FROM (SELECT DISTINCT * FROM constructors WHERE constructorId IS NOT NULL) x
    GROUP BY file_date, constructorId HAVING count(*) > 1)
  QUALIFY row_number() OVER (PARTITION BY constructorId ORDER BY file_date DESC) = 1
)"""

PROCESSED_DRIVERS_CTE = """
p_drivers AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
         struct_extract(name, 'forename') || ' ' || struct_extract(name, 'surname') AS name,
         dob, nationality, file_date
  FROM (SELECT DISTINCT * FROM drivers WHERE driverId IS NOT NULL) d
  WHERE file_date NOT IN (
    SELECT file_date FROM (SELECT DISTINCT * FROM drivers WHERE driverId IS NOT NULL) x
    GROUP BY file_date, driverId HAVING count(*) > 1)
  QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) = 1
)"""

# Results are first reduced to one row per (drop, race, driver).
PROCESSED_RESULTS_CTE = """
p_results_dd AS (
  SELECT * FROM results
  WHERE resultId IS NOT NULL AND raceId IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY file_date, raceId, driverId
    ORDER BY resultId, raceId NULLS LAST, driverId NULLS LAST, constructorId NULLS LAST,
             number NULLS LAST, grid NULLS LAST, position NULLS LAST, positionText NULLS LAST,
             positionOrder NULLS LAST, points NULLS LAST, laps NULLS LAST, time NULLS LAST,
             milliseconds NULLS LAST, fastestLap NULLS LAST, rank NULLS LAST,
             fastestLapTime NULLS LAST, fastestLapSpeed NULLS LAST, statusId NULLS LAST) = 1
),
p_results AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, grid, position, positionText AS position_text,
         positionOrder AS position_order, points, laps, time, milliseconds,
         fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
         fastestLapSpeed AS fastest_lap_speed, file_date
  FROM p_results_dd
  WHERE file_date NOT IN (
    SELECT file_date FROM p_results_dd GROUP BY file_date, resultId, raceId HAVING count(*) > 1)
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
)"""

PROCESSED_PIT_STOPS_CTE = """
p_pit_stops AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds,
         file_date
  FROM (SELECT DISTINCT * FROM pit_stops
        WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL) d
  WHERE file_date NOT IN (
    SELECT file_date FROM (SELECT DISTINCT * FROM pit_stops
                           WHERE raceId IS NOT NULL AND driverId IS NOT NULL
                             AND stop IS NOT NULL) x
    GROUP BY file_date, raceId, driverId, stop HAVING count(*) > 1)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1
)"""

PROCESSED_LAP_TIMES_CTE = """
p_lap_times AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
  FROM (SELECT DISTINCT * FROM lap_times
        WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL) d
  WHERE file_date NOT IN (
    SELECT file_date FROM (SELECT DISTINCT * FROM lap_times
                           WHERE raceId IS NOT NULL AND driverId IS NOT NULL
                             AND lap IS NOT NULL) x
    GROUP BY file_date, raceId, driverId, lap HAVING count(*) > 1)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
)"""

PROCESSED_QUALIFYING_CTE = """
p_qualifying AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, position, q1, q2, q3, file_date
  FROM (SELECT DISTINCT * FROM qualifying WHERE qualifyId IS NOT NULL AND raceId IS NOT NULL) d
  WHERE file_date NOT IN (
    SELECT file_date FROM (SELECT DISTINCT * FROM qualifying
                           WHERE qualifyId IS NOT NULL AND raceId IS NOT NULL) x
    GROUP BY file_date, qualifyId, raceId HAVING count(*) > 1)
  QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1
)"""

PROCESSED_CTES = ",".join([
    PROCESSED_CIRCUITS_CTE, PROCESSED_RACES_CTE, PROCESSED_CONSTRUCTORS_CTE,
    PROCESSED_DRIVERS_CTE, PROCESSED_RESULTS_CTE, PROCESSED_PIT_STOPS_CTE,
    PROCESSED_LAP_TIMES_CTE, PROCESSED_QUALIFYING_CTE,
])

# The race_results mart over the processed CTEs (created_date left out).
RACE_RESULTS_CTE = """
p_race_results AS (
  SELECT r.race_id, ra.race_year, ra.name AS race_name, ra.race_timestamp AS race_date,
         c.location AS circuit_location, d.name AS driver_name, d.number AS driver_number,
         d.nationality AS driver_nationality, k.name AS team, r.grid, r.fastest_lap,
         r.time AS race_time, r.points, r.position
  FROM p_results r
  JOIN p_races ra ON r.race_id = ra.race_id
  JOIN p_circuits c ON ra.circuit_id = c.circuit_id
  JOIN p_drivers d ON r.driver_id = d.driver_id
  JOIN p_constructors k ON r.constructor_id = k.constructor_id
  QUALIFY row_number() OVER (
    PARTITION BY r.race_id, d.name
    ORDER BY r.file_date DESC NULLS LAST, r.result_id, r.driver_id NULLS LAST,
             r.constructor_id NULLS LAST, r.number NULLS LAST, r.grid NULLS LAST,
             r.position NULLS LAST, r.position_text NULLS LAST, r.position_order NULLS LAST,
             r.points NULLS LAST, r.laps NULLS LAST, r.time NULLS LAST,
             r.milliseconds NULLS LAST, r.fastest_lap NULLS LAST, r.rank NULLS LAST,
             r.fastest_lap_time NULLS LAST, r.fastest_lap_speed NULLS LAST) = 1
)"""

WITH_PROCESSED = "WITH " + PROCESSED_CTES + "," + RACE_RESULTS_CTE + "\n"
