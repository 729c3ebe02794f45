"""Reference SQL (DuckDB dialect) for the marts in ``pitlane.plans.marts``."""

from pitlane.plans.processed_sql import WITH_PROCESSED

RACE_RESULTS_SQL = WITH_PROCESSED + """
SELECT race_id, race_year, race_name, race_date, circuit_location, driver_name, driver_number,
       driver_nationality, team, grid, fastest_lap, race_time, points, position,
       CAST(current_timestamp AS TIMESTAMP) AS created_date
FROM p_race_results
"""

DRIVER_STANDINGS_CTE = """
p_driver_ranked AS (
  SELECT race_year, driver_name, driver_nationality,
         sum(points) AS total_points,
         count(CASE WHEN position = 1 THEN 1 END) AS wins
  FROM p_race_results WHERE race_year IS NOT NULL
  GROUP BY race_year, driver_name, driver_nationality
),
p_driver_standings AS (
  SELECT race_year, driver_name, driver_nationality, total_points, wins, CAST(rnk AS INTEGER) AS rank
  FROM (SELECT *, rank() OVER (PARTITION BY race_year
                               ORDER BY total_points DESC NULLS LAST, wins DESC) AS rnk
        FROM p_driver_ranked)
  QUALIFY row_number() OVER (PARTITION BY race_year, driver_name
                             ORDER BY rnk, driver_nationality NULLS LAST) = 1
),
p_constructor_standings AS (
  SELECT race_year, team, total_points, wins,
         CAST(rank() OVER (PARTITION BY race_year
                           ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
  FROM (SELECT race_year, team, sum(points) AS total_points,
               count(CASE WHEN position = 1 THEN 1 END) AS wins
        FROM p_race_results WHERE race_year IS NOT NULL GROUP BY race_year, team)
)"""

WITH_STANDINGS = WITH_PROCESSED + "," + DRIVER_STANDINGS_CTE + "\n"

DRIVER_STANDINGS_SQL = WITH_STANDINGS + "SELECT * FROM p_driver_standings"

CONSTRUCTOR_STANDINGS_SQL = WITH_STANDINGS + "SELECT * FROM p_constructor_standings"

REFRESH_ALL_SEASONS_SQL = WITH_STANDINGS + """
SELECT 'driver' AS kind, race_year, driver_name AS name, driver_nationality, total_points, wins,
       rank
FROM p_driver_standings
UNION ALL
SELECT 'constructor', race_year, team, CAST(NULL AS VARCHAR), total_points, wins, rank
FROM p_constructor_standings
"""

SEASON_CHAMPIONS_SQL = WITH_STANDINGS + """
SELECT race_year, 'driver' AS kind, driver_name AS name, total_points, wins
FROM p_driver_standings WHERE rank = 1
UNION ALL
SELECT race_year, 'constructor', team, total_points, wins
FROM p_constructor_standings WHERE rank = 1
"""

DOMINANT_DRIVERS_AND_TEAMS_SQL = WITH_PROCESSED + """,
entries AS (
  SELECT race_year // 10 * 10 AS decade, unnest(['driver', 'team']) AS kind,
         unnest([driver_name, team]) AS name,
         CASE WHEN position BETWEEN 1 AND 10 THEN 11 - position ELSE 0 END AS earned
  FROM p_race_results WHERE race_year IS NOT NULL
)
SELECT decade, kind, name, count(*) AS entries, sum(earned) AS calculated_points,
       sum(earned) / count(*) AS average_points,
       rank() OVER (PARTITION BY decade, kind ORDER BY sum(earned) DESC) AS rank
FROM entries GROUP BY decade, kind, name
"""
