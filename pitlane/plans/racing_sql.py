"""Reference SQL (DuckDB dialect) for the race analytics in ``pitlane.plans.racing``."""

from pitlane.plans.processed_sql import WITH_PROCESSED

FASTEST_LAPS_BY_RACE_SQL = WITH_PROCESSED + """
SELECT race_id, driver_id, lap, milliseconds FROM p_lap_times l
WHERE milliseconds = (SELECT min(milliseconds) FROM p_lap_times m WHERE m.race_id = l.race_id)
"""

LAP_RECORD_PROGRESSION_SQL = WITH_PROCESSED + """,
best AS (
  SELECT race_id, min(milliseconds) AS best_ms FROM p_lap_times GROUP BY race_id
  HAVING min(milliseconds) IS NOT NULL
),
holder AS (
  SELECT l.race_id, min(l.driver_id) AS holder_driver_id
  FROM p_lap_times l JOIN best b ON l.race_id = b.race_id AND l.milliseconds = b.best_ms
  GROUP BY l.race_id
),
seq AS (
  SELECT r.circuit_id, r.race_id, r.race_year, r.round, b.best_ms, h.holder_driver_id,
         min(b.best_ms) OVER (PARTITION BY r.circuit_id ORDER BY r.race_year, r.round NULLS FIRST,
                              r.race_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM p_races r JOIN best b ON r.race_id = b.race_id JOIN holder h ON r.race_id = h.race_id
  WHERE r.circuit_id IS NOT NULL AND r.race_year IS NOT NULL
)
SELECT circuit_id, race_id, race_year, best_ms AS record_ms, holder_driver_id,
       prev AS previous_record_ms
FROM seq WHERE prev IS NULL OR best_ms < prev
"""

LAPS_LED_SQL = WITH_PROCESSED + """
SELECT race_id, driver_id, count(*) AS laps_led FROM p_lap_times WHERE position = 1
GROUP BY race_id, driver_id
"""

LAP_POSITION_CHANGES_SQL = WITH_PROCESSED + """,
l AS (SELECT race_id, driver_id, lap, position FROM p_lap_times WHERE position IS NOT NULL),
c AS (
  SELECT a.race_id, a.driver_id, b.position - a.position AS ch
  FROM l a LEFT JOIN l b ON a.race_id = b.race_id AND a.driver_id = b.driver_id
                        AND b.lap = a.lap - 1
)
SELECT race_id, driver_id,
       CAST(coalesce(sum(CASE WHEN ch > 0 THEN ch END), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(CASE WHEN ch < 0 THEN -ch END), 0) AS BIGINT) AS places_lost,
       count(ch) AS laps_compared
FROM c GROUP BY race_id, driver_id
"""

GAP_TO_LEADER_SQL = WITH_PROCESSED + """,
e AS (
  SELECT race_id, driver_id, lap,
         sum(milliseconds) OVER w AS elapsed_ms,
         count(CASE WHEN milliseconds IS NOT NULL AND lap >= 1 THEN 1 END) OVER w AS timed
  FROM p_lap_times
  WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
d AS (SELECT * FROM e WHERE lap >= 1 AND timed = lap)
SELECT race_id, lap, driver_id, CAST(elapsed_ms AS BIGINT) AS elapsed_ms,
       CAST(elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS BIGINT) AS gap_ms
FROM d
"""

DRIVER_RACE_PACE_SQL = WITH_PROCESSED + """,
b AS (
  SELECT race_id, driver_id, milliseconds,
         min(milliseconds) OVER (PARTITION BY race_id, driver_id) AS best_ms
  FROM p_lap_times WHERE milliseconds IS NOT NULL
)
SELECT race_id, driver_id, min(best_ms) AS best_ms,
       count(CASE WHEN milliseconds <= best_ms * 1.07 THEN 1 END) AS clean_laps,
       avg(CASE WHEN milliseconds <= best_ms * 1.07 THEN milliseconds END) AS mean_clean_ms,
       stddev_samp(CASE WHEN milliseconds <= best_ms * 1.07 THEN milliseconds END)
         AS stddev_clean_ms
FROM b GROUP BY race_id, driver_id
"""

STINT_SUMMARY_SQL = WITH_PROCESSED + """,
pits AS (SELECT DISTINCT race_id, driver_id, lap FROM p_pit_stops WHERE lap IS NOT NULL),
s AS (
  SELECT l.race_id, l.driver_id, l.lap, l.milliseconds,
         1 + (SELECT count(*) FROM pits p WHERE p.race_id = l.race_id
              AND p.driver_id = l.driver_id AND p.lap < l.lap) AS stint
  FROM p_lap_times l
)
SELECT race_id, driver_id, CAST(stint AS INTEGER) AS stint, min(lap) AS first_lap,
       max(lap) AS last_lap, count(*) AS laps, avg(milliseconds) AS mean_ms
FROM s GROUP BY race_id, driver_id, stint
"""

TOP_LAP_TIMES_PER_CIRCUIT_SQL = WITH_PROCESSED + """
SELECT circuit_id, CAST(place AS INTEGER) AS place, race_id, driver_id, lap, milliseconds
FROM (
  SELECT r.circuit_id, l.race_id, l.driver_id, l.lap, l.milliseconds,
         row_number() OVER (PARTITION BY r.circuit_id
                            ORDER BY l.milliseconds, l.race_id, l.driver_id, l.lap) AS place
  FROM p_lap_times l JOIN p_races r ON l.race_id = r.race_id
  WHERE l.milliseconds IS NOT NULL AND r.circuit_id IS NOT NULL
) WHERE place <= 10
"""

PIT_STOP_SUMMARY_SQL = WITH_PROCESSED + """
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       min(milliseconds) AS fastest_ms, min(lap) AS first_lap
FROM p_pit_stops GROUP BY race_id, driver_id
"""

PIT_CREW_PERFORMANCE_SQL = WITH_PROCESSED + """,
team AS (
  SELECT race_id, driver_id, arg_min_null(constructor_id, result_id) AS constructor_id
  FROM p_results WHERE driver_id IS NOT NULL GROUP BY race_id, driver_id
)
SELECT r.race_year, t.constructor_id, count(*) AS stops,
       CAST(median(p.milliseconds) AS DOUBLE) AS median_ms, min(p.milliseconds) AS fastest_ms
FROM p_pit_stops p
JOIN team t ON p.race_id = t.race_id AND p.driver_id = t.driver_id
JOIN p_races r ON p.race_id = r.race_id
WHERE p.milliseconds IS NOT NULL AND t.constructor_id IS NOT NULL AND r.race_year IS NOT NULL
GROUP BY r.race_year, t.constructor_id
"""

QUALIFYING_BEST_TIMES_SQL = WITH_PROCESSED + """,
parsed AS (
  SELECT qualify_id, race_id, driver_id,
         least(
           CASE WHEN regexp_full_match(q1, '[0-9]+:[0-5][0-9]\\.[0-9]{3}')
                THEN CAST(split_part(q1, ':', 1) AS BIGINT) * 60000
                     + CAST(replace(split_part(q1, ':', 2), '.', '') AS BIGINT) END,
           CASE WHEN regexp_full_match(q2, '[0-9]+:[0-5][0-9]\\.[0-9]{3}')
                THEN CAST(split_part(q2, ':', 1) AS BIGINT) * 60000
                     + CAST(replace(split_part(q2, ':', 2), '.', '') AS BIGINT) END,
           CASE WHEN regexp_full_match(q3, '[0-9]+:[0-5][0-9]\\.[0-9]{3}')
                THEN CAST(split_part(q3, ':', 1) AS BIGINT) * 60000
                     + CAST(replace(split_part(q3, ':', 2), '.', '') AS BIGINT) END
         ) AS best_ms
  FROM p_qualifying
)
SELECT qualify_id, race_id, driver_id, CAST(best_ms AS INTEGER) AS best_ms,
       100.0 * (best_ms / min(best_ms) OVER (PARTITION BY race_id) - 1) AS gap_pct
FROM parsed
"""

QUALIFYING_VS_GRID_SQL = WITH_PROCESSED + """,
q AS (SELECT race_id, driver_id, arg_min_null(position, qualify_id) AS qualifying_position
      FROM p_qualifying WHERE driver_id IS NOT NULL GROUP BY race_id, driver_id),
r AS (SELECT race_id, driver_id, arg_min_null(grid, result_id) AS grid
      FROM p_results WHERE driver_id IS NOT NULL GROUP BY race_id, driver_id)
SELECT q.race_id, q.driver_id, qualifying_position, grid,
       CASE WHEN grid <> 0 THEN grid - qualifying_position END AS grid_delta,
       grid = 0 AS pit_lane_start
FROM q JOIN r ON q.race_id = r.race_id AND q.driver_id = r.driver_id
"""

POLE_TO_WIN_CONVERSION_SQL = WITH_PROCESSED + """,
poles AS (SELECT DISTINCT race_id, driver_id FROM p_qualifying
          WHERE position = 1 AND driver_id IS NOT NULL),
wins AS (SELECT DISTINCT race_id, driver_id FROM p_results WHERE position = 1)
SELECT p.driver_id, count(*) AS poles, count(w.race_id) AS wins_from_pole,
       count(w.race_id) / count(*) AS conversion
FROM poles p LEFT JOIN wins w ON p.race_id = w.race_id AND p.driver_id = w.driver_id
GROUP BY p.driver_id
"""

RACE_REPORT_SQL = WITH_PROCESSED + """,
winner AS (SELECT race_id, arg_min_null(driver_id, result_id) AS d FROM p_results
           WHERE position = 1 GROUP BY race_id),
pole AS (SELECT race_id, arg_min_null(driver_id, qualify_id) AS d FROM p_qualifying
         WHERE position = 1 GROUP BY race_id),
best AS (SELECT race_id, min(milliseconds) AS ms FROM p_lap_times GROUP BY race_id),
fl AS (SELECT l.race_id, min(l.driver_id) AS d FROM p_lap_times l
       JOIN best b ON l.race_id = b.race_id AND l.milliseconds = b.ms GROUP BY l.race_id),
stops AS (SELECT race_id, count(*) AS n FROM p_pit_stops GROUP BY race_id),
led AS (SELECT race_id, driver_id, count(*) AS n FROM p_lap_times WHERE position = 1
        GROUP BY race_id, driver_id)
SELECT r.race_id, r.race_year, r.name, w.d AS winner_driver_id, p.d AS pole_driver_id,
       fl.d AS fastest_lap_driver_id, b.ms AS fastest_lap_ms,
       CAST(coalesce(s.n, 0) AS BIGINT) AS pit_stops,
       CAST(CASE WHEN w.race_id IS NOT NULL THEN coalesce(led.n, 0) END AS BIGINT)
         AS winner_laps_led
FROM p_races r
LEFT JOIN winner w ON r.race_id = w.race_id
LEFT JOIN pole p ON r.race_id = p.race_id
LEFT JOIN best b ON r.race_id = b.race_id
LEFT JOIN fl ON r.race_id = fl.race_id
LEFT JOIN stops s ON r.race_id = s.race_id
LEFT JOIN led ON r.race_id = led.race_id AND led.driver_id = w.d
"""

WINNING_MARGIN_SQL = WITH_PROCESSED + """,
w AS (SELECT race_id, arg_min_null(driver_id, result_id) AS d, arg_min_null(milliseconds, result_id) AS ms
      FROM p_results WHERE position = 1 GROUP BY race_id),
s AS (SELECT race_id, arg_min_null(driver_id, result_id) AS d, arg_min_null(milliseconds, result_id) AS ms
      FROM p_results WHERE position = 2 GROUP BY race_id)
SELECT r.race_id, r.race_year, w.d AS winner_driver_id, s.d AS second_driver_id,
       CAST(s.ms AS BIGINT) - CAST(w.ms AS BIGINT) AS margin_ms
FROM p_races r JOIN w ON r.race_id = w.race_id LEFT JOIN s ON r.race_id = s.race_id
"""

POSITIONS_GAINED_SQL = WITH_PROCESSED + """
SELECT ra.race_year, r.driver_id, count(*) AS races_counted,
       CAST(sum(r.grid - r.position) AS BIGINT) AS total_gained,
       sum(r.grid - r.position) / count(*) AS avg_gained
FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id
WHERE r.driver_id IS NOT NULL AND r.grid > 0 AND r.position IS NOT NULL
  AND ra.race_year IS NOT NULL
GROUP BY ra.race_year, r.driver_id
"""

RELIABILITY_BY_CONSTRUCTOR_SQL = WITH_PROCESSED + """
SELECT ra.race_year, r.constructor_id, count(*) AS entries, count(r.position) AS classified,
       count(CASE WHEN r.position_text = 'R' THEN 1 END) AS retirements,
       count(CASE WHEN r.position_text = 'R' THEN 1 END) / count(*) AS retirement_rate
FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id
WHERE r.constructor_id IS NOT NULL AND ra.race_year IS NOT NULL
GROUP BY ra.race_year, r.constructor_id
"""

ROLLING_FORM_SQL = WITH_PROCESSED + """
SELECT r.result_id, r.race_id, r.driver_id,
       sum(r.points) OVER w AS form_points, CAST(count(*) OVER w AS INTEGER) AS form_races
FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id
WHERE r.driver_id IS NOT NULL
WINDOW w AS (PARTITION BY r.driver_id
             ORDER BY ra.race_year NULLS FIRST, ra.round NULLS FIRST, r.race_id, r.result_id
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

DRIVER_CAREER_SUMMARY_SQL = WITH_PROCESSED + """,
t AS (
  SELECT r.driver_id, count(DISTINCT r.race_id) AS starts,
         count(CASE WHEN r.position = 1 THEN 1 END) AS wins,
         count(CASE WHEN r.position BETWEEN 1 AND 3 THEN 1 END) AS podiums,
         sum(r.points) AS total_points, min(ra.race_year) AS first_year,
         max(ra.race_year) AS last_year, count(DISTINCT ra.race_year) AS seasons
  FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id
  WHERE r.driver_id IS NOT NULL GROUP BY r.driver_id
)
SELECT t.driver_id, d.name, starts, wins, podiums, total_points, first_year, last_year, seasons
FROM t LEFT JOIN p_drivers d ON t.driver_id = d.driver_id
"""

CONSTRUCTOR_CAREER_SUMMARY_SQL = WITH_PROCESSED + """,
t AS (
  SELECT r.constructor_id, count(*) AS entries, count(DISTINCT r.race_id) AS races,
         count(CASE WHEN r.position = 1 THEN 1 END) AS wins,
         count(CASE WHEN r.position BETWEEN 1 AND 3 THEN 1 END) AS podiums,
         sum(r.points) AS total_points, min(ra.race_year) AS first_year,
         max(ra.race_year) AS last_year
  FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id
  WHERE r.constructor_id IS NOT NULL GROUP BY r.constructor_id
)
SELECT t.constructor_id, c.name, entries, races, wins, podiums, total_points, first_year,
       last_year
FROM t LEFT JOIN p_constructors c ON t.constructor_id = c.constructor_id
"""

CIRCUIT_SUMMARY_SQL = WITH_PROCESSED + """
SELECT c.circuit_id, c.name, c.country,
       (SELECT count(DISTINCT race_id) FROM p_races r WHERE r.circuit_id = c.circuit_id)
         AS races_held,
       (SELECT min(race_year) FROM p_races r WHERE r.circuit_id = c.circuit_id) AS first_year,
       (SELECT max(race_year) FROM p_races r WHERE r.circuit_id = c.circuit_id) AS last_year,
       (SELECT count(DISTINCT x.driver_id) FROM p_results x JOIN p_races r
          ON x.race_id = r.race_id WHERE r.circuit_id = c.circuit_id AND x.position = 1)
         AS distinct_winners,
       (SELECT min(l.milliseconds) FROM p_lap_times l JOIN p_races r ON l.race_id = r.race_id
          WHERE r.circuit_id = c.circuit_id) AS lap_record_ms
FROM p_circuits c
"""

NATIONALITY_POINTS_BY_SEASON_SQL = WITH_PROCESSED + """
SELECT race_year, driver_nationality, count(DISTINCT driver_name) AS drivers,
       sum(points) AS total_points, count(CASE WHEN position = 1 THEN 1 END) AS wins
FROM p_race_results WHERE race_year IS NOT NULL GROUP BY race_year, driver_nationality
"""

STANDINGS_BY_ROUND_SQL = WITH_PROCESSED + """,
pr AS (
  SELECT rr.race_year, ra.round, rr.driver_name, sum(rr.points) AS pts,
         count(CASE WHEN rr.position = 1 THEN 1 END) AS w
  FROM p_race_results rr JOIN p_races ra ON rr.race_id = ra.race_id
  WHERE rr.race_year IS NOT NULL AND ra.round IS NOT NULL
  GROUP BY rr.race_year, ra.round, rr.driver_name
)
SELECT race_year, round, driver_name, sum(pts) OVER w AS cumulative_points,
       CAST(sum(w) OVER w AS BIGINT) AS cumulative_wins
FROM pr
WINDOW w AS (PARTITION BY race_year, driver_name ORDER BY round
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CONSTRUCTOR_STANDINGS_BY_ROUND_SQL = WITH_PROCESSED + """,
pr AS (
  SELECT rr.race_year, ra.round, rr.team, sum(rr.points) AS pts,
         count(CASE WHEN rr.position = 1 THEN 1 END) AS w
  FROM p_race_results rr JOIN p_races ra ON rr.race_id = ra.race_id
  WHERE rr.race_year IS NOT NULL AND ra.round IS NOT NULL
  GROUP BY rr.race_year, ra.round, rr.team
)
SELECT race_year, round, team, sum(pts) OVER w AS cumulative_points,
       CAST(sum(w) OVER w AS BIGINT) AS cumulative_wins
FROM pr
WINDOW w AS (PARTITION BY race_year, team ORDER BY round
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CONSTRUCTOR_RELIABILITY_TREND_SQL = WITH_PROCESSED + """,
rates AS (
  SELECT ra.race_year, r.constructor_id,
         count(CASE WHEN r.position_text = 'R' THEN 1 END) / count(*) AS retirement_rate
  FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id
  WHERE r.constructor_id IS NOT NULL AND ra.race_year IS NOT NULL
  GROUP BY ra.race_year, r.constructor_id
)
SELECT a.race_year, a.constructor_id, a.retirement_rate, b.retirement_rate AS previous_rate,
       a.retirement_rate - b.retirement_rate AS rate_change,
       a.retirement_rate > b.retirement_rate AS getting_worse
FROM rates a LEFT JOIN rates b
  ON a.constructor_id = b.constructor_id AND b.race_year = a.race_year - 1
"""

SAFETY_CAR_PERIODS_SQL = WITH_PROCESSED + """,
field AS (
  SELECT race_id, lap, median(milliseconds) AS field_ms, count(*) AS timed
  FROM p_lap_times WHERE milliseconds IS NOT NULL GROUP BY race_id, lap
),
normal AS (SELECT race_id, median(field_ms) AS normal_ms FROM field GROUP BY race_id),
slow AS (
  SELECT f.race_id, f.lap, f.field_ms / n.normal_ms AS ratio,
         f.lap - row_number() OVER (PARTITION BY f.race_id ORDER BY f.lap) AS run
  FROM field f JOIN normal n ON f.race_id = n.race_id
  WHERE f.timed >= 3 AND f.field_ms >= 1.2 * n.normal_ms
)
SELECT race_id, min(lap) AS first_lap, max(lap) AS last_lap, avg(ratio) AS slowdown
FROM slow GROUP BY race_id, run
"""

RECONCILE_LAPS_WITH_RESULTS_SQL = WITH_PROCESSED + """,
stated AS (
  SELECT race_id, driver_id, laps AS result_laps FROM p_results
  WHERE driver_id IS NOT NULL AND race_id IN (SELECT race_id FROM p_lap_times)
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC, result_id) = 1
),
missing AS (
  SELECT s.race_id, s.driver_id, count(*) AS missing_laps, min(s.n) AS first_missing_lap
  FROM (SELECT race_id, driver_id, unnest(range(1, result_laps + 1)) AS n FROM stated
        WHERE result_laps > 0) s
  LEFT JOIN p_lap_times l ON l.race_id = s.race_id AND l.driver_id = s.driver_id AND l.lap = s.n
  WHERE l.lap IS NULL
  GROUP BY s.race_id, s.driver_id
),
timed AS (
  SELECT l.race_id, l.driver_id, count(*) AS timed_laps,
         count(CASE WHEN l.lap < 1 OR l.lap > coalesce(s.result_laps, 0) THEN 1 END) AS extra_laps
  FROM p_lap_times l LEFT JOIN stated s ON l.race_id = s.race_id AND l.driver_id = s.driver_id
  GROUP BY l.race_id, l.driver_id
),
pairs AS (SELECT race_id, driver_id FROM stated UNION SELECT race_id, driver_id FROM timed)
SELECT p.race_id, p.driver_id, s.result_laps, coalesce(t.timed_laps, 0) AS timed_laps,
       coalesce(m.missing_laps, 0) AS missing_laps, m.first_missing_lap,
       coalesce(t.extra_laps, 0) AS extra_laps
FROM pairs p
LEFT JOIN stated s ON p.race_id = s.race_id AND p.driver_id = s.driver_id
LEFT JOIN timed t ON p.race_id = t.race_id AND p.driver_id = t.driver_id
LEFT JOIN missing m ON p.race_id = m.race_id AND p.driver_id = m.driver_id
WHERE coalesce(m.missing_laps, 0) > 0 OR coalesce(t.extra_laps, 0) > 0
"""

PIT_STOP_UNDERCUTS_SQL = WITH_PROCESSED + """,
pits AS (SELECT DISTINCT race_id, driver_id, lap FROM p_pit_stops WHERE lap IS NOT NULL),
attempts AS (
  SELECT s.race_id, s.driver_id, s.lap AS stop_lap, r.driver_id AS rival_driver_id,
         (SELECT min(p.lap) FROM pits p WHERE p.race_id = s.race_id AND p.driver_id = r.driver_id
          AND p.lap BETWEEN s.lap + 1 AND s.lap + 5) AS rival_stop_lap
  FROM pits s
  JOIN p_lap_times o ON o.race_id = s.race_id AND o.driver_id = s.driver_id AND o.lap = s.lap - 1
  JOIN p_lap_times r ON r.race_id = s.race_id AND r.lap = s.lap - 1 AND r.position = o.position - 1
  WHERE NOT EXISTS (SELECT 1 FROM pits p WHERE p.race_id = s.race_id AND p.driver_id = r.driver_id
                    AND p.lap = s.lap)
)
SELECT t.race_id, t.driver_id, t.stop_lap, t.rival_driver_id, t.rival_stop_lap,
       a.position < b.position AS succeeded
FROM attempts t
LEFT JOIN p_lap_times a ON a.race_id = t.race_id AND a.driver_id = t.driver_id
                       AND a.lap = t.rival_stop_lap + 1
LEFT JOIN p_lap_times b ON b.race_id = t.race_id AND b.driver_id = t.rival_driver_id
                       AND b.lap = t.rival_stop_lap + 1
WHERE t.rival_stop_lap IS NOT NULL
"""
