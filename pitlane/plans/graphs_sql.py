"""Reference SQL (DuckDB dialect) for the driver comparisons in ``pitlane.plans.graphs``."""

from pitlane.plans.processed_sql import WITH_PROCESSED

TEAMMATE_HEAD_TO_HEAD_SQL = WITH_PROCESSED + """,
e AS (
  SELECT ra.race_year, r.race_id, r.constructor_id, r.driver_id,
         arg_min_null(r.position_order, r.result_id) AS po
  FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id
  WHERE r.driver_id IS NOT NULL AND r.constructor_id IS NOT NULL
    AND r.position_order IS NOT NULL AND ra.race_year IS NOT NULL
  GROUP BY ra.race_year, r.race_id, r.constructor_id, r.driver_id
)
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS races, count(CASE WHEN a.po < b.po THEN 1 END) AS a_ahead,
       count(CASE WHEN b.po < a.po THEN 1 END) AS b_ahead
FROM e a JOIN e b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id
                 AND a.driver_id < b.driver_id
GROUP BY a.race_year, a.constructor_id, a.driver_id, b.driver_id
"""
