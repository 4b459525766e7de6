"""Expected results of the exact traffic volume queries, in DuckDB SQL."""

from lanewise.plans.inputs_sql import STAGE_CTES

FREQUENT_PLATES = """
SELECT plate, count(*) AS reports, row_number() OVER (ORDER BY count(*) DESC, plate)::INT AS place
FROM positions WHERE plate IS NOT NULL GROUP BY plate QUALIFY place <= 20
"""

DASHBOARD_HISTORY = """
SELECT DISTINCT tick_s, count(*) OVER (PARTITION BY tick_s) AS new_rows,
       count(DISTINCT highway) OVER (ORDER BY tick_s) AS highways_count,
       count(DISTINCT plate) OVER (ORDER BY tick_s) AS vehicle_count
FROM (SELECT *, floor(epoch_us(stored_at) / 2e6)::BIGINT * 2 AS tick_s FROM positions)
"""

TRAFFIC_ROLLUP = f"""{STAGE_CTES}
SELECT CASE grouping(highway, hour_start_s, lane)
           WHEN 0 THEN 'lane' WHEN 1 THEN 'hour' WHEN 3 THEN 'highway' ELSE 'all' END AS grain,
       highway, hour_start_s, lane, count(*) AS reports, count(DISTINCT plate) AS vehicles,
       count(DISTINCT plate) FILTER (in_lane = 'False') AS exited_vehicles
FROM (SELECT *, floor(unix_time / 3600)::BIGINT * 3600 AS hour_start_s FROM reports)
GROUP BY ROLLUP (highway, hour_start_s, lane) HAVING count(*) > 0
"""
