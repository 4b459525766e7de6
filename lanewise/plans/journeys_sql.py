"""DuckDB reference SQL for the trip and presence queries."""

from lanewise.plans.inputs_sql import STAGE_CTES

_VEHICLES = f"""{STAGE_CTES}, vehicles AS (
    SELECT highway, plate, unix_time AS last_time, lane, dist,
           (SELECT max(unix_time) FROM reports) - unix_time AS silent_s, exited AS has_exited
    FROM points QUALIFY row_number() OVER (PARTITION BY highway, plate ORDER BY unix_time DESC) = 1
)"""

TRIP_SUMMARY = f"""{STAGE_CTES}
SELECT * FROM trips
"""

CROSSING_TIMES = f"""{STAGE_CTES}, hours AS (
    SELECT highway, floor(start_time / 3600)::BIGINT * 3600 AS hour_start_s, count(*) AS crossings,
           list_sort(list(end_time - start_time)) AS durations
    FROM trips JOIN highways USING (highway)
    WHERE exited AND points >= 2 AND first_dist <= max_speed GROUP BY ALL
)
SELECT highway, hour_start_s, crossings, list_avg(durations) AS mean_s,
       durations[(crossings + 1) // 2] AS median_s,
       durations[(95 * crossings + 99) // 100] AS p95_s
FROM hours
"""

CLONED_PLATES = f"""{STAGE_CTES}
SELECT plate, a.highway AS highway_a, a.start_time AS start_a,
       b.highway AS highway_b, b.start_time AS start_b,
       least(a.end_time, b.end_time) - greatest(a.start_time, b.start_time) AS overlap_s
FROM trips a JOIN trips b USING (plate)
WHERE regexp_full_match(plate, '[0-9a-zA-Z]{{7}}') AND a.highway < b.highway AND overlap_s >= 0
"""

HIGHWAY_TRANSFERS = f"""{STAGE_CTES}, legs AS (
    SELECT plate, exited, highway AS from_highway, lead(highway) OVER journey AS to_highway,
           lead(start_time) OVER journey - end_time AS wait_s
    FROM trips WINDOW journey AS (PARTITION BY plate ORDER BY start_time, highway)
)
SELECT from_highway, to_highway, count(*) AS transfers, count(DISTINCT plate) AS vehicles,
       avg(wait_s) AS mean_wait_s
FROM legs WHERE exited AND from_highway <> to_highway AND wait_s BETWEEN 0 AND 3600 GROUP BY ALL
"""

EXIT_EVENTS = """
SELECT object_id, highway, plate,
       CASE WHEN unix_time >= 0 AND unix_time < 4e9 THEN unix_time END AS exit_time, lane, dist
FROM positions WHERE in_lane = 'False'
"""

SILENT_VEHICLES = f"""{_VEHICLES}
SELECT * EXCLUDE (has_exited) FROM vehicles WHERE NOT has_exited AND silent_s > 40
"""

HIGHWAY_STATUS = f"""{_VEHICLES}
SELECT highway, count(*) AS vehicles, count(*) FILTER (NOT has_exited AND silent_s <= 40) AS moving,
       count(*) FILTER (NOT has_exited AND silent_s > 40) AS silent,
       count(*) FILTER (has_exited) AS exited
FROM vehicles GROUP BY highway
"""

OBSERVATION_SPANS = f"""{STAGE_CTES}
SELECT plate, floor(max(unix_time) - min(unix_time))::BIGINT AS span_s,
       CASE WHEN span_s < 60 THEN span_s || ' seconds'
            WHEN span_s < 3600 THEN (span_s // 60) || ' minutes'
            WHEN span_s < 86400 THEN (span_s // 3600) || ' hours' END AS span_text
FROM reports GROUP BY plate
"""
