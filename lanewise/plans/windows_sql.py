"""Expected results of the windowed motion queries, in DuckDB SQL."""

from lanewise.plans.inputs_sql import STAGE_CTES

SLIDING_WINDOW_COUNTS = f"""{STAGE_CTES}
SELECT highway, window_start_s, count(*) AS reports, count(DISTINCT plate) AS vehicles
FROM samples GROUP BY ALL
"""

WINDOW_SAMPLES = f"""{STAGE_CTES}
SELECT plate, highway, window_start_s, reports,
       history[1].unix_time AS first_time, history[-1].unix_time AS last_time
FROM histories
"""

TRAJECTORY = f"""{STAGE_CTES}
SELECT plate, highway, window_start_s, reports,
       history[1].unix_time AS first_time, history[-1].unix_time AS last_time, history AS samples
FROM histories
"""

LAST_K_POINTS = f"""{STAGE_CTES}
SELECT plate, highway, window_start_s, t1, d1, t2, d2, t3, d3 FROM tails
"""

VEHICLE_MOTION = f"""{STAGE_CTES}
SELECT * EXCLUDE (t1) FROM motion
"""

SPEEDING_VEHICLES = f"""{STAGE_CTES}
SELECT plate, highway, window_start_s, speed FROM motion WHERE is_speeding
"""

FLEET_SUMMARY = f"""{STAGE_CTES}
SELECT count(*) AS vehicle_count, count(*) FILTER (is_speeding) AS speeding_count FROM motion
"""

WINDOW_FLEET_SUMMARY = f"""{STAGE_CTES}
SELECT window_start_s, count(*) AS vehicle_count, count(*) FILTER (is_speeding) AS speeding_count,
       coalesce(list(struct_pack(plate, speed) ORDER BY plate, speed) FILTER (is_speeding), [])
           AS speeding_vehicles
FROM motion GROUP BY window_start_s
"""

TOP_SPEEDERS = f"""{STAGE_CTES}
SELECT highway,
       row_number() OVER (PARTITION BY highway ORDER BY count(*) DESC, plate)::INT AS place,
       plate, count(*) AS speeding_windows, max(speed) AS top_speed
FROM motion WHERE is_speeding GROUP BY highway, plate QUALIFY place <= 10
"""

COLLISION_RISK = f"""{STAGE_CTES}
SELECT plate, highway, window_start_s, lane, dist, future_position, is_risky FROM risks
"""

COLLISION_SUMMARY = f"""{STAGE_CTES}
SELECT highway, window_start_s, count(*) AS vehicle_count,
       count(*) FILTER (is_risky) AS risky_count,
       coalesce(list(struct_pack(plate, speed) ORDER BY plate) FILTER (is_risky), [])
           AS risky_vehicles
FROM risks GROUP BY highway, window_start_s
"""
