"""DuckDB reference SQL for the rows and labels of the ML jobs, excluding model outputs."""

from lanewise.plans.inputs_sql import STAGE_CTES

CRASH_LABELS = f"""{STAGE_CTES}
SELECT highway, plate, start_time, floor(start_time) % 5 = 0 AS held_out, EXISTS (
    FROM collisions c WHERE c.highway = t.highway AND c.plate = t.plate
                        AND c.unix_time BETWEEN start_time AND end_time + 40) AS crashed
FROM trips t WHERE points >= 3
"""

TRAVEL_TIME_LABELS = f"""{STAGE_CTES}
SELECT highway, plate, min(unix_time) AS start_time, floor(start_time) % 5 = 0 AS held_out,
       max(unix_time) - list(unix_time ORDER BY unix_time)[3] AS remaining_s
FROM trip_points SEMI JOIN highways USING (highway)
GROUP BY highway, plate, trip_no HAVING count(*) >= 4 AND bool_or(exited)
"""

_LABELLED_STEPS = f"""{STAGE_CTES}, targeted AS (
    SELECT s.highway, s.plate, s.unix_time, floor(s.unix_time / 30) % 5 = 0 AS held_out,
           t.unix_time - s.unix_time AS horizon_s, t.dist AS target_dist, s.dist, s.speed
    FROM steps s ASOF JOIN points t
      ON t.highway = s.highway AND t.plate = s.plate AND t.unix_time >= s.unix_time + 10
    WHERE horizon_s <= 15 AND s.speed BETWEEN 0 AND 10
      AND (t.dist::DOUBLE - s.dist) / horizon_s BETWEEN 0 AND 10
)"""

NEXT_POSITION_LABELS = f"""{_LABELLED_STEPS}
SELECT * EXCLUDE (dist, speed) FROM targeted
"""

CONSTANT_SPEED_MSE = f"""{_LABELLED_STEPS}
SELECT avg(pow(dist + speed * horizon_s - target_dist, 2)) AS mse FROM targeted WHERE held_out
"""

DRIVING_HABITS = f"""{STAGE_CTES}
SELECT plate, avg(speed) AS mean_speed, max(speed) - min(speed) AS speed_range,
       avg((lane <> prev_lane)::INT) AS lane_change_rate
FROM steps WHERE speed BETWEEN 0 AND 10 GROUP BY plate HAVING count(*) >= 10
"""
