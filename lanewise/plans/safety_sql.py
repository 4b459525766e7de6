"""DuckDB reference SQL for the collision and forecast queries."""

from lanewise.plans.inputs_sql import STAGE_CTES

RISK_ALERT_BACKTEST = f"""{STAGE_CTES}, outcomes AS (
    SELECT highway, is_risky, EXISTS (
        FROM collisions c
        WHERE c.highway = r.highway AND c.plate = r.plate AND c.unix_time BETWEEN r.t1 AND r.t1 + 15
    ) AS crashed
    FROM risks r
)
SELECT highway, count(*) FILTER (is_risky AND crashed) AS true_alerts,
       count(*) FILTER (is_risky AND NOT crashed) AS false_alerts,
       count(*) FILTER (NOT is_risky AND crashed) AS misses,
       count(*) FILTER (NOT is_risky AND NOT crashed) AS quiet
FROM outcomes GROUP BY highway
"""

PROJECTION_ERROR = f"""{STAGE_CTES}, misses AS (
    SELECT m.highway, abs(m.future_position - (a.dist + (b.dist::DOUBLE - a.dist)
               * (m.t1 + 0.5 - a.unix_time) / (b.unix_time - a.unix_time))) AS miss
    FROM motion m
    ASOF JOIN points a ON a.highway = m.highway AND a.plate = m.plate AND a.unix_time <= m.t1 + 0.5
    ASOF JOIN points b ON b.highway = m.highway AND b.plate = m.plate AND b.unix_time > m.t1 + 0.5
    WHERE m.future_position IS NOT NULL AND b.unix_time - a.unix_time <= 40
)
SELECT highway, count(*) AS forecasts, avg(miss) AS mean_error,
       count(*) FILTER (miss <= 1.000001) AS within_one_cell
FROM misses GROUP BY highway
"""

COLLISION_SLOWDOWN = f"""{STAGE_CTES}
SELECT collision_id,
       count(*) FILTER (s.unix_time < c.unix_time) AS steps_before,
       count(*) FILTER (s.unix_time >= c.unix_time) AS steps_after,
       avg(speed) FILTER (s.unix_time < c.unix_time) AS speed_before,
       avg(speed) FILTER (s.unix_time >= c.unix_time) AS speed_after
FROM collisions c LEFT JOIN (FROM steps WHERE speed BETWEEN 0 AND 10) s
  ON s.highway = c.highway AND s.dist BETWEEN c.dist::BIGINT - 30 AND c.dist
 AND s.unix_time >= c.unix_time - 40 AND s.unix_time < c.unix_time + 40
GROUP BY collision_id
"""

PILEUP_GROUPS = """
WITH RECURSIVE mentions AS (
    SELECT collision_id, highway, unix_time, unnest([plate, struck_plate]) AS vehicle
    FROM collisions
), links AS MATERIALIZED (
    SELECT DISTINCT a.collision_id, b.collision_id AS other
    FROM mentions a JOIN mentions b USING (highway, vehicle)
    WHERE isfinite(a.unix_time) AND isfinite(b.unix_time) AND abs(a.unix_time - b.unix_time) <= 40
), reached AS (
    SELECT collision_id, collision_id AS other FROM collisions
    UNION
    SELECT r.collision_id, l.other FROM reached r JOIN links l ON l.collision_id = r.other
)
SELECT r.collision_id, min(other) AS pileup_id, count(DISTINCT other) AS entries,
       count(DISTINCT vehicle) AS vehicles
FROM reached r JOIN mentions m ON m.collision_id = r.other GROUP BY r.collision_id
"""

NEAR_MISSES = f"""{STAGE_CTES}
SELECT highway, cycle_no, plate, lane, dist, lead(plate) OVER ahead AS leader,
       moved - lead(moved) OVER ahead AS closing_speed,
       (lead(dist) OVER ahead - dist::BIGINT) * 2 / nullif(closing_speed, 0) AS time_to_collision_s
FROM (
    SELECT now.*, now.dist::BIGINT - was.dist AS moved
    FROM entries now LEFT JOIN entries was
      ON was.highway = now.highway AND was.plate = now.plate AND was.cycle_no = now.cycle_no - 1)
WINDOW ahead AS (PARTITION BY highway, cycle_no, lane ORDER BY dist, plate)
QUALIFY moved <= 20 AND lead(moved) OVER ahead >= 0
    AND time_to_collision_s > 0 AND time_to_collision_s <= 1.5
"""

COLLISION_BLACK_SPOTS = f"""{STAGE_CTES}, crashed AS (
    SELECT highway, floor(dist / 20)::INT AS segment_no,
           count(DISTINCT (unix_time, list_sort([plate, struck_plate]))) AS crashes
    FROM collisions WHERE dist IS NOT NULL GROUP BY ALL
), driven AS (
    SELECT highway, floor(dist / 20)::INT AS segment_no, sum(cells)::BIGINT AS cells_driven
    FROM steps WHERE speed BETWEEN 0 AND 10 GROUP BY ALL
), segments AS (
    SELECT highway, segment_no, coalesce(crashes, 0) AS crashes,
           coalesce(cells_driven, 0) AS cells_driven
    FROM crashed FULL JOIN driven USING (highway, segment_no)
)
SELECT *, cells_driven / nullif(sum(cells_driven) OVER road, 0) * sum(crashes) OVER road
              AS expected_crashes,
       (crashes + 1) / (expected_crashes + 1) AS risk_ratio
FROM segments WINDOW road AS (PARTITION BY highway)
"""

UNEXPLAINED_SILENCES = f"""{STAGE_CTES}, stops AS (
    SELECT highway, unix_time FROM (SELECT DISTINCT highway, unix_time FROM reports)
    QUALIFY coalesce(
        lead(unix_time) OVER (PARTITION BY highway ORDER BY unix_time) - unix_time > 10, true)
)
SELECT highway, plate, end_time AS last_time, last_dist, points, CASE
    WHEN end_time < (SELECT floor(epoch(min(stored_at))) FROM reports) - 86400 THEN 'broken_clock'
    WHEN points = 1 THEN 'stray_point'
    WHEN EXISTS (FROM stops s
                 WHERE s.highway = t.highway AND s.unix_time - end_time BETWEEN 0 AND 4)
        THEN 'feed_outage'
    WHEN resumed_time IS NOT NULL THEN 'lost_contact'
    ELSE 'likely_collision' END AS cause
FROM resumptions t
WHERE NOT exited AND (SELECT max(unix_time) FROM reports) - end_time > 40 AND NOT EXISTS (
    FROM collisions c
    WHERE c.highway = t.highway AND t.plate IN (c.plate, c.struck_plate)
      AND c.unix_time BETWEEN end_time AND end_time + 40)
"""
