"""DuckDB reference SQL for the road state queries, using brute-force pairwise comparisons."""

from lanewise.plans.inputs_sql import STAGE_CTES

LATEST_SNAPSHOT = f"""{STAGE_CTES}
SELECT * FROM moving
"""

LEADER_GAP = f"""{STAGE_CTES}
SELECT highway, cycle_no, plate, lane, dist, lead(plate) OVER ahead AS leader,
       lead(dist) OVER ahead - dist::BIGINT AS gap
FROM entries WINDOW ahead AS (PARTITION BY highway, cycle_no, lane ORDER BY dist, plate)
"""

FLOW_SPEED = f"""{STAGE_CTES}, weighted AS (
    SELECT highway, cycle_no, a.plate, a.speed, b.speed AS other_speed,
           1 / (1 + pow(b.dist::DOUBLE - a.dist, 2)) AS weight
    FROM moving a JOIN moving b USING (highway, cycle_no)
    WHERE b.dist >= a.dist AND a.speed IS NOT NULL AND b.speed IS NOT NULL
)
SELECT highway, cycle_no, plate, speed, sum(other_speed * weight) / sum(weight) AS flow_speed,
       speed - flow_speed > 1e-6 AS is_fast
FROM weighted GROUP BY highway, cycle_no, plate, speed
"""

BLOCKER_AHEAD = f"""{STAGE_CTES}
SELECT highway, cycle_no, a.plate, lane, a.dist, a.speed, b.plate AS blocker, b.dist AS blocker_dist
FROM moving a JOIN moving b USING (highway, cycle_no, lane)
WHERE b.dist > a.dist AND b.dist <= a.dist + a.speed
QUALIFY row_number() OVER (PARTITION BY highway, cycle_no, a.plate ORDER BY b.dist, b.plate) = 1
"""

FREE_LANES = f"""{STAGE_CTES}, candidates AS (
    SELECT DISTINCT highway, cycle_no, plate, dist, dist + coalesce(speed, 0) AS wanted,
           greatest(least(lane + side, coalesce(lanes, 5) - 1), 0)::INT AS free_lane
    FROM moving LEFT JOIN highways USING (highway), range(-1, 2) sides(side)
)
SELECT highway, cycle_no, plate, free_lane FROM candidates c
WHERE NOT EXISTS (
    FROM entries e
    WHERE e.highway = c.highway AND e.cycle_no = c.cycle_no AND e.lane = c.free_lane
      AND e.dist > c.dist AND e.dist <= c.wanted)
"""

ENTRY_LANES_OPEN = f"""{STAGE_CTES}
SELECT highway, cycle_no, unnest(range(coalesce(lanes, 5)))::INT AS lane
FROM entries LEFT JOIN highways USING (highway)
EXCEPT
SELECT highway, cycle_no, lane FROM entries WHERE dist <= 1
"""

BRAKING_CHAIN = f"""{STAGE_CTES}, queue AS MATERIALIZED (
    SELECT highway, cycle_no, plate, lane, dist + coalesce(speed, 0) AS wanted,
           row_number() OVER (
               PARTITION BY highway, cycle_no, lane ORDER BY dist DESC, plate DESC) AS place
    FROM moving
), settled AS (
    SELECT *, wanted AS allowed, 0::BIGINT AS chain_depth FROM queue WHERE place = 1
    UNION ALL
    SELECT q.*, least(q.wanted, s.allowed - 1),
           CASE WHEN q.wanted <= s.allowed - 1 THEN 0 ELSE s.chain_depth + 1 END
    FROM settled s JOIN queue q
      ON (q.highway, q.cycle_no, q.lane, q.place) = (s.highway, s.cycle_no, s.lane, s.place + 1)
)
SELECT * EXCLUDE (place) FROM settled WHERE chain_depth > 0
"""

OVERTAKES = f"""{STAGE_CTES}, moves AS (
    SELECT now.highway, now.cycle_no, now.plate, was.dist AS old_dist, now.dist AS new_dist
    FROM entries now JOIN entries was
      ON was.highway = now.highway AND was.plate = now.plate AND was.cycle_no = now.cycle_no - 1
), passes AS (
    SELECT highway, unnest([a.plate, b.plate]) AS plate, unnest([true, false]) AS is_passer
    FROM moves a JOIN moves b USING (highway, cycle_no)
    WHERE a.old_dist <= b.old_dist AND a.new_dist > b.new_dist
)
SELECT highway, plate, count(*) FILTER (is_passer) AS passes_made,
       count(*) FILTER (NOT is_passer) AS times_passed
FROM passes GROUP BY highway, plate
"""

CONVOY_GROUPS = f"""{STAGE_CTES}, links AS MATERIALIZED (
    SELECT highway, a.plate, b.plate AS partner
    FROM entries a JOIN entries b USING (highway, cycle_no, lane)
    WHERE a.plate <> b.plate AND abs(a.dist::BIGINT - b.dist) <= 3
    GROUP BY ALL HAVING count(*) >= 5
), reached AS (
    SELECT highway, plate, plate AS other FROM links
    UNION
    SELECT r.highway, r.plate, l.partner
    FROM reached r JOIN links l ON l.highway = r.highway AND l.plate = r.other
)
SELECT highway, plate, min(other) AS convoy, count(*) AS convoy_size FROM reached GROUP BY ALL
"""

SPEED_DENSITY_FIT = f"""{STAGE_CTES}, cycles AS (
    SELECT highway, count(*) AS x, avg(speed) FILTER (speed BETWEEN 0 AND 20) AS y
    FROM moving GROUP BY highway, cycle_no HAVING y IS NOT NULL
)
SELECT highway, count(*) AS observations,
       CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS slope,
       avg(y) - slope * avg(x) AS intercept
FROM cycles GROUP BY highway
"""

ALL_DIRECTIONS = """
SELECT 'incoming' AS direction, * FROM incoming_vehicles
UNION ALL BY NAME
SELECT 'outgoing' AS direction, * FROM outgoing_vehicles
"""

LANE_OCCUPANCY = f"""
SELECT run_id, highway, cycle_no, direction, lane, dist, count(DISTINCT plate) AS vehicles,
       CASE WHEN vehicles = 1 THEN 'single' WHEN vehicles <= 5 THEN 'busy' ELSE 'jam' END AS band
FROM ({ALL_DIRECTIONS}) GROUP BY run_id, highway, cycle_no, direction, lane, dist
"""

CYCLE_STATUS = f"""
SELECT run_id, highway, cycle_no, vehicles, vehicles - collided AS moving, collided FROM (
    SELECT run_id, highway, cycle_no, count(DISTINCT (direction, plate)) AS vehicles,
           count(DISTINCT (direction, plate)) FILTER (collision_cycle IS NOT NULL) AS collided
    FROM ({ALL_DIRECTIONS}) GROUP BY run_id, highway, cycle_no)
"""

WRECK_CLEARANCE = f"""
SELECT run_id, highway, direction, plate,
       min(collision_cycle) AS first_collision, max(collision_cycle) AS last_collision,
       last_collision::BIGINT + coalesce(max(collision_duration), 20) AS last_allowed,
       max(cycle_no) AS last_listed, greatest(last_listed - last_allowed, 0) AS overdue_cycles
FROM ({ALL_DIRECTIONS}) LEFT JOIN highways USING (highway)
WHERE collision_cycle IS NOT NULL GROUP BY run_id, highway, direction, plate
"""

LANE_AVAILABILITY = f"""
SELECT run_id, highway, direction, count(*) AS cycles,
       count(*) FILTER (blocked > 0) AS hindered_cycles,
       count(*) FILTER (blocked > 0 AND blocked = width) AS closed_cycles,
       1 - sum(blocked) / nullif(sum(width), 0) AS availability
FROM (
    SELECT run_id, highway, direction, cycle_no, coalesce(lanes, 5) AS width,
           count(DISTINCT lane) FILTER (
               collision_cycle IS NOT NULL AND lane >= 0 AND lane < coalesce(lanes, 5)) AS blocked
    FROM ({ALL_DIRECTIONS}) LEFT JOIN highways USING (highway) GROUP BY ALL)
GROUP BY ALL
"""

_SCENES = """
WITH entries AS (
    SELECT run_id, highway, direction, cycle_no, plate, lane::BIGINT AS lane, dist::BIGINT AS dist,
           collision_cycle IS NOT NULL AS is_wreck, if(is_wreck, 0, speed) AS pace
    FROM (SELECT 'incoming' AS direction, * FROM incoming_vehicles
          UNION ALL SELECT 'outgoing', * FROM outgoing_vehicles)
    QUALIFY row_number() OVER (
        PARTITION BY run_id, highway, direction, cycle_no, plate
        ORDER BY collision_cycle DESC NULLS LAST, dist DESC, lane DESC, speed DESC) = 1
), pairs AS (
    SELECT a.*, b.dist - a.dist AS gap, b.lane - a.lane AS side, gap BETWEEN 1 AND a.pace AS blocks,
           1 / (1 + gap::DOUBLE * gap) AS weight,
           b.plate AS other, b.pace AS other_pace, b.is_wreck AS other_is_wreck
    FROM entries a JOIN entries b USING (run_id, highway, direction, cycle_no)
    WHERE b.dist >= a.dist AND NOT a.is_wreck
), judged AS (
    SELECT run_id, highway, direction, cycle_no, plate, lane, pace,
           sum(weight * other_pace) / sum(weight) AS flow_speed,
           min({'gap': gap, 'plate': other, 'is_wreck': other_is_wreck})
               FILTER (blocks AND side = 0) AS nearest,
           bool_or(blocks AND side = -1) AS lower_blocked,
           bool_or(blocks AND side = 1) AS upper_blocked
    FROM pairs GROUP BY ALL
)"""

DIRECTION_LOOKAHEAD = f"""{_SCENES}
SELECT run_id, highway, direction, cycle_no, plate, flow_speed, pace - flow_speed > 1e-6 AS is_fast,
       nearest.plate AS blocker, nearest.is_wreck AS blocker_is_wreck,
       CASE WHEN nearest IS NULL THEN 'go'
            WHEN NOT lower_blocked AND lane BETWEEN 1 AND coalesce(lanes, 5)
              OR NOT upper_blocked AND lane + 2 BETWEEN 1 AND coalesce(lanes, 5) THEN 'swerve'
            ELSE 'brake' END AS next_move
FROM judged LEFT JOIN highways USING (highway)
"""

TRAFFIC_CALIBRATION = f"""{_SCENES}, runs AS (
    SELECT run_id, highway, min(cycle_no) AS first_cycle, max(cycle_no)::BIGINT AS last_cycle
    FROM entries GROUP BY ALL
), next_entries AS (
    SELECT * REPLACE (cycle_no::BIGINT - 1 AS cycle_no) FROM entries
), closures AS (
    SELECT highway, count(DISTINCT (run_id, direction, cycle_no, lane)) AS closed
    FROM entries JOIN runs USING (run_id, highway) JOIN highways USING (highway)
    WHERE cycle_no < last_cycle AND dist <= 1 AND lane BETWEEN 0 AND lanes - 1 GROUP BY highway
), newcomers AS (
    SELECT highway, count(*) AS arrived
    FROM next_entries ANTI JOIN entries USING (run_id, highway, direction, cycle_no, plate)
    JOIN runs USING (run_id, highway) WHERE cycle_no >= first_cycle GROUP BY highway
), moves AS (
    SELECT highway,
           3 * count(*) FILTER (nearest IS NULL AND a.lane <> b.lane) / nullif(
               sum((a.lane BETWEEN 1 AND lanes)::INT + (a.lane + 2 BETWEEN 1 AND lanes)::INT)
                   FILTER (nearest IS NULL), 0) AS change_lane_prob,
           count(*) FILTER (nearest IS NOT NULL AND b.is_wreck) / nullif(
               sum((a.pace / nullif(max_speed, 0)) ** 2) FILTER (nearest IS NOT NULL), 0)
               AS collision_prob
    FROM judged a JOIN next_entries b USING (run_id, highway, direction, cycle_no, plate)
    JOIN highways USING (highway) GROUP BY highway
)
SELECT highway, (2 * cycles * greatest(lanes, 0) - coalesce(closed, 0))::BIGINT AS openings,
       coalesce(arrived, 0) AS arrivals, arrivals / nullif(openings, 0) AS new_vehicle_prob,
       change_lane_prob, collision_prob
FROM (SELECT highway, sum(last_cycle - first_cycle) AS cycles FROM runs GROUP BY highway)
JOIN highways USING (highway) LEFT JOIN closures USING (highway)
LEFT JOIN newcomers USING (highway) LEFT JOIN moves USING (highway)
"""
