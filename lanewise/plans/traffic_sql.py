"""Expected results of the step-based traffic queries, in DuckDB SQL."""

from lanewise.plans.inputs_sql import STAGE_CTES

CLAMP_STEP = f"""{STAGE_CTES}
SELECT s.highway, s.plate, s.unix_time, s.cells AS raw_speed, s.cells - p.cells AS raw_acceleration,
       greatest(least(raw_speed, coalesce(max_speed, 5)), coalesce(min_speed, 1))::INT AS speed,
       CASE WHEN raw_acceleration IS NOT NULL THEN greatest(
           least(raw_acceleration, coalesce(max_acceleration, 1)), coalesce(min_acceleration, -1))
       END::INT AS acceleration
FROM steps s
LEFT JOIN steps p ON p.highway = s.highway AND p.plate = s.plate AND p.unix_time = s.prev_time
LEFT JOIN highways h ON h.highway = s.highway
"""

SPEEDING_BY_HIGHWAY_LIMIT = f"""{STAGE_CTES}
SELECT highway, speed_limit, count(*) AS steps, count(*) FILTER (is_over) AS speeding_steps,
       count(DISTINCT plate) FILTER (is_over) AS speeding_plates
FROM (SELECT *, cells * cycle_seconds > speed_limit * seconds AS is_over
      FROM steps JOIN highways USING (highway))
GROUP BY highway, speed_limit
"""

SPEEDING_EPISODES = f"""{STAGE_CTES}, fast AS (
    SELECT *, lag(unix_time) OVER track IS DISTINCT FROM prev_time AS opens
    FROM steps WHERE speed > 3 WINDOW track AS (PARTITION BY highway, plate ORDER BY unix_time)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY highway, plate ORDER BY unix_time) AS episode
    FROM fast
)
SELECT highway, plate, min(prev_time) AS start_time, max(unix_time) AS end_time, count(*) AS steps,
       sum(cells)::BIGINT AS cells, max(speed) AS top_speed
FROM numbered GROUP BY highway, plate, episode
"""

LANE_CHANGES = f"""{STAGE_CTES}
SELECT highway, prev_lane AS from_lane, lane AS to_lane, count(*) AS steps,
       count(DISTINCT plate) AS vehicles,
       count(*) / sum(count(*)) OVER (PARTITION BY highway, prev_lane) AS step_share
FROM steps GROUP BY highway, prev_lane, lane
"""

LANE_SHARE_FORECAST = f"""{STAGE_CTES}, observed AS MATERIALIZED (
    SELECT highway, prev_lane AS from_lane, lane AS to_lane,
           count(*) / sum(count(*)) OVER (PARTITION BY highway, prev_lane) AS chance
    FROM steps JOIN highways USING (highway)
    WHERE prev_lane BETWEEN 0 AND lanes - 1 AND lane BETWEEN 0 AND lanes - 1
    GROUP BY highway, prev_lane, lane
), road_lanes AS MATERIALIZED (
    SELECT highway, unnest(range(lanes))::INT AS lane, 1 / lanes AS lane_share
    FROM highways SEMI JOIN observed USING (highway)
), chances AS MATERIALIZED (
    FROM observed
    UNION ALL
    SELECT highway, lane, lane,
           (NOT EXISTS (FROM observed o WHERE o.highway = r.highway AND o.from_lane = r.lane))::INT
    FROM road_lanes r
), shares AS (
    SELECT *, 0 AS moves FROM road_lanes
    UNION ALL
    SELECT s.highway, c.to_lane, sum(s.lane_share * c.chance), s.moves + 1
    FROM shares s JOIN chances c ON c.highway = s.highway AND c.from_lane = s.lane
    WHERE s.moves < 20 GROUP BY s.highway, c.to_lane, s.moves
)
SELECT highway, lane, lane_share FROM shares WHERE moves = 20
"""

SEGMENT_FLOW = f"""{STAGE_CTES}
SELECT highway, floor(dist / 20)::INT AS segment_no,
       floor(unix_time / 60)::BIGINT * 60 AS minute_start_s, count(DISTINCT plate) AS vehicles,
       sum(cells) / 1200 AS flow, sum(seconds) / 1200 AS density,
       sum(cells) / sum(seconds) AS mean_speed
FROM steps WHERE speed BETWEEN 0 AND 10 GROUP BY ALL
"""

CONGESTION_CLUSTERS = f"""{STAGE_CTES}, slow AS MATERIALIZED (
    SELECT highway, struct_pack(slot_no := floor(unix_time / 15)::BIGINT,
                                segment_no := floor(dist / 10)::INT) AS patch
    FROM steps GROUP BY ALL HAVING count(*) >= 3 AND count(*) FILTER (speed < 0.75) * 2 > count(*)
), touching AS MATERIALIZED (
    SELECT highway, a.patch, b.patch AS other FROM slow a JOIN slow b USING (highway)
    WHERE abs(a.patch.slot_no - b.patch.slot_no) <= 1
      AND abs(a.patch.segment_no - b.patch.segment_no) <= 1
), reached AS (
    FROM touching
    UNION
    SELECT r.highway, r.patch, t.other
    FROM reached r JOIN touching t ON t.highway = r.highway AND t.patch = r.other
)
SELECT highway, patch.slot_no AS slot_no, patch.segment_no AS segment_no,
       min(other).slot_no AS jam_slot, min(other).segment_no AS jam_segment, count(*) AS jam_patches
FROM reached GROUP BY highway, patch
"""
