"""What the streaming jobs have written after draining a backlog, in DuckDB SQL."""

from lanewise.plans.inputs_sql import STAGE_CTES
from lanewise.plans.store_sql import EVENTS, INGEST_DECODE

_WINDOW_IS_CLOSED = "window_start_s + 60 <= (SELECT max(unix_time) FROM reports)"
_LATEST_TIME = "(SELECT floor(max(unix_time) * 1000) / 1000 FROM reports)"

_DOCUMENTS = rf"""{EVENTS}, documents AS (
    SELECT change_id, changed_at, change_type, object_id, doc,
           CASE WHEN json_type(doc, 'plate') = 'VARCHAR' THEN doc ->> 'plate' END AS plate,
           CASE WHEN json_type(doc, 'highway') = 'VARCHAR' THEN doc ->> 'highway' END AS highway,
           CASE WHEN regexp_full_match(doc ->> 'dist', '-?(0|[1-9][0-9]*)')
                THEN try_cast(doc ->> 'dist' AS INT) END AS dist,
           CASE WHEN regexp_full_match(doc ->> 'lane', '-?(0|[1-9][0-9]*)')
                THEN try_cast(doc ->> 'lane' AS INT) END AS lane,
           CASE WHEN regexp_full_match(
                    doc ->> 'unix_time', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(doc ->> 'unix_time' AS DOUBLE) END AS unix_time
    FROM events
)"""

DECLARED_DOCUMENTS = f"""{_DOCUMENTS}
SELECT change_id, object_id, plate, highway, dist, lane, unix_time
FROM documents WHERE doc IS NOT NULL
"""

CHANGE_MIRROR = f"""{_DOCUMENTS}, deciding AS (
    FROM documents
    WHERE change_type = 'delete' OR (change_type IN ('insert', 'replace') AND doc IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT object_id, highway, plate, unix_time, lane, dist, change_id AS last_change_id
FROM deciding WHERE change_type <> 'delete'
UNION ALL
SELECT object_id, highway, plate, unix_time, lane, dist, NULL
FROM positions ANTI JOIN deciding USING (object_id)
"""

DISTINCT_REPORTS = f"""{STAGE_CTES}
SELECT DISTINCT highway, plate, unix_time, lane, dist, in_lane FROM reports
"""

RUNNING_FLEET_SUMMARY = f"""{STAGE_CTES}
SELECT vehicle_count, speeding_count, plate, speed
FROM (SELECT count(*) AS vehicle_count, count(*) FILTER (is_speeding) AS speeding_count FROM motion)
LEFT JOIN (SELECT plate, speed FROM motion WHERE is_speeding) ON true
"""

# The two distinct counts are exact here, whereas the job estimates them.
TRAFFIC_FIGURES = f"""
WITH positions AS (SELECT * REPLACE (in_lane::VARCHAR AS in_lane) FROM ({INGEST_DECODE}))
FROM ({STAGE_CTES}
    SELECT count(*) AS stored, (SELECT count(*) FROM position_messages) - count(*) AS quarantined,
           count(DISTINCT highway) AS highways_count, count(DISTINCT plate) AS vehicle_count,
           (SELECT count(*) FROM risks WHERE is_speeding) AS speeding_count,
           (SELECT count(*) FROM risks WHERE is_risky) AS risky_count
    FROM reports)
"""

HIGHWAY_TOTALS = """
SELECT highway, count(*) AS total_rows, count(*) FILTER (in_lane = 'False') AS exits,
       max(stored_at) AS last_stored_at
FROM positions WHERE highway IS NOT NULL GROUP BY highway
"""

CLOSED_MOTION = f"""{STAGE_CTES}
SELECT * EXCLUDE (t1) FROM motion WHERE {_WINDOW_IS_CLOSED}
"""

CLOSED_WINDOW_SUMMARIES = f"""{STAGE_CTES}
SELECT window_start_s, count(*) AS vehicle_count, count(*) FILTER (is_speeding) AS speeding_count
FROM motion WHERE {_WINDOW_IS_CLOSED} GROUP BY window_start_s
"""

CLOSED_COLLISION_RISK = f"""{STAGE_CTES}
SELECT plate, highway, window_start_s, lane, dist, future_position, is_risky
FROM risks WHERE {_WINDOW_IS_CLOSED}
"""

LIMIT_ALERTS = f"""{STAGE_CTES}
SELECT plate, highway, window_start_s, speed * cycle_seconds AS cells_per_cycle, speed_limit
FROM motion JOIN highways USING (highway)
WHERE {_WINDOW_IS_CLOSED} AND cells_per_cycle > speed_limit
"""

LATEST_POSITIONS = f"""{STAGE_CTES}
SELECT plate, object_id, highway, unix_time, lane, dist, in_lane FROM reports
QUALIFY row_number() OVER (
    PARTITION BY plate ORDER BY unix_time DESC, dist DESC, lane DESC, object_id DESC) = 1
"""

CLOSED_SESSIONS = f"""{STAGE_CTES}, sessions AS (
    SELECT highway, plate, unix_time, sum(coalesce(unix_time - prev_time > 40, true)::INT)
               OVER (PARTITION BY highway, plate ORDER BY unix_time) AS session_no
    FROM tracks
)
SELECT highway, plate, min(unix_time) AS start_time, max(unix_time) AS end_time,
       count(*) AS reports, min(dist) AS min_dist, max(dist) AS max_dist,
       bool_or(in_lane IS NOT DISTINCT FROM 'False') AS exited
FROM reports JOIN sessions USING (highway, plate, unix_time)
GROUP BY highway, plate, session_no HAVING end_time + 70 <= {_LATEST_TIME}
"""

SILENCE_ALERTS = f"""{STAGE_CTES}
SELECT highway, plate, unix_time AS last_time, lane, dist FROM points p
WHERE NOT exited AND unix_time + 70 <= {_LATEST_TIME} AND NOT EXISTS (
    FROM points later
    WHERE later.highway = p.highway AND later.plate = p.plate
      AND later.unix_time > p.unix_time AND later.unix_time <= p.unix_time + 40)
"""

OUTAGE_ALERTS = f"""{STAGE_CTES}
SELECT highway, unix_time AS gap_start, bool_or(exited) AS after_exit
FROM points GROUP BY highway, unix_time
WINDOW feed AS (PARTITION BY highway ORDER BY unix_time)
QUALIFY coalesce(lead(unix_time) OVER feed - unix_time > 10, true)
    AND unix_time + 40 <= {_LATEST_TIME}
"""

COLLISION_CONTEXT = f"""{STAGE_CTES}
SELECT collision_id, object_id,
       CASE WHEN r.plate = c.plate THEN 'striking' ELSE 'struck' END AS party, r.plate,
       c.unix_time - r.unix_time AS seconds_before, r.lane, r.dist
FROM collisions c JOIN reports r USING (highway)
WHERE c.unix_time >= 0 AND c.unix_time < 4e9 AND r.plate IN (c.plate, c.struck_plate)
  AND seconds_before BETWEEN 0 AND 30
"""

CONGESTION_ALERTS = f"""{STAGE_CTES}, patches AS (
    SELECT highway, floor(dist / 10)::INT AS segment_no, floor(unix_time / 15)::BIGINT AS slot_no,
           count(*) AS steps, count(*) FILTER (speed < 0.75) AS slow_steps
    FROM steps GROUP BY ALL
), slow AS (
    SELECT *, slot_no - row_number() OVER (PARTITION BY highway, segment_no ORDER BY slot_no) AS run
    FROM patches WHERE steps >= 3 AND 2 * slow_steps > steps
), events AS (
    SELECT highway, segment_no, unnest([min(slot_no), max(slot_no) + 1]) AS slot_no,
           unnest(['raised', 'cleared']) AS event_type, min(slot_no) AS raised_slot
    FROM slow GROUP BY highway, segment_no, run
)
SELECT events.*, coalesce(steps, 0) AS steps, coalesce(slow_steps, 0) AS slow_steps
FROM events LEFT JOIN patches USING (highway, segment_no, slot_no)
WHERE 15 * slot_no + 45 <= (SELECT max(unix_time) FROM reports)
"""

# The two distinct counts are exact here, whereas the job estimates them.
PUBLISHED_ANALYSIS = f"""
WITH positions AS (SELECT *, 'True' AS in_lane FROM ({DECLARED_DOCUMENTS}))
SELECT 'aggregations' AS collection_name, plate, highway, window_start_s, reports, speed,
       acceleration, future_position, is_speeding
FROM ({CLOSED_MOTION})
UNION ALL BY NAME
SELECT unnest(['highways_count', 'vehicles_count']) AS collection_name, 1 AS metric_id,
       unnest([count(DISTINCT highway), count(DISTINCT plate)]) AS metric_count
FROM positions
"""
