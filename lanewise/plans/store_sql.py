"""DuckDB reference SQL for the position store's batch jobs."""

from lanewise.plans.inputs_sql import STAGE_CTES

MESSAGES = rf"""{STAGE_CTES}, fields AS (
    SELECT *, string_split(payload, ',') AS field FROM position_messages
), messages AS (
    SELECT message_id, received_at, field[1] AS highway, field[2] AS plate,
           try_cast(field[3] AS DOUBLE) AS unix_time, try_cast(field[4] AS INT) AS lane,
           try_cast(field[5] AS INT) AS dist, field[6] = 'True' AS in_lane, payload,
           CASE WHEN payload IS NULL OR len(field) <> 6 THEN 'field_count'
                WHEN lane IS NULL OR NOT regexp_full_match(field[4], ' *[+-]?[0-9]+ *')
                  OR dist IS NULL OR NOT regexp_full_match(field[5], ' *[+-]?[0-9]+ *')
                    THEN 'bad_number'
                WHEN NOT regexp_full_match(field[3], '[0-9]+(\.[0-9]+)?')
                  OR NOT coalesce(unix_time < 4e9, false) THEN 'bad_time'
                WHEN field[6] NOT IN ('True', 'False') THEN 'bad_flag' END AS reason
    FROM fields
)"""

EVENTS = """
WITH events AS (
    SELECT *, CASE WHEN json_valid(full_document) THEN
                  CASE WHEN json_type(full_document) = 'OBJECT' THEN full_document END END AS doc
    FROM position_changes
)"""

INGEST_DECODE = f"""{MESSAGES}
SELECT * EXCLUDE (payload, reason) FROM messages WHERE reason IS NULL
"""

INGEST_QUARANTINE = f"""{MESSAGES}
SELECT message_id, payload, reason FROM messages WHERE reason IS NOT NULL
"""

BACKLOG_MERGE = f"""{MESSAGES}, offered AS (
    SELECT highway, plate, unix_time, lane, dist,
           CASE in_lane WHEN 'True' THEN true WHEN 'False' THEN false END AS in_lane,
           'store' AS origin, row_number() OVER (ORDER BY stored_at, object_id) AS turn
    FROM reports
    UNION ALL
    SELECT highway, plate, unix_time, lane, dist, in_lane,
           'message', row_number() OVER (ORDER BY received_at, message_id)
    FROM messages WHERE reason IS NULL
)
SELECT * EXCLUDE (turn) FROM offered
QUALIFY row_number() OVER (
    PARTITION BY highway, plate, unix_time ORDER BY origin = 'message', turn) = 1
"""

POSITION_ARCHIVE = f"""{STAGE_CTES}
SELECT DATE '1970-01-01' + floor(unix_time / 86400)::INT AS event_date,
       (floor(unix_time / 3600)::BIGINT % 24)::INT AS event_hour,
       count(DISTINCT (highway, plate, unix_time, lane, dist, in_lane)) AS archived,
       count(*) - archived AS repeats_removed, count(DISTINCT plate) AS vehicles,
       min(unix_time) AS first_time, max(unix_time) AS last_time
FROM reports GROUP BY event_date, event_hour
"""

SCAN_INFERRED_SCHEMA = f"""{EVENTS}, fields AS (
    SELECT unnest(json_keys(doc)) AS field_name, unnest(json_extract(doc, '$.*')) AS content
    FROM (SELECT DISTINCT change_id, doc FROM events)
), kinds AS (
    SELECT field_name,
           CASE WHEN regexp_full_match(content::VARCHAR, '-?[0-9]+') THEN 'integer'
                WHEN json_type(content) = 'DOUBLE' THEN 'number'
                WHEN json_type(content) = 'VARCHAR' THEN 'string'
                ELSE lower(json_type(content)) END AS kind
    FROM fields
)
SELECT field_name,
       CASE WHEN bool_and(kind = 'null') THEN 'null'
            WHEN count(DISTINCT nullif(kind, 'null')) = 1 THEN min(nullif(kind, 'null'))
            WHEN bool_and(kind IN ('null', 'integer', 'number')) THEN 'number'
            ELSE 'string' END AS inferred_type,
       count(*) AS documents, count(*) FILTER (kind = 'null') AS null_values,
       count(*) FILTER (kind = 'string') AS string_values
FROM kinds GROUP BY field_name
"""

EVENT_TIME_PROJECTION = """
SELECT object_id, plate, highway, dist, lane,
       CASE WHEN unix_time >= 0 AND unix_time < 4e9
            THEN make_timestamptz(floor(unix_time * 1e6)::BIGINT) END AS event_time
FROM positions
"""

POSITION_QUALITY_AUDIT = """
WITH tallies AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (p.highway IS NULL OR plate IS NULL OR in_lane IS NULL
               OR unix_time IS NULL OR lane IS NULL OR dist IS NULL) AS missing_field,
           count(*) FILTER (isnan(unix_time) OR unix_time < 0 OR unix_time >= 4e9) AS bad_time,
           count(*) FILTER (NOT regexp_full_match(plate, '[0-9a-zA-Z]{7}')) AS bad_plate,
           count(*) FILTER (in_lane NOT IN ('True', 'False')) AS bad_flag,
           count(*) FILTER (p.highway IS NOT NULL AND h.highway IS NULL) AS unknown_highway,
           count(h.highway) FILTER (lane NOT BETWEEN 0 AND lanes::BIGINT - 1) AS lane_range,
           count(h.highway) FILTER (dist < 0 OR dist >= road_size::BIGINT + max_speed)
               AS dist_range,
           (SELECT count(*) - count(DISTINCT (highway, plate, unix_time)) FROM positions
            WHERE highway IS NOT NULL AND plate IS NOT NULL AND unix_time IS NOT NULL) AS "repeat"
    FROM positions p LEFT JOIN highways h ON h.highway = p.highway
)
SELECT rule_name, failed_rows, total_rows
FROM (UNPIVOT tallies ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME rule_name VALUE failed_rows)
"""

LATE_ROWS = f"""{STAGE_CTES}, batched AS (
    SELECT object_id, highway, plate, unix_time, floor(epoch_us(stored_at) / 1e6)::BIGINT AS batch_s
    FROM reports
), watermarked AS (
    SELECT *, max(unix_time) OVER (
        ORDER BY batch_s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30 AS watermark_s
    FROM batched
)
SELECT *, (floor(unix_time / 15) * 15 + 15 <= watermark_s)::INT
        + (floor(unix_time / 15) * 15 + 30 <= watermark_s)::INT AS closed_windows
FROM watermarked WHERE unix_time < watermark_s
"""

FEED_OUTAGES = f"""{STAGE_CTES}
SELECT highway, unix_time AS gap_start,
       lead(unix_time) OVER (PARTITION BY highway ORDER BY unix_time) AS gap_end,
       gap_end - gap_start AS gap_s, bool_or(exited) AS after_exit
FROM points GROUP BY highway, unix_time QUALIFY gap_s > 10
"""

LATENESS_TRADEOFF = f"""{STAGE_CTES}, arrivals AS (
    SELECT unix_time, max(unix_time) OVER (
        ORDER BY floor(epoch_us(stored_at) / 1e6)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM reports
)
SELECT *, late_reports / nullif((SELECT count(*) FROM reports), 0) AS late_share FROM (
    SELECT *, (SELECT count(*) FROM arrivals WHERE unix_time < newest - lateness_s) AS late_reports
    FROM unnest([0, 5, 15, 30, 60, 300, 900, 3600]) choices(lateness_s))
"""

REPORT_LOSS = f"""{STAGE_CTES}, gaps AS (
    SELECT highway, unix_time, seconds FROM steps WHERE NOT prev_exited
    UNION ALL
    SELECT highway, resumed_time, resumed_time - end_time FROM resumptions
    WHERE resumed_time IS NOT NULL
)
SELECT highway, floor(unix_time / 3600)::BIGINT * 3600 AS hour_start_s, count(*) AS received,
       sum(greatest(floor(seconds / nullif(coalesce(cycle_seconds, 2), 0) + 0.5) - 1, 0))::BIGINT
           AS lost,
       lost / (lost + received) AS loss_rate
FROM gaps LEFT JOIN highways USING (highway) GROUP BY highway, hour_start_s
"""

UNREGISTERED_HIGHWAYS = r"""
SELECT highway, count(*) AS stored_rows, max(stored_at) AS last_stored_at, (
    SELECT min(known.highway) FROM highways known
    WHERE lower(nfc_normalize(regexp_replace(known.highway, '\s', '', 'g')))
        = lower(nfc_normalize(regexp_replace(positions.highway, '\s', '', 'g')))) AS likely_name
FROM positions ANTI JOIN highways USING (highway) WHERE highway IS NOT NULL GROUP BY highway
"""

REPLAY_MESSAGES = f"""{STAGE_CTES}, judged AS (
    SELECT *, CASE WHEN contains(highway || plate, ',') THEN 'comma_in_name'
                   WHEN in_lane IN ('True', 'False') THEN NULL ELSE 'bad_flag' END AS refusal
    FROM reports
)
SELECT object_id, stored_at, CASE WHEN refusal IS NULL THEN
           printf('%s,%s,%.6f,%d,%d,%s', highway, plate, unix_time, lane, dist, in_lane)
       END AS payload, refusal
FROM judged
"""

AGGREGATIONS_REPAIR = f"""{STAGE_CTES}, judged AS (
    SELECT *, coalesce(window_start_s + 30 <= max(unix_time) OVER (
        ORDER BY floor(epoch_us(stored_at) / 1e6)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30, false) AS is_missed
    FROM samples
), affected AS (
    SELECT plate, highway, window_start_s, count(*) FILTER (is_missed) AS missed,
           list(struct_pack(t := unix_time, d := dist::DOUBLE) ORDER BY unix_time DESC, dist DESC)
               FILTER (NOT is_missed) AS seen
    FROM judged GROUP BY plate, highway, window_start_s HAVING missed > 0
)
SELECT plate, highway, window_start_s, missed,
       if(seen IS NULL, 'inserted', 'replaced') AS repair_type,
       (seen[1].d - seen[2].d) / nullif(seen[1].t - seen[2].t, 0) AS old_speed,
       seen[1].d + old_speed * 0.5
           + (old_speed - (seen[2].d - seen[3].d) / nullif(seen[2].t - seen[3].t, 0))
           / nullif(seen[1].t - seen[2].t, 0) * 0.125 AS old_future_position,
       old_speed > 3 AS old_is_speeding, speed, future_position, is_speeding
FROM affected JOIN motion USING (plate, highway, window_start_s)
"""

CLEAN_TRACKS = f"""{STAGE_CTES}, kept AS (
    SELECT highway, plate, unix_time, dist, lane FROM trip_points
    WINDOW trip AS (PARTITION BY highway, plate, trip_no ORDER BY unix_time)
    QUALIFY (lag(dist) OVER trip <= lead(dist) OVER trip
             AND dist NOT BETWEEN lag(dist) OVER trip AND lead(dist) OVER trip) IS NOT TRUE
), ticks AS (
    SELECT highway, plate, start_time,
           2 * unnest(generate_series(ceil(start_time / 2)::BIGINT, floor(end_time / 2)::BIGINT))
               AS tick_s
    FROM trips
)
SELECT t.highway, t.plate, tick_s, start_time,
       a.dist + (b.dist::BIGINT - a.dist)
           * coalesce((tick_s - a.unix_time) / nullif(b.unix_time - a.unix_time, 0), 0) AS dist,
       a.lane, b.unix_time - a.unix_time AS gap_s
FROM ticks t
ASOF JOIN kept a ON t.highway = a.highway AND t.plate = a.plate AND tick_s::DOUBLE >= a.unix_time
ASOF JOIN kept b ON t.highway = b.highway AND t.plate = b.plate AND tick_s::DOUBLE <= b.unix_time
"""
