"""DuckDB CTEs for the shared input stages, used as a prefix for the other reference queries."""

STAGE_CTES = """
WITH RECURSIVE reports AS (
    SELECT * FROM positions
    WHERE highway IS NOT NULL AND plate IS NOT NULL AND lane IS NOT NULL AND dist IS NOT NULL
      AND isfinite(unix_time) AND unix_time >= 0 AND unix_time < 4e9
), points AS (
    SELECT highway, plate, unix_time, dist, lane,
           bool_or(in_lane IS NOT DISTINCT FROM 'False') OVER instant AS exited
    FROM reports
    WINDOW instant AS (PARTITION BY highway, plate, unix_time)
    QUALIFY row_number() OVER (instant ORDER BY dist DESC, lane DESC) = 1
), tracks AS (
    SELECT *, lag(unix_time) OVER track AS prev_time, lag(dist) OVER track AS prev_dist,
           lag(lane) OVER track AS prev_lane, lag(exited) OVER track AS prev_exited
    FROM points
    WINDOW track AS (PARTITION BY highway, plate ORDER BY unix_time)
), steps AS (
    SELECT *, dist::BIGINT - prev_dist AS cells, unix_time - prev_time AS seconds,
           cells / seconds AS speed
    FROM tracks WHERE unix_time - prev_time <= 40
), trip_points AS (
    SELECT *, sum(coalesce(prev_exited OR unix_time - prev_time > 40, true)::INT)
                  OVER (PARTITION BY highway, plate ORDER BY unix_time) AS trip_no
    FROM tracks
), trips AS (
    SELECT highway, plate, min(unix_time) AS start_time, max(unix_time) AS end_time,
           count(*) AS points, arg_min(dist, unix_time) AS first_dist,
           arg_max(dist, unix_time) AS last_dist, last_dist::BIGINT - first_dist AS travelled,
           arg_max(exited, unix_time) AS exited
    FROM trip_points GROUP BY highway, plate, trip_no
), resumptions AS (
    SELECT trips.*, CASE WHEN NOT exited AND lead(first_dist) OVER drive >= last_dist
                          AND lead(start_time) OVER drive - end_time
                              <= coalesce(road_size, 200) * coalesce(cycle_seconds, 2)
                         THEN lead(start_time) OVER drive END AS resumed_time
    FROM trips LEFT JOIN highways USING (highway)
    WINDOW drive AS (PARTITION BY highway, plate ORDER BY start_time)
), entries AS (
    SELECT highway, floor(unix_time / 2)::BIGINT AS cycle_no, plate, unix_time, lane, dist
    FROM reports WHERE in_lane = 'True'
    QUALIFY row_number() OVER (
        PARTITION BY highway, cycle_no, plate ORDER BY unix_time DESC, dist DESC, lane DESC) = 1
), moving AS (
    SELECT *, CASE WHEN cycle_no - lag(cycle_no) OVER track <= 2
                   THEN dist::BIGINT - lag(dist) OVER track END AS speed
    FROM entries
    WINDOW track AS (PARTITION BY highway, plate ORDER BY cycle_no)
), samples AS (
    SELECT *, floor(unix_time / 15)::BIGINT * 15 - unnest([0, 15]) AS window_start_s FROM reports
), histories AS (
    SELECT plate, highway, window_start_s, count(*) AS reports,
           list({'unix_time': unix_time, 'dist': dist, 'lane': lane}
                ORDER BY unix_time, dist, lane) AS history
    FROM samples GROUP BY plate, highway, window_start_s
), tails AS (
    SELECT plate, highway, window_start_s, reports, history[-1].lane AS lane,
           history[-1].unix_time AS t1, history[-1].dist AS d1,
           history[-2].unix_time AS t2, history[-2].dist AS d2,
           history[-3].unix_time AS t3, history[-3].dist AS d3
    FROM histories
), motion AS (
    SELECT plate, highway, window_start_s, reports, lane, d1 AS dist, t1 - t2 AS delta_time,
           (d1::DOUBLE - d2) / nullif(t1 - t2, 0) AS speed,
           (d2::DOUBLE - d3) / nullif(t2 - t3, 0) AS prev_speed,
           (speed - prev_speed) / nullif(t1 - t2, 0) AS acceleration,
           d1 + speed * 0.5 + acceleration * 0.125 AS future_position,
           speed > 3 AS is_speeding, t1
    FROM tails
), risks AS (
    SELECT *, coalesce(future_position >= lead(future_position) OVER (
        PARTITION BY highway, window_start_s, lane ORDER BY dist, plate), false) AS is_risky
    FROM motion
)"""
