"""Reference SQL statements for jobs with exact results, keyed by job name."""

from lanewise.catalog import JOBS
from lanewise.plans import (
    journeys_sql,
    roads_sql,
    safety_sql,
    store_sql,
    streams_sql,
    traffic_sql,
    volumes_sql,
    windows_sql,
)

BATCH_SQL_MODULES = (
    journeys_sql,
    roads_sql,
    safety_sql,
    store_sql,
    traffic_sql,
    volumes_sql,
    windows_sql,
)

STATEMENTS = {
    **{
        name: getattr(module, name.upper())
        for name in JOBS
        for module in BATCH_SQL_MODULES
        if hasattr(module, name.upper())
    },
    "stream_ingest_append": store_sql.INGEST_DECODE,
    "scan_declared_schema": streams_sql.DECLARED_DOCUMENTS,
    "stream_change_mirror": streams_sql.CHANGE_MIRROR,
    "stream_dedup_reports": streams_sql.DISTINCT_REPORTS,
    "stream_fleet_summary": streams_sql.RUNNING_FLEET_SUMMARY,
    "stream_highway_totals": streams_sql.HIGHWAY_TOTALS,
    "stream_motion_append": streams_sql.CLOSED_MOTION,
    "stream_window_summary": streams_sql.CLOSED_WINDOW_SUMMARIES,
    "stream_collision_risk": streams_sql.CLOSED_COLLISION_RISK,
    "stream_limit_alerts": streams_sql.LIMIT_ALERTS,
    "stream_latest_positions": streams_sql.LATEST_POSITIONS,
    "stream_trip_sessions": streams_sql.CLOSED_SESSIONS,
    "stream_silent_vehicles": streams_sql.SILENCE_ALERTS,
    "stream_feed_outages": streams_sql.OUTAGE_ALERTS,
    "stream_congestion_alerts": streams_sql.CONGESTION_ALERTS,
    "stream_collision_context": streams_sql.COLLISION_CONTEXT,
}
