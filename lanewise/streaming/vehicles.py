"""Streaming jobs that track each vehicle's latest position, sessions and inactivity."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanewise.config import JobConfig
from lanewise.operators import presence, tracks
from lanewise.operators.ordering import get_max_rows
from lanewise.rules import SILENCE_S, VEHICLE_KEYS
from lanewise.sources.scratch import get_job_folder
from lanewise.sources.sinks import UpsertTable
from lanewise.streaming.runner import (
    StreamJob,
    append_to_table,
    for_each_batch,
    require_no_publish_target,
)
from lanewise.streaming.watermarks import group_by_session


def maintain_latest_positions(positions: DataFrame, config: JobConfig) -> StreamJob:
    """Maintain a table of the latest report per plate, regardless of arrival order."""
    require_no_publish_target(config)
    folder = get_job_folder(positions.sparkSession, config, "latest_positions")
    reports_df = tracks.reports(positions).select(
        "plate", "object_id", "highway", "unix_time", "lane", "dist", "in_lane"
    )
    table = UpsertTable(
        folder / "table",
        reports_df.schema,
        lambda df: get_max_rows(
            df, ["plate"], ["unix_time", "dist", "lane", "object_id"]
        ),
    )
    return StreamJob(
        [for_each_batch(reports_df, table.upsert, folder, config)], table.read
    )


def append_sessions(positions: DataFrame, config: JobConfig) -> StreamJob:
    """Append each vehicle's session on a highway once the inactivity timeout is exceeded."""
    sessions_df = _group_by_vehicle_session(positions, config).agg(
        F.min("first_time").alias("start_time"),
        F.max("unix_time").alias("end_time"),
        F.sum("reports").alias("reports"),
        F.min("min_dist").alias("min_dist"),
        F.max("max_dist").alias("max_dist"),
        F.max("has_exit").alias("exited"),
    )
    sessions_df = sessions_df.select(
        "highway", "plate", *sessions_df.drop(*VEHICLE_KEYS, "session_window").columns
    )
    return append_to_table(
        sessions_df,
        get_job_folder(sessions_df.sparkSession, config, "sessions"),
        config,
    )


def append_silence_alerts(positions: DataFrame, config: JobConfig) -> StreamJob:
    """Append an alert for each session that ends without an exit notice.

    The watermark closes the session, so the alert needs no further report from the vehicle.
    """
    alerts_df = (
        _group_by_vehicle_session(positions, config)
        .agg(*presence.last_report_aggregates())
        .filter(~col("ends_in_exit"))
        .withColumn("last_time", col("last.unix_time"))
        .select("highway", "plate", "last_time", "last.lane", "last.dist")
    )
    return append_to_table(
        alerts_df,
        get_job_folder(alerts_df.sparkSession, config, "silence_alerts"),
        config,
    )


def _group_by_vehicle_session(positions: DataFrame, config: JobConfig) -> GroupedData:
    return group_by_session(
        tracks.reports(positions), VEHICLE_KEYS, SILENCE_S, config.lateness_s
    )
