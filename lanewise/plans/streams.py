"""Streaming jobs. Each returns its result table once the backlog is drained or a live run stops."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanewise.config import DEFAULT_CONFIG, JobConfig
from lanewise.operators import messages
from lanewise.sources.feeds import read_stream, read_stream_inferred
from lanewise.sources.schemas import SAMPLE_SCHEMA
from lanewise.sources.tables import read_register, read_table
from lanewise.streaming import (
    analysis,
    collisions,
    congestion,
    dashboard,
    figures,
    ingest,
    outages,
    totals,
    vehicles,
    windows,
)

log = logging.getLogger(__name__)


def stream_ingest_append(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Ingest the message queue into the position store, quarantining malformed messages."""
    raw_messages = read_stream(spark, data_dir, "position_messages", config)
    return messages.get_valid_messages(
        ingest.ingest_messages(raw_messages, config).result()
    )


def scan_declared_schema(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Coerce change feed documents to the schema declared by the analysis."""
    changes = read_stream(spark, data_dir, "position_changes", config)
    events = ingest.coerce_documents(changes, config).result()
    log.info(
        "%d events had no usable document", events.filter(~col("has_document")).count()
    )
    return events.filter("has_document").drop("has_document")


def stream_change_mirror(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Maintain a replica of the position store by applying its change feed."""
    changes = read_stream(spark, data_dir, "position_changes", config)
    return ingest.mirror_store(
        read_table(spark, data_dir, "positions"), changes, config
    ).result()


def stream_dedup_reports(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Deduplicate reports, since a redelivered report makes its vehicle's speed null."""
    return ingest.deduplicate_reports(
        _read_position_stream(spark, data_dir, config), config
    ).result()


def stream_highways_upsert(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Upsert a single record with the approximate distinct count of highways."""
    positions = read_stream_inferred(spark, data_dir, "positions", config)
    return dashboard.maintain_distinct_count(
        positions, "highways_count", config
    ).result()


def stream_vehicles_upsert(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Upsert a single record with the approximate distinct count of vehicles."""
    positions = read_stream_inferred(spark, data_dir, "positions", config)
    return dashboard.maintain_distinct_count(
        positions, "vehicles_count", config
    ).result()


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Maintain the highway and vehicle counts and serve them as a single dashboard record."""
    positions = read_stream_inferred(spark, data_dir, "positions", config)
    return dashboard.maintain_dashboard(positions, config).result()


def messages_to_dashboard(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run the pipeline from raw messages through the store to dashboard metrics and lists."""
    raw_messages = read_stream(spark, data_dir, "position_messages", config)
    return figures.maintain_traffic_metrics(raw_messages, config).result()


def documents_to_analysis(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Process the store's change feed and publish closed windows and counts to a target."""
    changes = read_stream(spark, data_dir, "position_changes", config)
    return analysis.publish_analysis(changes, config).result()


def stream_fleet_summary(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Maintain the running fleet summary, including the list of speeding vehicles."""
    return totals.maintain_fleet_summary(
        _read_sample_stream(spark, data_dir, config), config
    ).result()


def stream_highway_totals(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Maintain running totals per highway that persist across restarts."""
    return totals.maintain_highway_totals(
        _read_position_stream(spark, data_dir, config), config
    ).result()


def stream_motion_append(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Append each vehicle's speed, acceleration and projected position as windows close."""
    return windows.append_motion(
        _read_sample_stream(spark, data_dir, config), config
    ).result()


def stream_window_summary(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Append total and speeding vehicle counts as windows close."""
    return windows.append_window_summaries(
        _read_sample_stream(spark, data_dir, config), config
    ).result()


def stream_collision_risk(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Append each vehicle's collision risk flag as windows close."""
    return windows.append_collision_risk(
        _read_sample_stream(spark, data_dir, config), config
    ).result()


def stream_limit_alerts(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Alert on vehicles exceeding their highway's speed limit as windows close."""
    samples = _read_sample_stream(spark, data_dir, config)
    return windows.append_limit_alerts(
        samples, read_register(spark, data_dir), config
    ).result()


def stream_window_vehicles(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Append each highway's approximate vehicle count as windows close."""
    return windows.append_window_vehicles(
        _read_sample_stream(spark, data_dir, config), config
    ).result()


def stream_latest_positions(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Maintain a table of the latest position for each plate."""
    return vehicles.maintain_latest_positions(
        _read_position_stream(spark, data_dir, config), config
    ).result()


def stream_trip_sessions(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Append each vehicle's session on a highway once the inactivity gap has elapsed."""
    return vehicles.append_sessions(
        _read_position_stream(spark, data_dir, config), config
    ).result()


def stream_silent_vehicles(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Alert on vehicles that stop reporting for more than twenty cycles while on the road."""
    return vehicles.append_silence_alerts(
        _read_position_stream(spark, data_dir, config), config
    ).result()


def stream_feed_outages(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Alert on each highway feed outage without waiting for the feed to recover."""
    return outages.append_outage_alerts(
        _read_position_stream(spark, data_dir, config), config
    ).result()


def stream_congestion_alerts(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Raise and clear an alert per road segment as congestion starts and ends."""
    return congestion.append_congestion_alerts(
        _read_position_stream(spark, data_dir, config), config
    ).result()


def stream_collision_context(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Append both vehicles' reports from the 30 seconds before each logged collision."""
    incidents = read_stream(spark, data_dir, "collisions", config)
    positions = _read_position_stream(spark, data_dir, config)
    return collisions.append_collision_context(incidents, positions, config).result()


def _read_position_stream(
    spark: SparkSession, data_dir: str, config: JobConfig
) -> DataFrame:
    return read_stream(spark, data_dir, "positions", config)


def _read_sample_stream(
    spark: SparkSession, data_dir: str, config: JobConfig
) -> DataFrame:
    return read_stream(spark, data_dir, "positions", config, SAMPLE_SCHEMA)
