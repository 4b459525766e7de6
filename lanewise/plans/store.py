"""Batch ingestion, data quality and archival jobs for the position store."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.config import DEFAULT_CONFIG, JobConfig
from lanewise.maintenance.archive import PositionArchive
from lanewise.maintenance.backlog import merge_backlog, quarantine_backlog
from lanewise.maintenance.repair import repair_aggregations
from lanewise.operators import cleaning, messages, presence, quality, tracks
from lanewise.plans import inputs
from lanewise.sources.scratch import get_job_folder, materialize, scratch_scope
from lanewise.sources.snapshots import store_as
from lanewise.sources.tables import read_register, read_table
from lanewise.streaming.runner import require_no_publish_target


def ingest_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid backlog messages into typed reports."""
    return messages.get_valid_messages(messages.decode(_read_backlog(spark, data_dir)))


def ingest_quarantine(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Quarantine invalid backlog messages with their rejection reasons, and record the counts."""
    folder = get_job_folder(spark, config, "backlog_quarantine")
    return quarantine_backlog(_read_backlog(spark, data_dir), folder)


def backlog_merge(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Merge the backlog into the store, deduplicating by vehicle and event time."""
    require_no_publish_target(config)
    folder = get_job_folder(spark, config, "merged_store")
    return merge_backlog(
        inputs.reports(spark, data_dir), _read_backlog(spark, data_dir), folder
    )


def position_archive(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Archive deduplicated reports by event date and hour, and return the manifest."""
    archive = PositionArchive(get_job_folder(spark, config, "archive"))
    return archive.update(inputs.load_positions(spark, data_dir))


def aggregations_repair(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Repair stored window aggregates that missed late-arriving reports, and log the changes."""
    folder = get_job_folder(spark, config, "aggregations_repair")
    reports = inputs.reports(spark, data_dir)
    return repair_aggregations(reports, folder, config.lateness_s, config.motion)


def clean_tracks(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Quarantine glitches, interpolate gaps, and store one position per trip and cycle."""
    folder = get_job_folder(spark, config, "clean_tracks")
    with scratch_scope():
        flagged_points = materialize(
            cleaning.flag_glitches(inputs.points(spark, data_dir))
        )
        glitches = store_as(
            cleaning.select_glitches(flagged_points), folder / "glitches"
        )
        return store_as(
            cleaning.resample_trips(flagged_points, glitches), folder / "tracks"
        )


def scan_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the change feed's documents and report schema drift."""
    return messages.infer_document_schema(
        read_table(spark, data_dir, "position_changes")
    )


def event_time_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an event-time timestamp to each stored row."""
    return tracks.with_event_time(inputs.load_positions(spark, data_dir))


def position_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each data quality rule."""
    return quality.count_rule_violations(
        inputs.load_positions(spark, data_dir), read_register(spark, data_dir)
    )


def late_rows(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List the reports that would have arrived behind a streaming job's watermark."""
    return quality.find_late_reports(
        inputs.reports(spark, data_dir), config.lateness_s, config.motion
    )


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly ingestion lag percentiles for tuning the allowed lateness."""
    return quality.compute_lag_percentiles(inputs.reports(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which an entire highway sent no reports."""
    return presence.feed_outages(inputs.reports(spark, data_dir))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports that would be late under each candidate lateness threshold."""
    return quality.lateness_tradeoff(inputs.reports(spark, data_dir))


def report_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of missing reports per highway and hour."""
    steps = inputs.steps(spark, data_dir)
    trips = inputs.trips(spark, data_dir)
    return quality.report_loss(steps, trips, read_register(spark, data_dir))


def unregistered_highways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify highway names missing from the register as misspellings or new roads."""
    positions = inputs.load_positions(spark, data_dir)
    return quality.unregistered_highways(positions, read_register(spark, data_dir))


def replay_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode stored reports as queue messages to replay history into another pipeline."""
    return messages.encode(inputs.reports(spark, data_dir))


def _read_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "position_messages")
