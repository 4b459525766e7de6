"""Streaming jobs that append results as sliding windows close.

Late reports never update a closed window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, unix_seconds, window

from lanewise.config import JobConfig, MotionParams
from lanewise.operators import counts, motion, tracks
from lanewise.operators.hotspots import sample_for_skew
from lanewise.operators.motion import MOTION_COLUMNS, RISK_COLUMNS, VEHICLE_WINDOW_KEYS
from lanewise.rules import VEHICLE_KEYS
from lanewise.sources.scratch import cached, get_job_folder
from lanewise.sources.sinks import AppendTable
from lanewise.streaming.runner import StreamJob, append_batches, append_to_table
from lanewise.streaming.watermarks import CLOCK, with_window_watermark


def build_motion_stream(positions: DataFrame, config: JobConfig) -> DataFrame:
    """Return a stream of motion rows with a ``window`` column, emitted as each window closes."""
    tails_df = motion.aggregate_slide_tails(tracks.reports(positions), config.motion)
    window_groups = with_window_watermark(tails_df, config.lateness_s).groupBy(
        *VEHICLE_KEYS, _window(config.motion)
    )
    return (
        motion.compute_motion_from_tails(window_groups, config.motion)
        .withColumn("window_start_s", _window_start())
        .select("window", *MOTION_COLUMNS)
    )


def append_motion(positions: DataFrame, config: JobConfig) -> StreamJob:
    """Append each vehicle's speed, acceleration and projected position per window."""
    motion_df = build_motion_stream(positions, config).drop("window")
    return append_to_table(
        motion_df, get_job_folder(motion_df.sparkSession, config, "motion"), config
    )


def append_window_summaries(positions: DataFrame, config: JobConfig) -> StreamJob:
    """Append the total and speeding vehicle counts per window."""
    summary_df = motion.compute_fleet_counts(
        build_motion_stream(positions, config), "window"
    ).select(_window_start(), "vehicle_count", "speeding_count")
    return append_to_table(
        summary_df,
        get_job_folder(summary_df.sparkSession, config, "window_summaries"),
        config,
    )


def append_limit_alerts(
    positions: DataFrame, highways: DataFrame, config: JobConfig
) -> StreamJob:
    """Append an alert per window for each vehicle over its highway's registered speed limit."""
    alerts_df = (
        build_motion_stream(positions, config)
        .join(highways.select("highway", "speed_limit", "cycle_seconds"), "highway")
        .withColumn("cells_per_cycle", col("speed") * col("cycle_seconds"))
        .filter(col("cells_per_cycle") > col("speed_limit"))
        .select(*VEHICLE_WINDOW_KEYS, "cells_per_cycle", "speed_limit")
    )
    return append_to_table(
        alerts_df,
        get_job_folder(alerts_df.sparkSession, config, "limit_alerts"),
        config,
    )


def append_collision_risk(positions: DataFrame, config: JobConfig) -> StreamJob:
    """Append, per window, whether each vehicle is projected to reach the vehicle ahead.

    All rows of a window are emitted in the same micro-batch, so each batch contains every vehicle
    in a lane needed for the comparison.
    """
    folder = get_job_folder(positions.sparkSession, config, "collision_risk")
    motion_df = build_motion_stream(positions, config).select(*RISK_COLUMNS[:-1])
    table = AppendTable(
        folder / "table", f"{motion_df.schema.toDDL()}, is_risky boolean"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if row_count := batch_df.count():
                table.append(
                    motion.with_risk(batch_df, sample_for_skew(batch_df, row_count)),
                    batch_id,
                )

    return append_batches(motion_df, table, write_batch, folder, config)


def append_window_vehicles(positions: DataFrame, config: JobConfig) -> StreamJob:
    """Append the report count and approximate distinct vehicle count per highway and window."""
    counts_df = (
        with_window_watermark(tracks.reports(positions), config.lateness_s)
        .groupBy("highway", _window(config.motion))
        .agg(
            count("*").alias("reports"),
            counts.build_distinct_sketch("plate").alias("plates"),
        )
        .withColumn("vehicles", counts.estimate_from_sketch(col("plates")))
        .select("highway", _window_start(), "reports", "vehicles")
    )
    return append_to_table(
        counts_df,
        get_job_folder(counts_df.sparkSession, config, "window_vehicles"),
        config,
    )


def _window(params: MotionParams) -> Column:
    return window(CLOCK, f"{params.window_s} seconds", f"{params.slide_s} seconds")


def _window_start() -> Column:
    return unix_seconds("window.start").alias("window_start_s")
