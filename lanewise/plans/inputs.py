"""Shared input stages derived from the positions table, used by most queries."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lanewise.config import MotionParams
from lanewise.operators import hotspots, lanes, motion, tracks
from lanewise.operators import trips as trip_operators
from lanewise.sources.scratch import cached
from lanewise.sources.tables import estimate_row_count, read_table


def load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unfiltered positions table."""
    return read_table(spark, data_dir, "positions")


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows that have a vehicle, a position and a valid time."""
    return tracks.reports(load_positions(spark, data_dir))


def load_report_sample(
    spark: SparkSession, data_dir: str, weight: int = 1
) -> DataFrame | None:
    """Return a small sample of reports for skew detection, or ``None`` if the table is small."""
    row_count = estimate_row_count(spark, data_dir, "positions")
    return hotspots.sample_for_skew(reports(spark, data_dir), row_count, weight)


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one position per vehicle and timestamp."""
    deduplicated = tracks.deduplicate_points(reports(spark, data_dir))
    return tracks.split_bursts(deduplicated, load_report_sample(spark, data_dir))


def steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps between each vehicle's consecutive points."""
    return tracks.steps(points(spark, data_dir))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's trips, from entry to exit or inactivity timeout."""
    return trip_operators.build_trips(points(spark, data_dir))


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per on-road vehicle and cycle."""
    return lanes.build_snapshot(reports(spark, data_dir))


def moving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot with each entry's speed in cells."""
    return lanes.with_speed(load_snapshot(spark, data_dir))


def queues(
    spark: SparkSession, data_dir: str, max_cycles: int = lanes.MAX_SPEED_CYCLES
) -> DataFrame:
    """Return the snapshot with speeds, splitting skewed roads for per-road vehicle comparisons."""
    entries = lanes.with_speed(load_snapshot(spark, data_dir), max_cycles)
    return lanes.split_dense_roads(entries, load_report_sample(spark, data_dir))


def load_window_samples(
    spark: SparkSession, data_dir: str, params: MotionParams
) -> DataFrame:
    """Return one row per report and sliding window that contains it."""
    return motion.assign_sliding_windows(reports(spark, data_dir), params)


def speeds(spark: SparkSession, data_dir: str, params: MotionParams) -> DataFrame:
    """Return the latest speed per vehicle and window."""
    return motion.speeds(load_window_samples(spark, data_dir, params), params)


def projections(spark: SparkSession, data_dir: str, params: MotionParams) -> DataFrame:
    """Return the latest speed, acceleration and projected position per vehicle and window."""
    return motion.compute_projections(
        load_window_samples(spark, data_dir, params), params
    )


def load_risks(spark: SparkSession, data_dir: str, params: MotionParams) -> DataFrame:
    """Return the projections, flagging vehicles about to reach the next vehicle in their lane."""
    sample = load_report_sample(spark, data_dir)
    if sample is not None:
        sample = motion.compute_projections(
            motion.assign_sliding_windows(sample, params), params
        )
    return motion.with_risk(projections(spark, data_dir, params), sample)


@contextmanager
def shared_stages(
    spark: SparkSession, data_dir: str, params: MotionParams
) -> Iterator[None]:
    """Cache the expensive stages within the context so each is computed once across jobs.

    Spark reuses a cached stage in any later plan. Caching is lazy, so unused stages never run.
    """
    stages = [stage(spark, data_dir) for stage in (steps, trips, moving)]
    stages += [stage(spark, data_dir, params) for stage in (speeds, projections)]
    with ExitStack() as stack:
        for stage in stages:
            stack.enter_context(cached(stage))
        yield
