"""Batch queries for collision impact on traffic and forecast accuracy."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.config import DEFAULT_MOTION, MotionParams
from lanewise.operators import backtests, incidents, lanes, pileups
from lanewise.plans import inputs
from lanewise.sources.tables import read_register, read_table


def risk_alert_backtest(
    spark: SparkSession, data_dir: str, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Backtest the collision risk flag against the incident log, per highway."""
    risks = inputs.load_risks(spark, data_dir, params)
    return backtests.backtest_alerts(risks, _read_collisions(spark, data_dir))


def projection_error(
    spark: SparkSession, data_dir: str, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Measure the error between projected and actual positions, per highway."""
    projections = inputs.projections(spark, data_dir, params)
    return backtests.compute_projection_errors(
        projections, inputs.steps(spark, data_dir), params
    )


def collision_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare upstream traffic speed before and after each collision."""
    steps = inputs.steps(spark, data_dir)
    sample = inputs.load_report_sample(spark, data_dir)
    return incidents.compute_collision_slowdowns(
        _read_collisions(spark, data_dir), steps, sample
    )


def pileup_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logged collisions that share vehicles into pile-ups."""
    return pileups.find_pileups(_read_collisions(spark, data_dir))


def near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near misses based on each vehicle's time to collision with the vehicle ahead."""
    return lanes.near_misses(inputs.queues(spark, data_dir, max_cycles=1))


def collision_black_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each road segment by observed versus expected crashes for its traffic volume."""
    return incidents.find_black_spots(
        _read_collisions(spark, data_dir), inputs.steps(spark, data_dir)
    )


def unexplained_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that stopped reporting with no logged incident, and infer the likely cause."""
    return incidents.unexplained_silences(
        inputs.trips(spark, data_dir),
        inputs.reports(spark, data_dir),
        _read_collisions(spark, data_dir),
        read_register(spark, data_dir),
    )


def _read_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collisions")
