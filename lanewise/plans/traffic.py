"""Traffic metrics computed from vehicle steps: speeds, speed limits, lanes, flow and congestion."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.config import DEFAULT_MOTION, MotionParams
from lanewise.operators import counts, moves
from lanewise.plans import inputs
from lanewise.sources.tables import read_register


def clamp_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each step's speed and acceleration to its highway's bounds."""
    return moves.clamp_steps(
        inputs.points(spark, data_dir), read_register(spark, data_dir)
    )


def speeding_by_highway_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the steps and distinct plates that exceed each registered highway's speed limit."""
    register_df = read_register(spark, data_dir)
    return moves.count_speed_limit_violations(
        inputs.steps(spark, data_dir), register_df
    )


def speeding_episodes(
    spark: SparkSession, data_dir: str, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Group each vehicle's consecutive speeding steps into episodes."""
    return moves.speeding_episodes(inputs.steps(spark, data_dir), params.max_speed)


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each highway's median, 85th and 99th percentile speed for speed limit reviews."""
    return counts.compute_speed_percentiles(inputs.steps(spark, data_dir))


def lane_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lane-to-lane transitions on each highway."""
    return moves.lane_changes(inputs.steps(spark, data_dir))


def lane_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each lane's share of traffic 20 steps after vehicles enter the highway."""
    return moves.forecast_lane_shares(
        inputs.steps(spark, data_dir), read_register(spark, data_dir)
    )


def segment_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow, density and mean speed per road segment and minute."""
    return moves.segment_flow(inputs.steps(spark, data_dir))


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify traffic jams as connected components of slow traffic on a space-time grid."""
    return moves.congestion_clusters(inputs.steps(spark, data_dir))
