"""Motion analysis of the position history, per vehicle and sliding window."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.config import DEFAULT_MOTION, MotionParams
from lanewise.operators import motion
from lanewise.plans import inputs


def sliding_window_counts(
    spark: SparkSession, data_dir: str, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Count each highway's reports and vehicles per sliding window."""
    return motion.count_by_window(inputs.load_window_samples(spark, data_dir, params))


def window_samples(
    spark: SparkSession, data_dir: str, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Return the sample count and time span per vehicle and window."""
    return motion.compute_sample_spans(
        inputs.load_window_samples(spark, data_dir, params)
    )


def trajectory(
    spark: SparkSession, data_dir: str, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """List each vehicle's samples per window in time order."""
    return motion.build_trajectories(
        inputs.load_window_samples(spark, data_dir, params)
    )


def last_k_points(
    spark: SparkSession, data_dir: str, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Return the three latest samples per vehicle and window."""
    return motion.last_points(inputs.load_window_samples(spark, data_dir, params)).drop(
        "lane"
    )


def vehicle_motion(
    spark: SparkSession, data_dir: str, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Compute each vehicle's speed, acceleration and projected position per window."""
    return motion.compute_motion_from_reports(inputs.reports(spark, data_dir), params)


def speeding_vehicles(
    spark: SparkSession, data_dir: str, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Return the vehicles that exceed the speed threshold in each window."""
    return motion.speeding(inputs.speeds(spark, data_dir, params))


def fleet_summary(
    spark: SparkSession, data_dir: str, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Count total and speeding vehicle-window pairs over the full history."""
    return motion.compute_fleet_counts(inputs.speeds(spark, data_dir, params))


def window_fleet_summary(
    spark: SparkSession, data_dir: str, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Return the vehicle count and the list of speeding vehicles per window."""
    return motion.summarize_speeding_by_window(inputs.speeds(spark, data_dir, params))


def top_speeders(
    spark: SparkSession, data_dir: str, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Rank each highway's top 10 plates by number of speeding windows."""
    return motion.get_top_speeders(inputs.speeds(spark, data_dir, params))


def collision_risk(
    spark: SparkSession, data_dir: str, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Flag vehicles projected to reach the vehicle ahead in their lane, per window."""
    return inputs.load_risks(spark, data_dir, params).select(*motion.RISK_COLUMNS)


def collision_summary(
    spark: SparkSession, data_dir: str, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Return the vehicle count and the list of at-risk vehicles per highway and window."""
    return motion.summarize_risk_by_window(inputs.load_risks(spark, data_dir, params))
