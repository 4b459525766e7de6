"""Traffic volume queries: distinct counts and rollups."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.config import DEFAULT_CONFIG, JobConfig
from lanewise.operators import counts
from lanewise.plans import inputs
from lanewise.sources.scratch import get_job_folder
from lanewise.sources.snapshots import store_as


def highways_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct highways in the position history."""
    return counts.summarize_distinct_count(
        inputs.load_positions(spark, data_dir), "highway", "highways_count"
    )


def vehicles_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct plates in the position history."""
    return counts.summarize_distinct_count(
        inputs.load_positions(spark, data_dir), "plate", "vehicles_count"
    )


def frequent_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 plates by report count, such as fleet vehicles and faulty senders."""
    return counts.get_top_plates(inputs.load_positions(spark, data_dir))


def dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dashboard's cumulative highway and vehicle counts for each refresh."""
    return counts.compute_cumulative_counts(inputs.load_positions(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exact report and vehicle counts by lane, hour and highway, with a grand total."""
    return counts.roll_up_traffic(inputs.reports(spark, data_dir))


def vehicle_count_rollup(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Store plate sketches per highway and hour, then roll them up into approximate counts."""
    sketches_df = counts.build_hourly_plate_sketches(inputs.reports(spark, data_dir))
    return counts.roll_up_sketches(
        store_as(sketches_df, get_job_folder(spark, config, "plate_sketches"))
    )
