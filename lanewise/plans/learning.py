"""ML jobs. Each run saves its model to a new directory and scores with the saved model."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.config import DEFAULT_CONFIG, JobConfig
from lanewise.models.anomalies import score_anomalies
from lanewise.models.collision import score_collisions
from lanewise.models.next_position import predict_positions
from lanewise.models.openings import extract_opening_features
from lanewise.models.styles import cluster_styles
from lanewise.models.travel_time import predict_travel_times
from lanewise.plans import inputs
from lanewise.sources.scratch import get_job_folder
from lanewise.sources.tables import read_register, read_table


def collision_model(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Train a model on the incident log to predict which trips end by striking another vehicle."""
    return score_collisions(
        _load_trip_openings(spark, data_dir),
        read_table(spark, data_dir, "collisions"),
        get_job_folder(spark, config, "collision_model"),
    )


def travel_time_model(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Train a model to predict the remaining travel time of a vehicle that has just entered."""
    return predict_travel_times(
        _load_trip_openings(spark, data_dir),
        read_register(spark, data_dir),
        get_job_folder(spark, config, "travel_time_model"),
    )


def next_position_model(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Train a model to predict positions ten seconds ahead, beating a constant-speed baseline."""
    return predict_positions(
        inputs.reports(spark, data_dir),
        read_register(spark, data_dir),
        get_job_folder(spark, config, "next_position_model"),
        inputs.load_report_sample(spark, data_dir),
    )


def driving_style_clusters(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cluster plates into four driving styles."""
    model_dir = get_job_folder(spark, config, "driving_styles")
    return cluster_styles(inputs.steps(spark, data_dir), model_dir)


def trip_anomaly_scores(
    spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Score each trip's deviation from its highway's baseline and report the anomalous feature."""
    return score_anomalies(
        inputs.points(spark, data_dir),
        read_register(spark, data_dir),
        get_job_folder(spark, config, "trip_anomalies"),
    )


def _load_trip_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = inputs.reports(spark, data_dir)
    points = inputs.points(spark, data_dir)
    return extract_opening_features(reports, points, read_register(spark, data_dir))
