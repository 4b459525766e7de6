"""Cluster plates into driving styles by mean speed, speed range and lane change rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from lanewise.functions.road import is_plausible_speed
from lanewise.models.training import TrainingRun
from lanewise.sources.files import Location
from lanewise.sources.scratch import materialize

NUM_STYLES = 4
MIN_STEPS = 10
STYLE_FEATURES = ("mean_speed", "speed_range", "lane_change_rate")


def extract_style_features(steps: DataFrame) -> DataFrame:
    """Compute the ``STYLE_FEATURES`` across all highways for each plate with enough plausible steps."""
    changed_lane = (col("lane") != col("prev1_lane")).cast("int")
    return (
        steps.filter(is_plausible_speed(col("speed")))
        .groupBy("plate")
        .agg(
            count("*").alias("steps"),
            avg("speed").alias("mean_speed"),
            (F.max("speed") - F.min("speed")).alias("speed_range"),
            avg(changed_lane).alias("lane_change_rate"),
        )
        .filter(col("steps") >= MIN_STEPS)
        .drop("steps")
    )


def cluster_styles(steps: DataFrame, folder: Location) -> DataFrame:
    """Assign each plate a ``style_no`` cluster. The saved model includes the scaler and centroids."""
    features = materialize(extract_style_features(steps))
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    kmeans = KMeans(
        featuresCol="scaled", predictionCol="style_no", k=NUM_STYLES, tol=0.02, seed=1
    )
    model = TrainingRun(folder).fit(features, STYLE_FEATURES, scaler, kmeans)
    clustered = (
        model.transform(features) if model else features.withColumn("style_no", lit(0))
    )
    return clustered.select("plate", *STYLE_FEATURES, "style_no")
