"""Predict a vehicle's remaining travel time to the exit as of its trip's third point."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, lit, log1p, percentile_approx

from lanewise.functions.road import clamp
from lanewise.models.openings import OPENING_FEATURES
from lanewise.models.training import TrainingRun, is_held_out
from lanewise.rules import MAX_UNIX_TIME
from lanewise.sources.files import Location
from lanewise.sources.scratch import materialize

_LABELLED_TRIP_COLUMNS = ("highway", "plate", "start_time", "held_out", "remaining_s")


def predict_travel_times(
    trip_features: DataFrame, highways: DataFrame, folder: Location
) -> DataFrame:
    """Fit on the training split of completed trips and return ``predicted_s`` for every completed trip.

    Travel time is distance divided by speed, so its logarithm is roughly linear in the features.
    Fitting on a log scale also limits the influence of outliers caused by traffic jams.
    """
    remaining_s = col("remaining_s")
    examples = materialize(
        trip_features.join(highways, "highway", "left_semi")
        .filter(col("exited") & (col("points") >= 4))
        .withColumn("held_out", is_held_out(col("start_time"), 1))
        .withColumn("remaining_s", col("end_time") - col("third_time"))
        .select(
            *_LABELLED_TRIP_COLUMNS,
            *OPENING_FEATURES,
            log1p(remaining_s).alias("label")
        )
    )
    training_data = examples.filter(~col("held_out"))
    run = TrainingRun(folder)
    model = run.fit(
        training_data,
        OPENING_FEATURES,
        LinearRegression(solver="normal", regParam=0.001),
    )
    if model:
        scored = model.transform(examples)
    else:
        scored = examples.withColumn("prediction", col("log_time_left"))
    predicted_s = clamp(expm1("prediction"), lit(0.0), lit(MAX_UNIX_TIME))

    median_s = training_data.agg(percentile_approx(remaining_s, 0.5)).scalar()
    run.record_errors(
        scored.withColumn("median_s", median_s),
        lambda prediction: F.abs(prediction - remaining_s),
        model_mae=predicted_s,
        baseline_mae=col("median_s"),
    )
    return scored.select(*_LABELLED_TRIP_COLUMNS, predicted_s.alias("predicted_s"))
