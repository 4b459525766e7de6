"""Predict, as of a trip's third point, the probability that it ends by striking another vehicle."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from lanewise.models.openings import OPENING_FEATURES
from lanewise.models.training import TrainingRun, is_held_out
from lanewise.operators.incidents import with_crashes
from lanewise.sources.files import Location
from lanewise.sources.scratch import materialize

_LABELLED_TRIP_COLUMNS = ("highway", "plate", "start_time", "held_out", "crashed")


def score_collisions(
    trip_features: DataFrame, collisions: DataFrame, folder: Location
) -> DataFrame:
    """Fit a logistic regression on the training split and return a ``score`` for every trip."""
    examples = materialize(
        with_crashes(trip_features, collisions, OPENING_FEATURES)
        .withColumn("held_out", is_held_out(col("start_time"), 1))
        .withColumn("label", col("crashed").cast("double"))
    )
    run = TrainingRun(folder)
    estimator = LogisticRegression(family="binomial", regParam=0.005, tol=1e-4)
    model = run.fit(examples.filter(~col("held_out")), OPENING_FEATURES, estimator)
    if model:
        scored = model.transform(examples).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored = examples.withColumn("score", lit(0.5))
    run.save("quality", _evaluate_model(scored.filter("held_out")))
    return scored.select(*_LABELLED_TRIP_COLUMNS, "score")


def _evaluate_model(held_out: DataFrame) -> DataFrame:
    """Return the holdout trip count, crash count and ROC AUC (null unless both classes are present)."""
    counts = held_out.agg(
        count("*").alias("rows"), count_if("crashed").alias("crashes")
    )
    row_count, crash_count = counts.first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    roc_auc = evaluator.evaluate(held_out) if 0 < crash_count < row_count else None
    return counts.withColumn("roc_area", lit(roc_auc).cast("double"))
