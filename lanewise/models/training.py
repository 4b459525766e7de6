"""Shared training utilities: versioned run directories, model persistence and evaluation metrics."""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count

from lanewise.functions.clock import bucket_index
from lanewise.sources.files import Location

HOLD_OUT_EVERY = 5


def is_held_out(event_time: Column, period_s: int) -> Column:
    """Return whether ``event_time`` falls in the holdout set, which is every fifth period."""
    return bucket_index(event_time, period_s) % HOLD_OUT_EVERY == 0


class TrainingRun:
    """A new ``run=N`` directory for one ``model`` and its ``quality`` metrics. Previous runs are kept."""

    def __init__(self, folder: Location) -> None:
        existing_run_ids = [
            int(name[4:]) for name in folder.names() if name.startswith("run=")
        ]
        self.folder = folder / f"run={max(existing_run_ids, default=-1) + 1}"

    def fit(
        self,
        training_data: DataFrame,
        feature_columns: Sequence[str],
        *stages: Estimator,
    ) -> PipelineModel | None:
        """Fit and save a pipeline, then return the reloaded model, or ``None`` if the input is empty."""
        if training_data.isEmpty():
            return None
        assembler = VectorAssembler(
            inputCols=list(feature_columns), outputCol="features"
        )
        path = (self.folder / "model").path
        Pipeline(stages=[assembler, *stages]).fit(training_data).save(path)
        return PipelineModel.load(path)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to the run directory as Parquet and return the reloaded DataFrame."""
        path = (self.folder / name).path
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def record_errors(
        self,
        scored: DataFrame,
        loss_fn: Callable[[Column], Column],
        **predictions: Column,
    ) -> None:
        """Save the mean holdout loss of each named prediction to ``quality``."""
        metrics = [
            avg(loss_fn(prediction)).alias(name)
            for name, prediction in predictions.items()
        ]
        self.save(
            "quality", scored.filter("held_out").agg(count("*").alias("rows"), *metrics)
        )
