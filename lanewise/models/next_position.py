"""Predict a vehicle's position about ten seconds ahead."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from lanewise.functions.road import cells_between, is_plausible_speed
from lanewise.models.openings import top_speed
from lanewise.models.training import TrainingRun, is_held_out
from lanewise.operators import tracks
from lanewise.operators.hotspots import lend_neighbours, get_split_column
from lanewise.operators.ordering import running
from lanewise.operators.tracks import TRACK_BLOCK_KEYS
from lanewise.rules import SILENCE_S, VEHICLE_KEYS
from lanewise.sources.files import Location
from lanewise.sources.scratch import materialize

MIN_HORIZON_S = 10
MAX_HORIZON_S = 15
HOLD_OUT_PERIOD_S = 30

_FEATURES = ("speed", "earlier_speed", "top_speed", "excess_speed")
_LABELLED_STEP_COLUMNS = (
    "highway",
    "plate",
    "unix_time",
    "held_out",
    "horizon_s",
    "target_dist",
)


def predict_positions(
    reports: DataFrame,
    highways: DataFrame,
    folder: Location,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Fit on the training split and return ``predicted_dist`` for every step that has a target.

    The model predicts the mean speed up to the target. It learns how far the latest speed reverts
    towards the previous speed and the road's typical speed. If a small ``sample`` of the reports is
    provided, tracks too dense for a single task are split to mitigate data skew.
    """
    examples = materialize(
        _build_examples(_find_step_targets(reports, sample), highways)
    )
    run = TrainingRun(folder)
    estimator = LinearRegression(solver="normal", regParam=0.001)
    model = run.fit(examples.filter(~col("held_out")), _FEATURES, estimator)
    if model:
        scored = model.transform(examples)
    else:
        scored = examples.withColumn("prediction", col("speed"))

    predicted_dist = col("dist") + col("prediction") * col("horizon_s")
    run.record_errors(
        scored,
        lambda prediction: (prediction - col("target_dist")) ** 2,
        model_mse=predicted_dist,
        baseline_mse=col("dist") + col("speed") * col("horizon_s"),
    )
    return scored.select(
        *_LABELLED_STEP_COLUMNS, predicted_dist.alias("predicted_dist")
    )


def _build_examples(step_targets: DataFrame, highways: DataFrame) -> DataFrame:
    speed = col("speed")
    return (
        tracks.with_road(step_targets, highways, "max_speed", "cycle_seconds")
        .withColumns(
            {
                "label": try_divide(cells_between("dist", "target_dist"), "horizon_s"),
                "held_out": is_held_out(col("unix_time"), HOLD_OUT_PERIOD_S),
                "earlier_speed": coalesce("earlier_speed", speed),
                "top_speed": top_speed(),
                "excess_speed": greatest(speed - top_speed(), lit(0.0)),
            }
        )
        .filter(is_plausible_speed(col("label")))
        .select(*_LABELLED_STEP_COLUMNS, "dist", "label", *_FEATURES)
    )


def _find_step_targets(reports: DataFrame, sample: DataFrame | None) -> DataFrame:
    """Match each plausible step to the first point in its horizon, dropping unmatched steps.

    This is a forward as-of join: each step adds a probe row at the start of its horizon. In
    descending time order, the running minimum point at the probe is its target, regardless of
    track density.
    """
    overlap_s = {"look_back_s": 2 * SILENCE_S, "look_ahead_s": MAX_HORIZON_S}
    probed = _with_probes(
        tracks.split_dense_blocks(
            tracks.deduplicate_points(reports), sample, **overlap_s
        )
    )
    # A probe may fall in any later split of its block, so split the blocks again after adding probes.
    probed = tracks.split_dense_blocks(probed, sample, **overlap_s).withColumnRenamed(
        "block", "period"
    )

    keys = [*VEHICLE_KEYS, "period"]
    order_by = ["unix_time", "is_point"]
    target = col("point_so_far")
    return (
        running(
            probed,
            keys,
            order_by,
            get_split_column(probed),
            {"point": F.min},
            descending=True,
        )
        .withColumn("horizon_s", target.unix_time - col("step_time"))
        .filter(~col("is_point") & (col("horizon_s") <= MAX_HORIZON_S))
        .withColumns({"unix_time": col("step_time"), "target_dist": target.dist})
    )


def _with_probes(track_blocks: DataFrame) -> DataFrame:
    """Return every point, plus a probe row with the last two speeds for each plausible in-block step."""
    speed = tracks.step_speed_at_lag(0)
    prev_speed = tracks.step_speed_at_lag(1)
    needs_probe = col("in_block") & is_plausible_speed(speed)
    is_point = col("is_point")
    is_point_flags = when(needs_probe, lit([True, False])).otherwise(lit([True]))
    return (
        track_blocks.withColumnRenamed("is_own", "in_block")
        .transform(lend_neighbours, TRACK_BLOCK_KEYS, ["unix_time"], depth=2)
        .transform(tracks.look_back, depth=2)
        .filter("is_own")
        .withColumn("is_point", explode(is_point_flags))
        .select(
            *VEHICLE_KEYS,
            "block",
            "is_point",
            "dist",
            col("unix_time").alias("step_time"),
            (col("unix_time") + when(is_point, 0).otherwise(MIN_HORIZON_S)).alias(
                "unix_time"
            ),
            when(is_point, struct("unix_time", "dist")).alias("point"),
            speed.alias("speed"),
            when(is_plausible_speed(prev_speed), prev_speed).alias("earlier_speed"),
        )
    )
