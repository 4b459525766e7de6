"""Backtest the motion analysis forecasts against observed outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from lanewise.config import DEFAULT_MOTION, MotionParams
from lanewise.functions.clock import bucket_index, is_near_valid_time
from lanewise.rules import VEHICLE_KEYS

# Allow for floating-point noise so that an error of exactly one cell counts as within one cell.
ONE_CELL_TOLERANCE = 1.000001

# Upper bound on the floating-point error when adding epoch seconds.
_CLOCK_TOLERANCE_S = 0.001


def backtest_alerts(
    risks: DataFrame, collisions: DataFrame, horizon_s: int = 15
) -> DataFrame:
    """Compute a per-highway confusion matrix of risk flags against crashes within ``horizon_s``.

    A crash means the vehicle struck another. With time buckets of ``horizon_s``, a horizon spans
    the end of one bucket and the start of the next. Only the last crash in the current bucket and
    the first in the next matter, so each flag joins to at most one row regardless of how many
    collisions were logged for the vehicle.
    """
    crash_time = col("unix_time")
    crashes = (
        collisions.filter(is_near_valid_time(crash_time, horizon_s))
        .withColumn("slots_back", explode(lit([0, 1])))
        .groupBy(
            *VEHICLE_KEYS,
            (bucket_index(crash_time, horizon_s) - col("slots_back")).alias("slot")
        )
        .agg(
            F.max(when(col("slots_back") == 0, crash_time)).alias("last_here"),
            F.min(when(col("slots_back") == 1, crash_time)).alias("first_next"),
        )
    )
    t1, is_risky = col("t1"), col("is_risky")
    in_horizon = (col("last_here") >= t1) | (col("first_next") <= t1 + horizon_s)
    crashed = coalesce(in_horizon, lit(False))
    return (
        risks.withColumn("slot", bucket_index(t1, horizon_s))
        .join(crashes, [*VEHICLE_KEYS, "slot"], "left")
        .groupBy("highway")
        .agg(
            count_if(is_risky & crashed).alias("true_alerts"),
            count_if(is_risky & ~crashed).alias("false_alerts"),
            count_if(~is_risky & crashed).alias("misses"),
            count_if(~is_risky & ~crashed).alias("quiet"),
        )
    )


def compute_projection_errors(
    projections: DataFrame, steps: DataFrame, params: MotionParams = DEFAULT_MOTION
) -> DataFrame:
    """Compute per-highway error metrics for projected versus actual positions.

    The actual position is interpolated along the step that spans the target time. That step starts
    between the last report and the target time, so the join key is vehicle and slide interval,
    which only a few projections share. Because that report is the last in its interval, only steps
    near a slide boundary need to be joined.
    """
    target_time = col("due_time")
    slides = sequence(
        bucket_index(col("t1"), params.slide_s),
        bucket_index(target_time, params.slide_s),
    )
    forecasts = (
        projections.filter(col("future_position").isNotNull())
        .withColumn("due_time", col("t1") + params.risk_time_s)
        .select(
            *VEHICLE_KEYS, explode(slides).alias("slide"), "due_time", "future_position"
        )
    )
    step_start = col("prev1_unix_time")
    actual_position = col("prev1_dist") + col("cells") * (
        target_time - step_start
    ) / col("seconds")
    error = F.abs(col("future_position") - actual_position)
    earliest_slide = bucket_index(
        step_start - params.risk_time_s - _CLOCK_TOLERANCE_S, params.slide_s
    )
    return (
        steps.filter(earliest_slide < bucket_index(col("unix_time"), params.slide_s))
        .withColumn("slide", bucket_index(step_start, params.slide_s))
        .join(forecasts, [*VEHICLE_KEYS, "slide"])
        .filter((step_start <= target_time) & (target_time < col("unix_time")))
        .groupBy("highway")
        .agg(
            count("*").alias("forecasts"),
            avg(error).alias("mean_error"),
            count_if(error <= ONE_CELL_TOLERANCE).alias("within_one_cell"),
        )
    )
