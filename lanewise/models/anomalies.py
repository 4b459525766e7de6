"""Detect anomalous trips per highway and attribute each anomaly to the driving or the sender."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lanewise.models.openings import top_speed
from lanewise.models.training import TrainingRun
from lanewise.operators import tracks
from lanewise.operators.trips import aggregate_trips
from lanewise.sources.files import Location
from lanewise.sources.scratch import materialize


class Signal(NamedTuple):
    """The suspected cause of a large deviation in a signal, and the lower bound on its spread."""

    suspect: str
    min_spread: float


SIGNALS = {
    "pace": Signal("driving", 0.05),
    "unsteadiness": Signal("driving", 0.03),
    "lane_change_rate": Signal("driving", 0.05),
    "impossible_move_rate": Signal("sender", 0.05),
    "off_road_rate": Signal("sender", 0.05),
    "log_report_interval": Signal("sender", 0.1),
}

# Trip count at which a highway's own profile and the fleet-wide prior are weighted equally.
FLEET_PRIOR_TRIPS = 20

# Short trips have noisy signals: their variance is assumed to be doubled at this point count.
NOISY_TRIP_POINTS = 10

# Trips scoring above this threshold are flagged as anomalous.
ANOMALY_THRESHOLD = 3.0

# Maximum plausible speed as a multiple of the road's top speed, allowing for low clock resolution.
MAX_PACE = 2.0

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563


def compute_trip_signals(points: DataFrame, highways: DataFrame) -> DataFrame:
    """Compute the ``SIGNALS`` for each trip. A signal is null if the trip is too short to measure it."""
    road_columns = ("lanes", "road_size", "max_speed", "cycle_seconds")
    pace = col("pace")
    prev_pace = col("earlier_pace")
    road_top_speed = col("top_speed")
    # Project reused expressions as columns to keep the generated code small enough to JIT-compile.
    history = (
        tracks.with_road(tracks.with_history(points, depth=2), highways, *road_columns)
        .withColumn("top_speed", top_speed())
        .withColumn("pace", tracks.step_speed_at_lag(0) / road_top_speed)
        .withColumn("earlier_pace", tracks.step_speed_at_lag(1) / road_top_speed)
        .withColumns(
            {
                "pace": _valid_pace_or_null(pace),
                "earlier_pace": _valid_pace_or_null(prev_pace),
            }
        )
    )
    is_move = ~col("prev1_exited")
    follows_move = is_move & ~col("prev2_exited")
    interval_s = col("unix_time") - col("prev1_unix_time")
    road_end = col("road_size").cast("long") + col("max_speed")
    is_off_road = (
        (least("lane", "dist") < 0)
        | (col("lane") >= col("lanes"))
        | (col("dist") >= road_end)
    )
    point_signals = {
        "pace": when(is_move, pace),
        "unsteadiness": when(follows_move, F.abs(pace - prev_pace)),
        "lane_change_rate": when(is_move, col("lane") != col("prev1_lane")),
        "impossible_move_rate": when(is_move, pace.isNull()),
        "off_road_rate": is_off_road,
        "log_report_interval": when(is_move, log(interval_s)),
    }
    sum_columns = {name: value.cast("double") for name, value in point_signals.items()}
    sum_columns |= {
        f"{name}_n": value.isNotNull().cast("long")
        for name, value in point_signals.items()
    }
    trips = aggregate_trips(
        history.withColumns(sum_columns), dict.fromkeys(sum_columns, F.sum)
    )
    means = [try_divide(name, f"{name}_n").alias(name) for name in SIGNALS]
    return trips.select("highway", "plate", "start_time", "points", *means)


def build_highway_profiles(signals: DataFrame) -> DataFrame:
    """Estimate the ``_centre`` and ``_spread`` of each signal per highway.

    Both are based on percentiles, so they are robust to the outliers being detected. Estimates for
    highways with few trips are shrunk towards the fleet-wide profile.
    """
    deciles = [
        percentile_approx(name, [0.1, 0.5, 0.9], 1000).alias(name) for name in SIGNALS
    ]
    fleet_deciles = signals.agg(struct(*deciles)).scalar()
    highway_weight = col("trips") / (col("trips") + FLEET_PRIOR_TRIPS)

    def shrink_decile(name: str, index: int) -> Column:
        prior = col("fleet")[name][index]
        return prior + highway_weight * zeroifnull(col(name)[index] - prior)

    profile_columns = []
    for name, signal in SIGNALS.items():
        spread = (
            shrink_decile(name, 2) - shrink_decile(name, 0)
        ) / _NORMAL_INTERDECILE_RANGE
        profile_columns.append(shrink_decile(name, 1).alias(f"{name}_centre"))
        profile_columns.append(
            greatest(spread, lit(signal.min_spread)).alias(f"{name}_spread")
        )
    return (
        signals.groupBy("highway")
        .agg(count("*").alias("trips"), *deciles)
        .withColumn("fleet", fleet_deciles)
        .select("highway", *profile_columns)
    )


def score_trips(signals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, the trip's standardized distance from its highway profile's centre.

    For trips flagged ``is_unusual``, ``main_signal`` is the largest contributor to the score and
    ``suspect`` is the suspected cause for that signal.
    """
    reliability = sqrt(col("points") / (col("points") + NOISY_TRIP_POINTS))
    z_scores = {
        name: zeroifnull(
            F.abs(col(name) - col(f"{name}_centre")) / col(f"{name}_spread")
        )
        for name in SIGNALS
    }
    attributions = [
        struct(
            z_scores[name].alias("deviation"),
            lit(name).alias("main_signal"),
            lit(signal.suspect).alias("suspect"),
        )
        for name, signal in SIGNALS.items()
    ]
    score = reliability * sqrt(sum(z_score**2 for z_score in z_scores.values()))
    return (
        signals.join(profiles, "highway")
        .withColumn("anomaly_score", score)
        .withColumn("is_unusual", col("anomaly_score") > ANOMALY_THRESHOLD)
        .withColumn("worst", when(col("is_unusual"), greatest(*attributions)))
        .select(*signals.columns, "anomaly_score", "is_unusual", "worst.*")
        .drop("deviation")
    )


def score_anomalies(
    points: DataFrame, highways: DataFrame, folder: Location
) -> DataFrame:
    """Build and save the highway profiles, then score every trip against the saved profiles."""
    signals = materialize(compute_trip_signals(points, highways))
    return score_trips(
        signals, TrainingRun(folder).save("profiles", build_highway_profiles(signals))
    )


def _valid_pace_or_null(pace: Column) -> Column:
    return when(pace.between(0, MAX_PACE), pace)
