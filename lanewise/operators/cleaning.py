"""Clean raw tracks by removing glitches and resampling to one position per cycle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lanewise.functions.clock import bucket_index
from lanewise.operators import tracks
from lanewise.operators.ordering import running
from lanewise.rules import CYCLE_S, VEHICLE_KEYS

POINT_KEY = (*VEHICLE_KEYS, "unix_time")


def flag_glitches(points: DataFrame) -> DataFrame:
    """Add ``block``, ``opens_trip`` and ``glitch``, which holds the previous point if it is a glitch.

    A point is a glitch if it falls outside the range spanned, in the direction of travel, by its
    two neighbours in the trip. The first and last points of a trip are never glitches.
    """
    lower_bound = col("prev2_dist")
    candidate_dist = col("prev1_dist")
    is_inside_trip = ~col("prev2_exited") & ~col("prev1_exited")
    is_glitch = (
        is_inside_trip
        & (lower_bound <= col("dist"))
        & ~candidate_dist.between(lower_bound, col("dist"))
    )
    prev_point = struct(
        *(col(f"prev1_{name}").alias(name) for name in ("unix_time", "dist", "lane"))
    )
    return tracks.with_history(points, depth=2).select(
        *POINT_KEY,
        "block",
        "dist",
        "lane",
        coalesce("prev1_exited", lit(True)).alias("opens_trip"),
        when(is_glitch, prev_point).alias("glitch"),
    )


def select_glitches(flagged_points: DataFrame) -> DataFrame:
    """Return the points identified as glitches."""
    return flagged_points.filter(col("glitch").isNotNull()).select(
        "highway", "plate", "glitch.*"
    )


def resample_trips(flagged_points: DataFrame, glitches: DataFrame) -> DataFrame:
    """Resample each trip at every multiple of ``CYCLE_S``, interpolating linearly between valid points.

    Each valid point emits the ticks since the previous valid point. Any number of glitches may
    separate the two, so the previous point and trip start time are forward-filled with a running max.
    """
    event_time = col("unix_time")
    tick = col("tick_s")
    is_trip_start = col("opens_trip")
    valid_points = flagged_points.join(
        glitches, list(POINT_KEY), "left_anti"
    ).withColumns(
        {
            "point": struct(event_time, "dist", "lane"),
            "start_time": when(is_trip_start, event_time),
        }
    )
    prev_point = col("point_before")
    tick_after_prev = bucket_index(prev_point.unix_time, CYCLE_S) + 1
    first_tick = when(is_trip_start, ceil(event_time / CYCLE_S)).otherwise(
        tick_after_prev
    )
    last_tick = bucket_index(event_time, CYCLE_S)

    origin = when(tick == event_time, col("point")).otherwise(prev_point)
    gap_s = event_time - origin.unix_time
    fraction = zeroifnull(try_divide(tick - origin.unix_time, gap_s))
    return (
        running(
            valid_points,
            VEHICLE_KEYS,
            ["unix_time"],
            col("block"),
            {"point": F.max, "start_time": F.max},
        )
        .withColumn(
            "tick_s",
            explode(when(first_tick <= last_tick, sequence(first_tick, last_tick))),
        )
        .withColumn("tick_s", tick * CYCLE_S)
        .select(
            "highway",
            "plate",
            "tick_s",
            col("start_time_so_far").alias("start_time"),
            (origin.dist + (col("dist").cast("long") - origin.dist) * fraction).alias(
                "dist"
            ),
            origin.lane.alias("lane"),
            gap_s.alias("gap_s"),
        )
    )
