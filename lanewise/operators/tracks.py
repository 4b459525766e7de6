"""Build vehicle tracks from raw position rows: reports, points and steps.

A *report* is a row with a vehicle, a position and a valid time. A *point* is a vehicle's unique
position at one timestamp. A *step* links two consecutive points at most ``SILENCE_S`` apart.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lanewise.functions.clock import event_time, is_valid_time
from lanewise.functions.road import (
    cells_between,
    is_exit_notice,
    pack_int_pair,
    unpack_int_pair,
)
from lanewise.operators.hotspots import (
    SPLIT_COLUMN,
    split_skewed_groups,
    has_splits,
    lend_neighbours,
    pieces,
)
from lanewise.operators.ordering import assign_time_blocks
from lanewise.rules import DEFAULT_ROAD, SILENCE_S, VEHICLE_KEYS

TRACK_BLOCK_KEYS = (*VEHICLE_KEYS, "block")

# Maximum lookback along a track, in steps, across all jobs.
MAX_HISTORY = 3


def is_valid_report() -> Column:
    """Check that a row has a vehicle, a position and a valid time. The result is never null."""
    is_valid = col("unix_time").isNotNull() & is_valid_time(col("unix_time"))
    for name in ("highway", "plate", "lane", "dist"):
        is_valid &= col(name).isNotNull()
    return is_valid


def reports(positions: DataFrame) -> DataFrame:
    """Filter to valid reports, keeping duplicates."""
    return positions.filter(is_valid_report())


def with_event_time(positions: DataFrame) -> DataFrame:
    """Add ``event_time`` to every row and select only the columns used in the analysis."""
    timestamp = event_time(col("unix_time")).alias("event_time")
    return positions.select("object_id", "plate", "highway", "dist", "lane", timestamp)


def deduplicate_points(reports: DataFrame) -> DataFrame:
    """Return one row per vehicle and timestamp, with its furthest position and ``exited`` flag."""
    dist, lane = unpack_int_pair(F.max(pack_int_pair(col("dist"), col("lane"))))
    return reports.groupBy(*VEHICLE_KEYS, "unix_time").agg(
        dist.alias("dist"), lane.alias("lane"), F.max(is_exit_notice()).alias("exited")
    )


def split_bursts(points: DataFrame, sample: DataFrame | None) -> DataFrame:
    """Split the skewed blocks detected in a small sample of reports, leaving the others intact.

    If any are split, the result has blocks assigned, for :func:`assign_track_blocks` to finalize.
    """
    split_points = split_dense_blocks(
        points, sample, look_back_s=MAX_HISTORY * SILENCE_S
    )
    return split_points if has_splits(split_points) else points


def split_dense_blocks(
    points: DataFrame, sample: DataFrame | None, **overlap_s: float
) -> DataFrame:
    """Assign points to time blocks with the given overlap and split any skewed blocks."""
    blocked = (
        points if "block" in points.columns else assign_time_blocks(points, **overlap_s)
    )
    if sample is None:
        return blocked
    return split_skewed_groups(
        blocked,
        assign_time_blocks(deduplicate_points(sample), **overlap_s),
        TRACK_BLOCK_KEYS,
        ["unix_time"],
    )


def assign_track_blocks(points: DataFrame, depth: int = 0) -> DataFrame:
    """Assign points to time blocks, with enough overlap for ``depth`` steps of lookback.

    Each split of a skewed block becomes a separate block. Block IDs increase with time.
    """
    if depth > MAX_HISTORY:
        raise ValueError(
            f"tracks are prepared for at most {MAX_HISTORY} steps of history"
        )
    if not has_splits(points):
        return assign_time_blocks(points, look_back_s=depth * SILENCE_S)
    required_points = (points if depth else points.filter("is_own")).withColumnRenamed(
        "is_own", "in_block"
    )
    return (
        lend_neighbours(required_points, TRACK_BLOCK_KEYS, ["unix_time"], depth)
        .withColumn("is_own", col("is_own") & col("in_block"))
        .withColumn("block", pack_int_pair(col("block"), col(SPLIT_COLUMN)))
        .drop("in_block", SPLIT_COLUMN)
    )


def with_history(points: DataFrame, depth: int) -> DataFrame:
    """Add ``block`` and lag columns for the vehicle's previous ``depth`` points.

    The point at lag k is in ``prev{k}_unix_time``, ``prev{k}_dist``, ``prev{k}_lane`` and
    ``prev{k}_exited``. These are null if it is missing or any gap since exceeds ``SILENCE_S``.
    """
    return (
        look_back(assign_track_blocks(points, depth), depth)
        .filter("is_own")
        .drop("is_own")
    )


def look_back(blocked: DataFrame, depth: int) -> DataFrame:
    """Add the lag columns of :func:`with_history` to points already assigned to blocks."""
    window = Window.partitionBy(*TRACK_BLOCK_KEYS, *pieces(blocked)).orderBy(
        "unix_time"
    )
    lag_cols = {}
    is_contiguous = lit(True)
    later_time = col("unix_time")
    for lag in range(1, depth + 1):
        earlier_time = F.lag("unix_time", lag).over(window)
        is_contiguous &= later_time - earlier_time <= SILENCE_S
        later_time = earlier_time
        for name in ("unix_time", "dist", "lane", "exited"):
            lag_cols[f"prev{lag}_{name}"] = when(
                is_contiguous, F.lag(name, lag).over(window)
            )
    return blocked.withColumns(lag_cols)


def step_speed_at_lag(lag: int) -> Column:
    """Return the speed of the step ending ``lag`` points earlier. Requires the lag columns."""
    start_prefix = f"prev{lag + 1}_"
    end_prefix = f"prev{lag}_" if lag else ""
    seconds = col(f"{end_prefix}unix_time") - col(f"{start_prefix}unix_time")
    return cells_between(f"{start_prefix}dist", f"{end_prefix}dist") / seconds


def steps(points: DataFrame, depth: int = 1) -> DataFrame:
    """Return one row per step, at its end point, with ``cells``, ``seconds`` and ``speed``."""
    cells = cells_between("prev1_dist", "dist")
    seconds = col("unix_time") - col("prev1_unix_time")
    return (
        with_history(points, depth)
        .filter(col("prev1_unix_time").isNotNull())
        .withColumns({"cells": cells, "seconds": seconds, "speed": cells / seconds})
    )


def with_road(rows: DataFrame, register: DataFrame, *properties: str) -> DataFrame:
    """Join the given highway properties, using ``DEFAULT_ROAD`` for unregistered highways."""
    joined = rows.join(register.select("highway", *properties), "highway", "left")
    return joined.withColumns(
        {name: coalesce(name, lit(DEFAULT_ROAD[name])) for name in properties}
    )
