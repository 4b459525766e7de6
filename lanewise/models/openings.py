"""Motion, road and traffic features computed as of a trip's third point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from lanewise.functions.clock import bucket_index
from lanewise.functions.road import cells_between, clamp
from lanewise.operators import tracks
from lanewise.operators.moves import CRAWL_SPEED
from lanewise.operators.trips import aggregate_trips
from lanewise.rules import VEHICLE_KEYS

TRAFFIC_SLOT_S = 8

OPENING_FEATURES = (
    "first_pace",
    "second_pace",
    "log_time_left",
    "narrowness",
    "log_lane_load",
    "log_entry_load",
    "crawling_share",
)


def extract_opening_features(
    reports: DataFrame, points: DataFrame, highways: DataFrame
) -> DataFrame:
    """Compute ``third_time`` and the ``OPENING_FEATURES`` for trips with at least three points.

    Features are point-in-time correct: none depends on a report later than ``third_time``.
    """
    prev_bucket = bucket_index(col("third_time"), TRAFFIC_SLOT_S) - 1
    trips = _with_third_point(points).withColumn("slot", prev_bucket)
    enriched_trips = tracks.with_road(
        trips.join(_aggregate_traffic(reports), ["slot", "highway"], "left"),
        highways,
        "lanes",
        "road_size",
        "max_speed",
        "cycle_seconds",
    )
    lanes = greatest("lanes", lit(1))
    road_size = col("road_size")
    remaining_cells = clamp(cells_between("reached", "road_size"), lit(1), road_size)
    features = {
        "first_pace": _normalize_speed(col("first_speed")),
        "second_pace": _normalize_speed(col("second_speed")),
        "log_time_left": log1p(remaining_cells / top_speed()),
        "narrowness": 1 / lanes,
        "log_lane_load": log1p(zeroifnull("vehicles") / lanes),
        "log_entry_load": log1p(zeroifnull("near_entry") / lanes),
        "crawling_share": zeroifnull("crawling_share"),
    }
    return enriched_trips.withColumns(features)


def top_speed() -> Column:
    """Return the road's top speed in cells per second, clamped to be positive and finite for any input."""
    return clamp(
        zeroifnull(try_divide("max_speed", "cycle_seconds")), lit(0.01), lit(1000.0)
    )


def _normalize_speed(speed: Column) -> Column:
    return clamp(speed / top_speed(), lit(0.0), lit(1.0))


def _with_third_point(points: DataFrame) -> DataFrame:
    prev2_is_trip_start = col("prev3_unix_time").isNull() | col("prev3_exited")
    is_third_point = prev2_is_trip_start & ~col("prev2_exited") & ~col("prev1_exited")
    opening_columns = {
        "third_time": col("unix_time"),
        "first_speed": tracks.step_speed_at_lag(1),
        "second_speed": tracks.step_speed_at_lag(0),
        # The median of the three positions is robust to a single glitch.
        "reached": sort_array(array("dist", "prev1_dist", "prev2_dist"))[1],
    }
    annotated = tracks.with_history(points, depth=3).withColumns(
        {name: when(is_third_point, value) for name, value in opening_columns.items()}
    )
    return aggregate_trips(annotated, dict.fromkeys(opening_columns, F.max)).filter(
        col("points") >= 3
    )


def _aggregate_traffic(reports: DataFrame, entry_cells: int = 50) -> DataFrame:
    """Compute total and near-entry vehicle counts and the crawling share per highway and time bucket."""
    distance_cells = F.max("dist").cast("long") - F.min("dist")
    speed = try_divide(distance_cells, F.max("unix_time") - F.min("unix_time"))
    return (
        reports.groupBy(
            *VEHICLE_KEYS, bucket_index(col("unix_time"), TRAFFIC_SLOT_S).alias("slot")
        )
        .agg(speed.alias("speed"), F.min("dist").alias("dist"))
        .groupBy("slot", "highway")
        .agg(
            count("*").alias("vehicles"),
            count_if(col("dist") < entry_cells).alias("near_entry"),
            avg((col("speed") < CRAWL_SPEED).cast("int")).alias("crawling_share"),
        )
    )
