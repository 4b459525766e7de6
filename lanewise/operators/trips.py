"""Sessionize points into trips and compute trip metrics for highways and plates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from lanewise.functions.clock import bucket_index, floor_to
from lanewise.functions.road import cells_between, is_valid_plate
from lanewise.operators.ordering import (
    BLOCK_S,
    AggregateFn,
    merge_consecutive_spans,
    running,
)
from lanewise.operators.tracks import assign_track_blocks, with_road
from lanewise.rules import HOUR_S, SILENCE_S, VEHICLE_KEYS
from lanewise.sources.scratch import materialize

# Slot sizes in seconds of the time grids used to bucket the trip overlap join, finest first.
OVERLAP_GRIDS_S = (1 / 16, 1.0, 16.0, 256.0)


def build_trips(points: DataFrame) -> DataFrame:
    """Return one row per trip. A trip ends at an exit notice or a gap longer than ``SILENCE_S``."""
    return aggregate_trips(assign_track_blocks(points), {})


def aggregate_trips(
    blocked: DataFrame, extra_aggs: Mapping[str, AggregateFn]
) -> DataFrame:
    """Sessionize points with a ``block`` column into trips, applying ``extra_aggs`` per trip."""

    def is_same_trip(window: WindowSpec) -> Column:
        gap_s = col("start_time") - lag("end_time").over(window)
        return ~lag("exited").over(window) & (gap_s <= SILENCE_S)

    spans = blocked.withColumns(
        {
            "start_time": col("unix_time"),
            "end_time": col("unix_time"),
            "points": lit(1),
            "first_dist": col("dist"),
            "last_dist": col("dist"),
        }
    )
    base_aggs = {
        "points": F.sum,
        "first_dist": lambda name: min_by(name, "start_time"),
        "last_dist": lambda name: max_by(name, "end_time"),
    }
    merged = merge_consecutive_spans(
        spans, VEHICLE_KEYS, is_same_trip, {**base_aggs, "exited": F.max, **extra_aggs}
    )
    travelled = cells_between("first_dist", "last_dist").alias("travelled")
    return merged.select(
        "highway",
        "plate",
        "start_time",
        "end_time",
        *base_aggs,
        travelled,
        "exited",
        *extra_aggs
    )


def with_resumption(trips: DataFrame, register: DataFrame) -> DataFrame:
    """Add the road's ``cycle_seconds``, and ``resumed_time`` for trips that resume after a dropout.

    The vehicle's next trip is the same drive if there was no exit notice, and it starts at or past
    the last position, within the time needed to cross the road at one cell per cycle.
    """
    trip_start = struct("start_time", "first_dist")
    block = bucket_index(col("start_time"), BLOCK_S)
    next_trip = col("opening_before")
    gap_s = next_trip.start_time - col("end_time")
    is_resumed = (
        ~col("exited")
        & (next_trip.first_dist >= col("last_dist"))
        & (gap_s <= col("road_size") * col("cycle_seconds"))
    )
    return (
        materialize(trips)
        .withColumn("opening", trip_start)
        .transform(
            running,
            VEHICLE_KEYS,
            ["start_time"],
            block,
            {"opening": F.min},
            descending=True,
        )
        .transform(with_road, register, "road_size", "cycle_seconds")
        .withColumn("resumed_time", when(is_resumed, next_trip.start_time))
        .select(*trips.columns, "cycle_seconds", "resumed_time")
    )


def crossing_times(trips: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p95 of end-to-end times per highway and hour."""
    group_keys = ["highway", "hour_start_s"]
    starts_at_entrance = col("first_dist") <= col("max_speed")
    duration_counts = materialize(
        trips.join(register.select("highway", "max_speed"), "highway")
        .filter(col("exited") & (col("points") >= 2) & starts_at_entrance)
        .withColumn("hour_start_s", floor_to(col("start_time"), HOUR_S))
        .groupBy(*group_keys, (col("end_time") - col("start_time")).alias("duration"))
        .agg(count("*").alias("trips"))
    )
    duration = col("duration")
    cumulative_counts = running(
        duration_counts,
        group_keys,
        ["duration"],
        bucket_index(duration, 1),
        {"trips": F.sum},
    )

    def percentile(percent: int) -> Column:
        is_reached = col("trips_so_far") * 100 >= col("trips_overall") * percent
        return F.min(when(is_reached, duration))

    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("trips").alias("crossings"),
        (F.sum(duration * col("trips")) / F.sum("trips")).alias("mean_s"),
        percentile(50).alias("median_s"),
        percentile(95).alias("p95_s"),
    )


def find_transfers(trips: DataFrame, max_wait_s: float = HOUR_S) -> DataFrame:
    """Aggregate transfers (exiting one highway, then entering another) by origin and destination."""
    order_cols = ["start_time", "highway"]
    legs = materialize(
        trips.select("plate", *order_cols, "end_time", "exited")
    ).withColumn("leg", struct(*order_cols, "end_time", "exited"))
    # Leg structs sort in trip order, so the max over earlier legs is the plate's previous trip.
    paired = running(legs, ["plate"], order_cols, floor("start_time"), {"leg": F.max})
    prev_leg = col("leg_before")
    wait_s = col("start_time") - prev_leg.end_time
    return (
        paired.filter(prev_leg.exited & (prev_leg.highway != col("highway")))
        .filter(wait_s.between(0, max_wait_s))
        .groupBy(
            prev_leg.highway.alias("from_highway"), col("highway").alias("to_highway")
        )
        .agg(
            count("*").alias("transfers"),
            count_distinct("plate").alias("vehicles"),
            avg(wait_s).alias("mean_wait_s"),
        )
    )


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Find pairs of trips with the same valid plate that overlap in time on different highways.

    Two trips overlap exactly when the later one starts during the earlier. This is a bucketed range
    join: each trip is exploded into the slots it covers on the grid matching its duration, and each
    start is looked up once per grid. A plate's trips on one highway never overlap, so a slot holds
    few trips per highway, which avoids comparing all pairs of trips for a high-volume plate.
    """
    spans = materialize(
        trips.filter(is_valid_plate(col("plate"))).select(
            "plate", struct("highway", "start_time", "end_time").alias("trip")
        )
    )
    start = col("trip.start_time")
    end = col("trip.end_time")
    grid = col("grid")
    candidate_grids = [
        when(end - start <= slot_s, slot_s) for slot_s in OVERLAP_GRIDS_S
    ]
    bucketed_spans = (
        spans.withColumn("grid", coalesce(*candidate_grids, lit(OVERLAP_GRIDS_S[-1])))
        .withColumn("slot", explode(sequence(floor(start / grid), floor(end / grid))))
        .withColumnRenamed("trip", "earlier")
    )
    bucketed_starts = (
        spans.withColumn("grid", explode(lit(list(OVERLAP_GRIDS_S))))
        .withColumn("slot", floor(start / grid))
        .withColumnRenamed("trip", "later")
    )

    earlier, later = col("earlier"), col("later")
    is_ordered_pair = (later.start_time > earlier.start_time) | (
        later.highway > earlier.highway
    )
    trip_a = least(earlier, later)
    trip_b = greatest(earlier, later)
    return (
        bucketed_starts.join(bucketed_spans, ["plate", "grid", "slot"])
        .filter(later.start_time.between(earlier.start_time, earlier.end_time))
        .filter((later.highway != earlier.highway) & is_ordered_pair)
        .select(
            "plate",
            trip_a.highway.alias("highway_a"),
            trip_a.start_time.alias("start_a"),
            trip_b.highway.alias("highway_b"),
            trip_b.start_time.alias("start_b"),
            (least(earlier.end_time, later.end_time) - later.start_time).alias(
                "overlap_s"
            ),
        )
    )
