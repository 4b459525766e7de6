"""Correlate the incident log with traffic data: vehicles involved, locations and traffic impact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    sort_array,
    try_divide,
    unix_seconds,
    when,
)

from lanewise.functions.clock import bucket_index, is_near_valid_time
from lanewise.functions.road import is_plausible_speed
from lanewise.operators import presence, tracks
from lanewise.operators.hotspots import split_skewed_groups, get_split_column
from lanewise.operators.ordering import BLOCK_S, running
from lanewise.operators.trips import with_resumption
from lanewise.rules import CYCLE_S, DAY_S, SEGMENT_CELLS, SILENCE_S, VEHICLE_KEYS
from lanewise.sources.scratch import materialize


def explode_collision_vehicles(collisions: DataFrame) -> DataFrame:
    """Return one row per vehicle in each collision record, whether striking or struck."""
    plate = explode(array_compact(array("plate", "struck_plate"))).alias("plate")
    return collisions.select("collision_id", "highway", "unix_time", plate)


def with_crashes(
    trips: DataFrame, collisions: DataFrame, carried: Sequence[str]
) -> DataFrame:
    """Return each trip's key and ``carried`` columns with a ``crashed`` flag.

    A trip crashed if its vehicle is logged as striking another during the trip or within
    ``SILENCE_S`` after it. That interval is at least one time bucket long, so it covers one end of
    every bucket it overlaps, and the join only needs each bucket's first and last collision.
    """
    time = col("unix_time")
    start = col("start_time")
    end = col("end_time") + SILENCE_S
    crashes = (
        collisions.filter(is_near_valid_time(time, SILENCE_S))
        .groupBy(*VEHICLE_KEYS, bucket_index(time, SILENCE_S).alias("slot"))
        .agg(F.min(time).alias("first_crash"), F.max(time).alias("last_crash"))
    )
    has_crash = col("first_crash").between(start, end) | col("last_crash").between(
        start, end
    )
    buckets = sequence(bucket_index(start, SILENCE_S), bucket_index(end, SILENCE_S))
    return (
        trips.withColumn("slot", explode(buckets))
        .join(crashes, [*VEHICLE_KEYS, "slot"], "left")
        .groupBy(*VEHICLE_KEYS, "start_time", *carried)
        .agg(F.max(has_crash.eqNullSafe(True)).alias("crashed"))
    )


def unexplained_silences(
    trips: DataFrame, reports: DataFrame, collisions: DataFrame, register: DataFrame
) -> DataFrame:
    """Find trips that timed out with no matching collision logged for their vehicle.

    Trips that end within ``SILENCE_S`` of the latest report may still be active and are excluded.
    The rest are assigned the first matching ``cause``:

    - ``broken_clock``: the trip's timestamps are more than a day before any report was stored.
    - ``stray_point``: the trip has a single point.
    - ``feed_outage``: the whole highway stopped reporting within two cycles of the trip's end.
    - ``lost_contact``: the same drive resumed later.
    - ``likely_collision``: no other cause applies.
    """
    end = col("end_time")
    gap_start = col("gap_start")
    feed_gaps = materialize(presence.find_feed_gaps(reports))
    latest_report_time = feed_gaps.agg(F.max(gap_start)).scalar()
    first_arrival = reports.agg(unix_seconds(F.min("stored_at"))).scalar()

    # A highway's feed gaps start more than two buckets apart, so each bucket matches at most one.
    tolerance_s = 2 * CYCLE_S
    buckets = explode(
        sequence(
            bucket_index(gap_start - tolerance_s, tolerance_s),
            bucket_index(gap_start, tolerance_s),
        )
    )
    cause = (
        when(end < first_arrival - DAY_S, "broken_clock")
        .when(col("points") == 1, "stray_point")
        .when((gap_start - end).between(0, tolerance_s), "feed_outage")
        .when(col("resumed_time").isNotNull(), "lost_contact")
        .otherwise("likely_collision")
    )
    passthrough_cols = ["last_dist", "points", "cause"]
    return (
        with_resumption(trips, register)
        .filter(~col("exited") & (latest_report_time - end > SILENCE_S))
        .withColumn("slot", bucket_index(end, tolerance_s))
        .join(
            feed_gaps.select("highway", buckets.alias("slot"), gap_start),
            ["highway", "slot"],
            "left",
        )
        .withColumns({"start_time": end, "cause": cause})
        .transform(
            with_crashes, explode_collision_vehicles(collisions), passthrough_cols
        )
        .filter(~col("crashed"))
        .select(
            "highway", "plate", col("start_time").alias("last_time"), *passthrough_cols
        )
    )


def find_black_spots(collisions: DataFrame, steps: DataFrame) -> DataFrame:
    """Compare each road segment's crash count with that expected from its share of the traffic.

    Collision records are deduplicated by vehicles, time and location. ``risk_ratio`` is observed
    over expected crashes with add-one smoothing, so a single crash on a low-traffic segment does
    not dominate the ranking.
    """
    segment_no = (
        bucket_index(col("dist"), SEGMENT_CELLS).cast("int").alias("segment_no")
    )
    involved_plates = sort_array(array("plate", "struck_plate"))
    crashes = (
        collisions.filter(col("dist").isNotNull())
        .select("highway", segment_no, "unix_time", involved_plates)
        .distinct()
        .select("highway", "segment_no", lit(1).alias("crashes"), lit(0).alias("cells"))
    )
    traffic = steps.filter(is_plausible_speed(col("speed"))).select(
        "highway", segment_no, lit(0).alias("crashes"), "cells"
    )
    highway_window = Window.partitionBy("highway")
    traffic_share = try_divide(
        "cells_driven", F.sum("cells_driven").over(highway_window)
    )
    return (
        crashes.unionByName(traffic)
        .groupBy("highway", "segment_no")
        .agg(F.sum("crashes").alias("crashes"), F.sum("cells").alias("cells_driven"))
        .withColumn(
            "expected_crashes", traffic_share * F.sum("crashes").over(highway_window)
        )
        .withColumn("risk_ratio", (col("crashes") + 1) / (col("expected_crashes") + 1))
    )


def compute_collision_slowdowns(
    collisions: DataFrame,
    steps: DataFrame,
    sample: DataFrame | None = None,
    cells_behind: int = 30,
    span_s: int = SILENCE_S,
) -> DataFrame:
    """Compute the step count and mean speed just behind each collision, before and after it.

    Joining collisions to steps is avoided because on a busy road both concentrate in the same
    cells. Instead, each collision inserts three marker rows, at the bounds of its two intervals,
    into the timeline of each cell behind it. Interval sums are the differences between the running
    totals at the markers. Given a skew ``sample`` of the reports, oversized timelines are split.
    """
    time = col("unix_time")
    dist = col("dist").cast("long")
    marker = col("mark")
    timeline_keys = ["dist", "period", "highway"]
    periods = sequence(
        bucket_index(time - span_s, BLOCK_S), bucket_index(time + span_s, BLOCK_S)
    )
    markers = (
        collisions.filter(is_near_valid_time(time, span_s))
        .withColumn("period", explode(periods))
        .withColumn("dist", explode(sequence(dist - cells_behind, dist)))
        .withColumn("mark", explode(lit([-1, 0, 1])))
        .withColumn("unix_time", time + marker * span_s)
        .select(
            *timeline_keys, "unix_time", "collision_id", "mark", lit(0).alias("steps")
        )
    )
    period = bucket_index(time, BLOCK_S)
    traffic = (
        steps.filter(is_plausible_speed(col("speed")))
        .withColumn("period", period)
        .select(*timeline_keys, "unix_time", "speed", lit(1).alias("steps"))
    )
    # Markers have a step count of 0, so they sort before steps with the same timestamp.
    order = ["unix_time", "steps"]
    events = markers.unionByName(traffic, allowMissingColumns=True)
    if sample is not None:
        sampled_points = tracks.deduplicate_points(sample).withColumn("period", period)
        events = split_skewed_groups(
            events, sampled_points, timeline_keys, ["unix_time"]
        )
    aggregations = {"steps": F.sum, "speed": F.sum}
    totals = running(
        events, timeline_keys, order, get_split_column(events), aggregations
    )
    marker_totals = totals.filter(marker.isNotNull())

    def sum_between_markers(start: int, end: int, col_name: str) -> Column:
        endpoint_totals = [
            F.sum(when(marker == endpoint, col(f"{col_name}_so_far")))
            for endpoint in (start, end)
        ]
        return coalesce(endpoint_totals[1], lit(0)) - coalesce(
            endpoint_totals[0], lit(0)
        )

    steps_before = sum_between_markers(-1, 0, "steps")
    steps_after = sum_between_markers(0, 1, "steps")
    return (
        marker_totals.unionByName(
            collisions.select("collision_id"), allowMissingColumns=True
        )
        .groupBy("collision_id")
        .agg(
            steps_before.alias("steps_before"),
            steps_after.alias("steps_after"),
            try_divide(sum_between_markers(-1, 0, "speed"), steps_before).alias(
                "speed_before"
            ),
            try_divide(sum_between_markers(0, 1, "speed"), steps_after).alias(
                "speed_after"
            ),
        )
    )
