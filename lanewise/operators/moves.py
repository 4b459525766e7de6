"""Traffic metrics over steps, the moves between a vehicle's consecutive points."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from lanewise.config import DEFAULT_MOTION
from lanewise.functions.clock import bucket_index, floor_to
from lanewise.functions.road import (
    cells_between,
    clamp,
    is_plausible_speed,
    pack_int_pair,
    unpack_int_pair,
)
from lanewise.operators import tracks
from lanewise.operators.groups import find_components_with_size
from lanewise.operators.ordering import merge_consecutive_spans
from lanewise.rules import SEGMENT_CELLS, VEHICLE_KEYS

# A patch is a bucket of distance and time. It is slow if most of its steps are below CRAWL_SPEED.
PATCH_CELLS = 10
PATCH_S = 15
MIN_PATCH_STEPS = 3
CRAWL_SPEED = 0.75

# (slot, segment) offsets of a patch itself and the four of its eight neighbours that sort after it.
_FORWARD_NEIGHBOURS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def clamp_steps(points: DataFrame, register: DataFrame) -> DataFrame:
    """Return each step's speed and acceleration, both raw and clamped to its road's limits."""
    limits = ("min_speed", "max_speed", "min_acceleration", "max_acceleration")
    observed = tracks.with_road(
        tracks.steps(points, depth=2), register, *limits
    ).withColumns(
        {
            "raw_speed": col("cells"),
            "raw_acceleration": col("cells")
            - cells_between("prev2_dist", "prev1_dist"),
        }
    )
    clamped_columns = [
        clamp(col(f"raw_{name}"), col(f"min_{name}"), col(f"max_{name}"))
        .cast("int")
        .alias(name)
        for name in ("speed", "acceleration")
    ]
    return observed.select(
        "highway",
        "plate",
        "unix_time",
        "raw_speed",
        "raw_acceleration",
        *clamped_columns,
    )


def count_speed_limit_violations(steps: DataFrame, register: DataFrame) -> DataFrame:
    """Count the steps and plates over each registered highway's limit, in cells per cycle."""
    is_speeding = col("cells") * col("cycle_seconds") > col("speed_limit") * col(
        "seconds"
    )
    return (
        steps.join(
            register.select("highway", "speed_limit", "cycle_seconds"), "highway"
        )
        .groupBy("highway", "speed_limit")
        .agg(
            count("*").alias("steps"),
            count_if(is_speeding).alias("speeding_steps"),
            count_distinct(when(is_speeding, col("plate"))).alias("speeding_plates"),
        )
    )


def speeding_episodes(
    steps: DataFrame, max_speed: float = DEFAULT_MOTION.max_speed
) -> DataFrame:
    """Merge each vehicle's consecutive steps above ``max_speed`` into episodes."""
    spans = steps.filter(col("speed") > max_speed).withColumns(
        {
            "start_time": col("prev1_unix_time"),
            "end_time": col("unix_time"),
            "steps": lit(1),
            "top_speed": col("speed"),
        }
    )
    aggs = {"steps": F.sum, "cells": F.sum, "top_speed": F.max}
    episodes = merge_consecutive_spans(
        spans,
        VEHICLE_KEYS,
        lambda window: lag("end_time").over(window) == col("start_time"),
        aggs,
    )
    return episodes.select("highway", "plate", "start_time", "end_time", *aggs)


def lane_changes(steps: DataFrame) -> DataFrame:
    """Count lane-to-lane transitions per highway, with their share of the source lane's steps."""
    from_lane_window = Window.partitionBy("highway", "from_lane")
    return (
        _select_lane_transitions(steps)
        .groupBy("highway", "from_lane", "to_lane")
        .agg(count("*").alias("steps"), count_distinct("plate").alias("vehicles"))
        .withColumn("step_share", col("steps") / F.sum("steps").over(from_lane_window))
    )


def forecast_lane_shares(
    steps: DataFrame, register: DataFrame, moves_ahead: int = 20
) -> DataFrame:
    """Forecast each lane's traffic share after ``moves_ahead`` moves from a uniform distribution.

    Lane changes form a Markov chain per highway. Its transition matrix has at most ``lanes ** 2``
    entries regardless of traffic volume, so it is collected into one row and iterated there.
    """
    lanes = col("lanes")
    on_road = (least("from_lane", "to_lane") >= 0) & (
        greatest("from_lane", "to_lane") < lanes
    )
    probability = col("count") / F.sum("count").over(
        Window.partitionBy("highway", "from_lane")
    )
    transition_matrices = (
        _select_lane_transitions(steps)
        .join(register.select("highway", "lanes"), "highway")
        .filter(on_road)
        .groupBy("highway", "lanes", "from_lane", "to_lane")
        .count()
        .withColumn(
            "change", struct("from_lane", "to_lane", probability.alias("chance"))
        )
        .groupBy("highway", "lanes")
        .agg(sort_array(collect_list("change")).alias("changes"))
    )

    def apply_transitions(shares: Column, _move: Column) -> Column:
        def next_share(share: Column, lane: Column) -> Column:
            has_transitions = array_contains("changes.from_lane", lane)
            return aggregate(
                F.filter("changes", lambda change: change.to_lane == lane),
                when(has_transitions, 0.0).otherwise(share),
                lambda acc, change: acc + shares[change.from_lane] * change.chance,
            )

        return transform(shares, next_share)

    uniform_shares = array_repeat(1.0 / lanes, lanes)
    shares = aggregate(
        array_repeat(lit(0), moves_ahead), uniform_shares, apply_transitions
    )
    return transition_matrices.select(
        "highway", posexplode(shares).alias("lane", "lane_share")
    )


def segment_flow(steps: DataFrame, segment_cells: int = SEGMENT_CELLS) -> DataFrame:
    """Compute flow, density and mean speed per road segment and minute, using Edie's definitions.

    For a space-time region, flow is the total distance travelled divided by the region's area, and
    density is the total time spent divided by that area.
    """
    area = segment_cells * 60
    return (
        steps.filter(is_plausible_speed(col("speed")))
        .groupBy(
            "highway",
            bucket_index(col("dist"), segment_cells).cast("int").alias("segment_no"),
            floor_to(col("unix_time"), 60).alias("minute_start_s"),
        )
        .agg(
            count_distinct("plate").alias("vehicles"),
            (F.sum("cells") / area).alias("flow"),
            (F.sum("seconds") / area).alias("density"),
            (F.sum("cells") / F.sum("seconds")).alias("mean_speed"),
        )
    )


def aggregate_patches(steps: DataFrame) -> DataFrame:
    """Count ``steps`` and ``slow_steps`` per patch and add the ``is_slow`` flag."""
    step_count = col("steps")
    slow_count = col("slow_steps")
    return (
        steps.groupBy(
            "highway",
            bucket_index(col("dist"), PATCH_CELLS).cast("int").alias("segment_no"),
            bucket_index(col("unix_time"), PATCH_S).alias("slot_no"),
        )
        .agg(
            count("*").alias("steps"),
            count_if(col("speed") < CRAWL_SPEED).alias("slow_steps"),
        )
        .withColumn(
            "is_slow", (step_count >= MIN_PATCH_STEPS) & (slow_count * 2 > step_count)
        )
    )


def congestion_clusters(steps: DataFrame) -> DataFrame:
    """Label each slow patch with its jam, a connected component of adjacent slow patches."""
    slow_patches = aggregate_patches(steps).filter("is_slow")
    neighbour_ids = [
        pack_int_pair(col("slot_no") + slot_offset, col("segment_no") + segment_offset)
        for slot_offset, segment_offset in _FORWARD_NEIGHBOURS
    ]
    # Slow patches emit edges to their neighbours; a neighbour is also slow if it has a self-loop.
    edges = (
        slow_patches.select(
            "highway",
            neighbour_ids[0].alias("a"),
            explode(array(*neighbour_ids)).alias("b"),
        )
        .withColumn("caller", F.max("a").over(Window.partitionBy("b", "highway")))
        .filter(col("caller") == col("b"))
    )
    slot_no, segment_no = unpack_int_pair(col("node"))
    jam_slot, jam_segment = unpack_int_pair(col("least_node"))
    return find_components_with_size(edges, ["highway"]).select(
        "highway",
        slot_no.cast("long").alias("slot_no"),
        segment_no.alias("segment_no"),
        jam_slot.cast("long").alias("jam_slot"),
        jam_segment.alias("jam_segment"),
        col("size").alias("jam_patches"),
    )


def _select_lane_transitions(steps: DataFrame) -> DataFrame:
    return steps.select(
        *VEHICLE_KEYS,
        col("prev1_lane").alias("from_lane"),
        col("lane").alias("to_lane"),
    )
