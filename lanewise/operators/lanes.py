"""Per-cycle road snapshots, with leader, blocker and free-lane detection.

The snapshot has one row per vehicle and cycle. Windows are partitioned by cycle, highway and lane,
so partition size depends on the number of concurrent vehicles, not on the length of the history.
If a partition is still too large, :func:`split_dense_roads` splits it into ranges of the road.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from lanewise.functions.clock import bucket_index
from lanewise.functions.road import cells_between, clamp
from lanewise.operators.hotspots import (
    split_skewed_groups,
    lend_neighbours,
    replicate_group_totals,
    get_split_column,
    pieces,
)
from lanewise.operators.ordering import (
    AggregateFn,
    get_max_rows,
    assign_time_blocks,
    running,
)
from lanewise.operators.tracks import with_road
from lanewise.rules import CYCLE_S, MAX_CYCLE_SPEED, ON_ROAD

ENTRY_KEYS = ("highway", "cycle_no", "plate")
ROAD_CYCLE_KEYS = ("cycle_no", "highway")
LANE_CYCLE_KEYS = (*ROAD_CYCLE_KEYS, "lane")

# Highway comes first: rows enter the next shuffle sorted by these keys, and the repeated highway
# name compresses better when a highway's rows are adjacent.
ROAD_VEHICLE_KEYS = ("highway", "plate")

# Sort order of the vehicles in a lane, from rear to front.
QUEUE_ORDER = ("dist", "plate")

# The speed calculation tolerates at most one missing report.
MAX_SPEED_CYCLES = 2

# The time to collision below which traffic studies commonly count a conflict.
NEAR_MISS_S = 1.5


def build_snapshot(reports: DataFrame) -> DataFrame:
    """Return the latest on-road report per vehicle and cycle."""
    on_road = reports.filter(col("in_lane") == ON_ROAD).select(
        "highway",
        bucket_index(col("unix_time"), CYCLE_S).alias("cycle_no"),
        "plate",
        "unix_time",
        "lane",
        "dist",
    )
    return get_max_rows(
        on_road, [*ROAD_VEHICLE_KEYS, "cycle_no"], ["unix_time", "dist", "lane"]
    )


def with_speed(snapshot: DataFrame, max_cycles: int = MAX_SPEED_CYCLES) -> DataFrame:
    """Add ``speed``: cells moved since the vehicle's previous row, if within ``max_cycles``."""
    vehicle_window = Window.partitionBy(*ROAD_VEHICLE_KEYS, "block").orderBy("cycle_no")
    is_recent = col("cycle_no") - lag("cycle_no").over(vehicle_window) <= max_cycles
    cells_moved = col("dist").cast("long") - lag("dist").over(vehicle_window)
    return (
        assign_time_blocks(snapshot, look_back_s=(max_cycles + 1) * CYCLE_S)
        .withColumn("speed", when(is_recent, cells_moved))
        .filter("is_own")
        .drop("block", "is_own")
    )


def split_dense_roads(snapshot: DataFrame, sample: DataFrame | None) -> DataFrame:
    """Split roads that are too large for one task, as estimated from a small sample of reports."""
    if sample is None:
        return snapshot
    return split_skewed_groups(
        snapshot, build_snapshot(sample), ROAD_CYCLE_KEYS, QUEUE_ORDER
    )


def with_next_vehicle(
    df: DataFrame, lane_keys: Sequence[str], *columns: str
) -> DataFrame:
    """Add ``columns`` from the next vehicle ahead in the same lane, prefixed with ``next_``."""
    lane_window = Window.partitionBy(*lane_keys, *pieces(df)).orderBy(*QUEUE_ORDER)
    return (
        lend_neighbours(df, lane_keys, QUEUE_ORDER, depth=1, ahead=True)
        .withColumns({f"next_{name}": lead(name).over(lane_window) for name in columns})
        .filter("is_own")
        .drop("is_own", *pieces(df))
    )


def compute_leader_gaps(snapshot: DataFrame) -> DataFrame:
    """Return each vehicle's leader and the gap to it in cells; null for a lane's front vehicle."""
    return with_next_vehicle(snapshot, LANE_CYCLE_KEYS, "plate", "dist").select(
        *ENTRY_KEYS,
        "lane",
        "dist",
        col("next_plate").alias("leader"),
        cells_between("dist", "next_dist").alias("gap"),
    )


def near_misses(speeds: DataFrame, max_seconds: float = NEAR_MISS_S) -> DataFrame:
    """Find vehicles that would hit their leader within ``max_seconds`` at their current speeds."""
    gap = cells_between("dist", "next_dist")
    closing_speed = col("speed") - col("next_speed")
    time_to_collision_s = try_divide(gap * CYCLE_S, closing_speed)
    return (
        with_next_vehicle(speeds, LANE_CYCLE_KEYS, "plate", "dist", "speed")
        .filter((col("speed") <= MAX_CYCLE_SPEED) & (col("next_speed") >= 0))
        .filter((time_to_collision_s > 0) & (time_to_collision_s <= max_seconds))
        .select(
            *ENTRY_KEYS,
            "lane",
            "dist",
            col("next_plate").alias("leader"),
            closing_speed.alias("closing_speed"),
            time_to_collision_s.alias("time_to_collision_s"),
        )
    )


def find_blockers(speeds: DataFrame) -> DataFrame:
    """Find vehicles that would reach another in their lane next cycle, with the nearest blocker."""
    return (
        with_nearest_obstacle(speeds.withColumn("obstacle", struct(*QUEUE_ORDER)))
        .withColumns(
            {"blocker": col("nearest.plate"), "blocker_dist": col("nearest.dist")}
        )
        .filter(col("blocker_dist") <= _projected_cell())
        .select(*ENTRY_KEYS, "lane", "dist", "speed", "blocker", "blocker_dist")
    )


def free_lanes(speeds: DataFrame, register: DataFrame) -> DataFrame:
    """Find the current or adjacent lanes in which each vehicle's next move is unobstructed.

    Each row is exploded into its candidate lanes and its current lane. One sort per lane then
    finds the nearest occupied cell ahead of every row, avoiding a self-join. Rows are repartitioned
    by road before the explode, so the copies are never shuffled.
    """
    lane = col("lane")
    candidates = array(
        *(clamp(lane + offset, lit(0), _last_lane()) for offset in (-1, 0, 1))
    )
    exploded = (
        with_road(speeds, register, "lanes")
        .repartition(*ROAD_CYCLE_KEYS, *pieces(speeds))
        .withColumn("lane", lane.cast("long"))
        .withColumns({"own_lane": lane, "candidates": candidates})
        .withColumn("lane", explode(array_union("candidates", array("own_lane"))))
        .select(
            *ENTRY_KEYS,
            *pieces(speeds),
            lane.cast("int"),
            "dist",
            _projected_cell().alias("wanted"),
            when(lane == col("own_lane"), col("dist")).alias("obstacle"),
            array_contains("candidates", lane).alias("is_candidate"),
        )
    )
    is_free = col("nearest").isNull() | (col("nearest") > col("wanted"))
    return (
        with_nearest_obstacle(exploded)
        .filter(col("is_candidate") & is_free)
        .select(*ENTRY_KEYS, lane.alias("free_lane"))
    )


def find_open_entry_lanes(
    snapshot: DataFrame, register: DataFrame, clearance: int = 1
) -> DataFrame:
    """Find the lanes of each road and cycle with no vehicle at ``dist <= clearance``."""
    blocks_entry = (col("dist") <= clearance) & col("lane").between(0, _last_lane())
    roads = (
        with_road(snapshot, register, "lanes")
        .filter(col("lanes") > 0)
        .select(
            *ROAD_CYCLE_KEYS, "lanes", when(blocks_entry, col("lane")).alias("closed")
        )
        .distinct()
        .groupBy(*ROAD_CYCLE_KEYS, "lanes")
        .agg(collect_list("closed").alias("closed"))
    )
    open_lanes = array_except(sequence(lit(0), col("lanes") - 1), "closed")
    return roads.select("highway", "cycle_no", explode(open_lanes).alias("lane"))


def find_braking_chains(speeds: DataFrame) -> DataFrame:
    """Find vehicles that must brake next cycle, with their furthest allowed cell and chain depth.

    Each vehicle must stay one cell behind its leader's allowed cell. Unrolling this recurrence,
    the ``i``-th vehicle from the front may reach ``min(wanted[j] + j for j <= i) - i``, and the
    last ``j`` attaining the minimum is the head of its chain. A running minimum therefore resolves
    chains of any length.
    """

    def accumulate_from_front(
        df: DataFrame, aggs: Mapping[str, AggregateFn]
    ) -> DataFrame:
        return running(
            df,
            LANE_CYCLE_KEYS,
            QUEUE_ORDER,
            get_split_column(df),
            aggs,
            descending=True,
        )

    rank = col("vehicles_so_far")
    head = struct((col("wanted") + rank).alias("reach"), (-rank).alias("minus_place"))
    return (
        speeds.withColumns({"wanted": _projected_cell(), "vehicles": lit(1)})
        .transform(accumulate_from_front, {"vehicles": F.sum})
        .withColumn("head", head)
        .transform(accumulate_from_front, {"head": F.min})
        .withColumn("allowed", col("head_so_far.reach") - rank)
        .withColumn("chain_depth", col("head_so_far.minus_place") + rank)
        .filter(col("chain_depth") > 0)
        .select(*ENTRY_KEYS, "lane", "wanted", "allowed", "chain_depth")
    )


def with_nearest_obstacle(
    df: DataFrame, lane_keys: Sequence[str] = LANE_CYCLE_KEYS
) -> DataFrame:
    """Add ``nearest``, the minimum ``obstacle`` among the rows strictly ahead in the lane.

    The lane is sorted from the front because an expanding window frame is evaluated in one pass.
    """
    lane_window = Window.partitionBy(*lane_keys, *pieces(df)).orderBy(
        col("dist").cast("long").desc()
    )
    nearest = F.min("obstacle").over(
        lane_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        replicate_group_totals(df, lane_keys, ["dist"], {"obstacle": F.min})
        .withColumn("nearest", nearest)
        .filter("is_own")
    )


def _projected_cell() -> Column:
    """Return the cell a vehicle would reach next cycle, treating a null speed as zero."""
    return col("dist") + coalesce("speed", lit(0))


def _last_lane() -> Column:
    return col("lanes").cast("long") - 1
