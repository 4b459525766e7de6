"""Per-direction obstacle detection and estimation of traffic parameters.

A *scene* is one direction of a highway in one cycle of a run. Unlike the position reports, the
vehicle lists distinguish directions and include wrecks, which block other vehicles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    first,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lanewise.operators import flow, lanes
from lanewise.operators.directions import RUN_KEYS
from lanewise.operators.hotspots import pieces
from lanewise.operators.ordering import get_max_rows
from lanewise.operators.tracks import with_road

SCENE_KEYS = ("cycle_no", *RUN_KEYS, "direction")
SCENE_LANE_KEYS = (*SCENE_KEYS, "lane")
NUM_DIRECTIONS = 2

# A new vehicle can enter a lane only if all cells up to and including this dist are empty.
ENTRANCE_CELLS = 1


def entries(vehicle_lists: DataFrame) -> DataFrame:
    """Deduplicate by scene and plate. Collided vehicles are flagged ``is_wreck`` with speed 0."""
    is_wreck = col("collision_cycle").isNotNull()
    latest = get_max_rows(
        vehicle_lists,
        ["plate", *SCENE_KEYS],
        ["collision_cycle", "dist", "lane", "speed"],
    )
    return latest.select(
        *SCENE_KEYS,
        "plate",
        col("lane").cast("long"),
        col("dist").cast("long"),
        when(is_wreck, 0).otherwise(col("speed")).alias("speed"),
        is_wreck.alias("is_wreck"),
    )


def compute_lookahead(entries: DataFrame, register: DataFrame) -> DataFrame:
    """Compute each moving vehicle's flow speed, blocker and next move (go, swerve or brake).

    Each row is exploded into its own and adjacent lanes, but is an obstacle only in its own. One
    sort per lane then finds the nearest obstacle, and the copies stay in their scene's partition.
    """
    lane_offset = col("side")
    is_own_lane = col("side") == 0
    exploded = (
        with_road(flow.with_flow(entries, SCENE_KEYS), register, "lanes")
        .repartition(*SCENE_KEYS, *pieces(entries))
        .withColumn("side", explode(lit([-1, 0, 1])))
        .withColumn("lane", col("lane") + lane_offset)
        .filter(is_own_lane | _is_on_road(col("lane")))
        .withColumn("obstacle", when(is_own_lane, _obstacle()))
    )
    blocker = F.max(when(is_own_lane & _is_blocked(), col("nearest")))
    can_swerve = F.max(~is_own_lane & ~_is_blocked())
    next_move = (
        when(blocker.isNull(), "go").when(can_swerve, "swerve").otherwise("brake")
    )
    return (
        lanes.with_nearest_obstacle(exploded, SCENE_LANE_KEYS)
        .filter(~col("is_wreck"))
        .groupBy(*RUN_KEYS, "direction", "cycle_no", "plate", *pieces(entries))
        .agg(
            first("flow_speed").alias("flow_speed"),
            first("is_fast").alias("is_fast"),
            blocker["plate"].alias("blocker"),
            blocker["is_wreck"].alias("blocker_is_wreck"),
            next_move.alias("next_move"),
        )
        .drop(*pieces(entries))
    )


def estimate_event_probabilities(entries: DataFrame, register: DataFrame) -> DataFrame:
    """Estimate arrival, lane change and collision probabilities per registered highway.

    Each estimate is observed events divided by opportunities. An open entrance is an opportunity
    for an arrival. An unblocked vehicle that changes lane picks among three, including its own. A
    blocked vehicle collides with probability proportional to ``(speed / max_speed) ** 2``.
    """
    registered = entries.join(
        register.select("highway", "lanes", "max_speed"), "highway"
    )
    with_obstacles = lanes.with_nearest_obstacle(
        registered.withColumn("obstacle", _obstacle()), SCENE_LANE_KEYS
    )

    # Copy each entry into the previous cycle, where it provides that plate's next state.
    is_current = col("is_now")
    state_cols = {"lane": col("lane"), "is_wreck": col("is_wreck")}
    current_cols = {
        **state_cols,
        "dist": col("dist"),
        "speed": col("speed"),
        "is_blocked": _is_blocked(),
    }
    group_keys = [*RUN_KEYS, "lanes", "max_speed"]
    transitions = (
        with_obstacles.withColumn("is_now", explode(lit([True, False])))
        .withColumn(
            "cycle_no", col("cycle_no").cast("long") - (~is_current).cast("int")
        )
        .groupBy(*group_keys, "cycle_no", "direction", "plate")
        .agg(
            *(
                F.max(when(is_current, value)).alias(name)
                for name, value in current_cols.items()
            ),
            *(
                F.max(when(~is_current, value)).alias(f"next_{name}")
                for name, value in state_cols.items()
            ),
        )
    )

    lane = col("lane")
    next_lane = col("next_lane")
    is_move = ~col("is_wreck") & next_lane.isNotNull()
    is_unblocked = is_move & ~col("is_blocked")
    is_blocked = is_move & col("is_blocked")
    adjacent_lanes = sum(_is_on_road(lane + offset).cast("int") for offset in (-1, 1))
    metrics = {
        "arrivals": lane.isNull().cast("int"),
        "lane_changes": (is_unblocked & (lane != next_lane)).cast("int"),
        "lane_choices": when(is_unblocked, adjacent_lanes),
        "collisions": (is_blocked & col("next_is_wreck")).cast("int"),
        "exposure": when(is_blocked, try_divide("speed", "max_speed") ** 2),
    }
    totals = [zeroifnull(F.sum(name)).alias(name) for name in metrics]
    closed_lane = when((col("dist") <= ENTRANCE_CELLS) & _is_on_road(lane), lane)
    cycle_stats = (
        transitions.withColumns(metrics)
        .groupBy(*group_keys, "cycle_no")
        .agg(count_distinct("direction", closed_lane).alias("closed"), *totals)
    )

    # A run's first row here is the cycle before it began, and its last cycle has no successor.
    num_cycles = F.max("cycle_no") - F.min("cycle_no") - 1
    num_closed = F.sum("closed") - max_by("closed", "cycle_no")
    run_stats = cycle_stats.groupBy(*group_keys).agg(
        (NUM_DIRECTIONS * num_cycles * greatest("lanes", lit(0)) - num_closed).alias(
            "openings"
        ),
        min_by("arrivals", "cycle_no").alias("there_at_start"),
        *totals,
    )
    arrivals = F.sum("arrivals") - F.sum("there_at_start")
    return run_stats.groupBy("highway").agg(
        F.sum("openings").alias("openings"),
        arrivals.alias("arrivals"),
        try_divide(arrivals, F.sum("openings")).alias("new_vehicle_prob"),
        try_divide(3 * F.sum("lane_changes"), F.sum("lane_choices")).alias(
            "change_lane_prob"
        ),
        try_divide(F.sum("collisions"), F.sum("exposure")).alias("collision_prob"),
    )


def _obstacle() -> Column:
    return struct(*lanes.QUEUE_ORDER, "is_wreck")


def _is_blocked() -> Column:
    return (col("nearest.dist") <= col("dist") + col("speed")).eqNullSafe(True)


def _is_on_road(lane: Column) -> Column:
    return (lane >= 0) & (lane < col("lanes"))
