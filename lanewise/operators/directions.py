"""Reports built from a highway's vehicle lists, which arrive as one table per direction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from lanewise.operators.tracks import with_road

RUN_KEYS = ("run_id", "highway")

# Maximum number of vehicles for a cell to be classified as busy rather than jammed.
BUSY_CELL_LIMIT = 5


def union_directions(incoming: DataFrame, outgoing: DataFrame) -> DataFrame:
    """Union both vehicle lists, tagging each row with its ``direction``."""
    return incoming.select(lit("incoming").alias("direction"), "*").unionByName(
        outgoing.select(lit("outgoing").alias("direction"), "*")
    )


def compute_cell_occupancy(vehicle_lists: DataFrame) -> DataFrame:
    """Count distinct plates per occupied cell, cycle and direction, and assign a congestion band."""
    vehicles = col("vehicles")
    band = (
        when(vehicles > BUSY_CELL_LIMIT, "jam")
        .when(vehicles > 1, "busy")
        .otherwise("single")
    )
    return (
        vehicle_lists.groupBy(*RUN_KEYS, "cycle_no", "direction", "lane", "dist")
        .agg(count_distinct("plate").alias("vehicles"))
        .withColumn("band", band)
    )


def summarize_cycle_status(vehicle_lists: DataFrame) -> DataFrame:
    """Count the vehicles on the road per cycle, split into moving and collided."""
    return (
        vehicle_lists.groupBy(*RUN_KEYS, "cycle_no", "direction", "plate")
        .agg(F.max(col("collision_cycle").isNotNull()).alias("is_wreck"))
        .groupBy(*RUN_KEYS, "cycle_no")
        .agg(
            count("*").alias("vehicles"),
            count_if(~col("is_wreck")).alias("moving"),
            count_if("is_wreck").alias("collided"),
        )
    )


def compute_wreck_clearance(vehicle_lists: DataFrame, register: DataFrame) -> DataFrame:
    """Compute each wreck's clearance deadline and overdue cycles, based on its latest collision."""
    wreck_keys = [*RUN_KEYS, "direction", "plate"]
    wrecks = (
        vehicle_lists.filter(col("collision_cycle").isNotNull())
        .groupBy(*wreck_keys)
        .agg(
            F.min("collision_cycle").alias("first_collision"),
            F.max("collision_cycle").alias("last_collision"),
            F.max("cycle_no").alias("last_listed"),
        )
    )
    deadline_cycle = col("last_collision").cast("long") + col("collision_duration")
    return with_road(wrecks, register, "collision_duration").select(
        *wreck_keys,
        "first_collision",
        "last_collision",
        deadline_cycle.alias("last_allowed"),
        "last_listed",
        greatest(col("last_listed") - deadline_cycle, lit(0)).alias("overdue_cycles"),
    )


def lane_availability(vehicle_lists: DataFrame, register: DataFrame) -> DataFrame:
    """Measure the lane capacity lost to wrecks per run and direction.

    A lane is blocked in a cycle if it contains a wreck at any position. ``availability`` is the
    fraction of open lanes, over the cycles in which the direction had at least one vehicle.
    """
    lane = col("lane")
    lanes = col("lanes")
    blocked = col("blocked")
    is_blocking = col("collision_cycle").isNotNull() & (lane >= 0) & (lane < lanes)
    return (
        with_road(vehicle_lists, register, "lanes")
        .groupBy(*RUN_KEYS, "direction", "lanes", "cycle_no")
        .agg(count_distinct(when(is_blocking, lane)).alias("blocked"))
        .groupBy(*RUN_KEYS, "direction")
        .agg(
            count("*").alias("cycles"),
            count_if(blocked > 0).alias("hindered_cycles"),
            count_if((blocked > 0) & (blocked == lanes)).alias("closed_cycles"),
            (1 - try_divide(F.sum(blocked), F.sum(lanes))).alias("availability"),
        )
    )
