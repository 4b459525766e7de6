"""Pile-up detection: connected components of logged collisions that share vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, struct

from lanewise.operators.groups import connected_components, with_group_totals
from lanewise.operators.incidents import explode_collision_vehicles
from lanewise.operators.ordering import running
from lanewise.rules import SILENCE_S, VEHICLE_KEYS

SLOTS_PER_BLOCK = 4096


def find_pileups(collisions: DataFrame, max_gap_s: float = SILENCE_S) -> DataFrame:
    """Label each collision with its pile-up: the collisions connected to it by shared vehicles."""
    collision_id = col("collision_id")
    collision_vehicles = explode_collision_vehicles(collisions)
    edges = _build_shared_vehicle_edges(collision_vehicles, max_gap_s).union(
        collisions.select(collision_id, collision_id)
    )
    labels = connected_components(edges).withColumnRenamed("node", "collision_id")

    vehicles = (
        collision_vehicles.join(labels, "collision_id")
        .groupBy("component", "plate")
        .agg(F.min(collision_id).alias("collision_id"), lit(1).alias("vehicles"))
    )
    counts = labels.withColumns(
        {"pileup_id": collision_id, "entries": lit(1)}
    ).unionByName(vehicles, allowMissingColumns=True)
    aggs = {"pileup_id": F.min, "entries": F.sum, "vehicles": F.sum}
    totals = with_group_totals(counts, ["component"], "collision_id", aggs)
    return totals.filter(col("plate").isNull()).select(collision_id, *aggs)


def _build_shared_vehicle_edges(
    collision_vehicles: DataFrame, max_gap_s: float
) -> DataFrame:
    """Build O(n) edges with the same connectivity as linking all pairs within ``max_gap_s``.

    A vehicle's collisions in one time slot are all within the gap, so each links to the slot's
    minimum collision ID. A slot links to the vehicle's previous slot if its first collision is
    within ``max_gap_s`` of that slot's last.
    """
    time = col("unix_time")
    slot_keys = [*VEHICLE_KEYS, "slot"]
    # Use a power of two so that floating-point division is exact.
    slot_s = 2 ** (int(max_gap_s).bit_length() - 1)
    bucketed = collision_vehicles.filter(F.abs(time) < float("inf")).withColumns(
        {"slot": rint(time / slot_s), "hub": col("collision_id")}
    )
    intra_slot_edges = with_group_totals(
        bucketed, slot_keys, "collision_id", {"hub": F.min}
    )

    slot_summary = struct(
        F.max(time).alias("last"), F.min(time).alias("first"), F.min("hub").alias("hub")
    )
    slots = bucketed.groupBy(*slot_keys).agg(slot_summary.alias("ends"))
    block = rint(col("slot") / SLOTS_PER_BLOCK)
    inter_slot_edges = (
        running(slots, VEHICLE_KEYS, ["slot"], block, {"ends": F.max})
        .filter(col("ends.first") - col("ends_before.last") <= max_gap_s)
        .select("ends.hub", col("ends_before.hub").alias("previous_hub"))
    )
    edges = intra_slot_edges.select("hub", "collision_id").union(inter_slot_edges)
    return edges.toDF("a", "b")
