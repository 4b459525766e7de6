"""Convoy detection: vehicles that travel close together in one lane, directly or transitively.

Two vehicles have an *encounter* in a cycle when they share a lane within ``MAX_GAP`` cells, and are
connected by an edge after ``MIN_MEETINGS`` encounters. Lanes are bucketed into the longest zones in
which every pair is within range, so a vehicle's partners are in its own zone or an adjacent one.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lead,
    lit,
    sequence,
    xxhash64,
)

from lanewise.functions.clock import bucket_index
from lanewise.functions.road import cells_between
from lanewise.operators import lanes
from lanewise.operators.groups import connected_components, find_components_with_size
from lanewise.operators.hotspots import split_skewed_groups, lend_neighbours, pieces
from lanewise.operators.lanes import ENTRY_KEYS, LANE_CYCLE_KEYS
from lanewise.operators.ordering import get_max_rows
from lanewise.rules import VEHICLE_KEYS
from lanewise.sources.scratch import keeps_only_result, materialize

MAX_GAP = 3
MIN_MEETINGS = 5

# Encounters are only enumerated where a zone and its two neighbours hold at most this many vehicles.
MAX_LISTED_CROWD = 64

# Keep merging components while each pass reduces their count to below this fraction.
MAX_SURVIVING_CLANS = 0.75

_PLATES_TRIED = 3
_ZONE = (*LANE_CYCLE_KEYS, "zone")
_PAIR = ("highway", "plate", "partner")


@keeps_only_result
def convoys(snapshot: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    """Return each vehicle in a convoy, with the convoy's minimum plate and size.

    The more expensive algorithm is only used for edges between vehicles that appear in a dense
    zone. Given a skew ``sample`` of the reports, a zone too large for one task is split before
    sorting.
    """
    entries = materialize(_assign_zones(snapshot))
    dense_zones = materialize(
        _count_nearby_vehicles(entries).filter(col("crowd") > MAX_LISTED_CROWD)
    )
    edges = _links(entries.join(dense_zones, list(_ZONE), "left_anti"), entries)
    if not dense_zones.isEmpty():
        dense_vehicles = (
            entries.join(dense_zones, list(_ZONE), "left_semi")
            .select(*VEHICLE_KEYS)
            .distinct()
        )
        edges = edges.union(
            _links_in_crowds(entries.join(dense_vehicles, list(VEHICLE_KEYS)), sample)
        )
    components = find_components_with_size(edges.toDF("highway", "a", "b"), ["highway"])
    return components.select("highway", "node", "least_node", "size").toDF(
        "highway", "plate", "convoy", "convoy_size"
    )


def _assign_zones(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        *ENTRY_KEYS, "lane", "dist", _zone_at_offset(0).alias("zone")
    )


def _count_nearby_vehicles(entries: DataFrame) -> DataFrame:
    """Count the vehicles in each zone and its two adjacent zones as ``crowd``."""
    adjacent_window = (
        Window.partitionBy(*LANE_CYCLE_KEYS).orderBy("zone").rangeBetween(-1, 1)
    )
    return (
        entries.groupBy(*_ZONE)
        .count()
        .withColumn("crowd", F.sum("count").over(adjacent_window))
    )


def _links(sparse_entries: DataFrame, entries: DataFrame) -> DataFrame:
    """Build edges from encounters in sparse zones. Complete for vehicles never in a dense zone."""
    encounters = (
        sparse_entries.withColumn("zone", explode(_neighbour_zones()))
        .join(_as_partners(entries), list(_ZONE))
        .filter(_is_within_max_gap() & (col("plate") != col("partner")))
    )
    return _get_frequent_pairs(encounters)


def _links_in_crowds(entries: DataFrame, sample: DataFrame | None) -> DataFrame:
    """Build enough edges to preserve connectivity, without an all-pairs join in dense zones.

    A long-lived cluster is first merged into a component using a few verified edges, and encounters
    within a component are never enumerated. Short-lived clusters are not searched at all: a
    qualifying pair must also have an encounter outside a vehicle's ``MIN_MEETINGS - 1`` densest
    cycles, so those cycles are only used to confirm candidates found elsewhere.
    """
    frequent_vehicles = (
        entries.groupBy(*VEHICLE_KEYS).count().filter(col("count") >= MIN_MEETINGS)
    )
    entries = materialize(
        entries.join(frequent_vehicles, list(VEHICLE_KEYS), "left_semi")
    )
    densest_entries = materialize(_get_densest_entries(entries))

    members = _with_components(entries, densest_entries, sample)
    probe_entries = members.join(densest_entries, list(ENTRY_KEYS), "left_anti")
    encounters = materialize(
        _find_cross_component_encounters(probe_entries, members).select(*_PAIR)
    )
    dense_encounters = _find_pair_encounters(
        encounters.distinct(), densest_entries, entries
    )
    component_edges = members.filter(col("plate") != col("clan")).select(
        "highway", "plate", "clan"
    )
    return _get_frequent_pairs(encounters.union(dense_encounters)).union(
        component_edges
    )


def _with_components(
    entries: DataFrame, dense_entries: DataFrame, sample: DataFrame | None
) -> DataFrame:
    """Add ``clan``, each vehicle's connected component over the verified edges.

    Each pass orders the vehicles in a zone randomly and checks each against the next few. This
    quickly merges densely connected vehicles, at a cost linear in the number of vehicles.
    """
    components = materialize(
        entries.select("highway", "plate", col("plate").alias("clan")).distinct()
    )
    count = components.count()
    for seed in itertools.count():
        verified_edges = _get_frequent_pairs(
            _find_pair_encounters(
                _sample_candidate_pairs(dense_entries, sample, seed), entries, entries
            )
        )
        edges = verified_edges.union(components).toDF("highway", "a", "b")
        components = connected_components(edges, ["highway"]).toDF(*components.columns)
        previous_count = count
        count = components.select("highway", "clan").distinct().count()
        if count >= MAX_SURVIVING_CLANS * previous_count:
            return materialize(entries.join(components, list(VEHICLE_KEYS)))


def _sample_candidate_pairs(
    dense_entries: DataFrame, sample: DataFrame | None, seed: int
) -> DataFrame:
    """Pair each entry's vehicle with the next few in its zone, in a seeded random order."""
    sort_hash = xxhash64("plate", "cycle_no", lit(seed))
    dense_entries = dense_entries.withColumn("draw", sort_hash)
    order = ["draw", "plate"]
    if sample is not None:
        sampled = _assign_zones(lanes.build_snapshot(sample)).withColumn(
            "draw", sort_hash
        )
        dense_entries = split_skewed_groups(dense_entries, sampled, _ZONE, order)
    zone_window = Window.partitionBy(*_ZONE, *pieces(dense_entries)).orderBy(*order)
    next_plates = [
        lead("plate", offset + 1).over(zone_window) for offset in range(_PLATES_TRIED)
    ]
    return (
        lend_neighbours(dense_entries, _ZONE, order, _PLATES_TRIED, ahead=True)
        .withColumn("following", array_compact(array(*next_plates)))
        .select("highway", "plate", explode("following").alias("partner"))
        .distinct()
    )


def _find_pair_encounters(
    pairs: DataFrame, probe_entries: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return one row per encounter of each pair, checking only the vehicle's ``probe_entries``."""
    return (
        pairs.join(probe_entries, list(VEHICLE_KEYS))
        .join(_as_partners(entries), [*LANE_CYCLE_KEYS, "partner"])
        .filter(_is_within_max_gap())
        .select(*_PAIR)
    )


def _get_densest_entries(entries: DataFrame) -> DataFrame:
    """Return each vehicle's ``MIN_MEETINGS - 1`` densest entries, too few to form an edge alone."""
    with_density = entries.join(_count_nearby_vehicles(entries), list(_ZONE))
    ranked = get_max_rows(
        with_density, VEHICLE_KEYS, ["crowd", "cycle_no"], MIN_MEETINGS - 1
    )
    return ranked.select(*entries.columns)


def _find_cross_component_encounters(
    probe_entries: DataFrame, members: DataFrame
) -> DataFrame:
    """Join to each zone's distinct components first, then only to members of other components."""
    partners = _as_partners(members).withColumnRenamed("clan", "partner_clan")
    return (
        probe_entries.withColumn("zone", explode(_neighbour_zones()))
        .join(partners.select(*_ZONE, "partner_clan").distinct(), list(_ZONE))
        .filter(col("clan") != col("partner_clan"))
        .join(partners, [*_ZONE, "partner_clan"])
        .filter(_is_within_max_gap())
    )


def _get_frequent_pairs(encounters: DataFrame) -> DataFrame:
    return (
        encounters.groupBy(*_PAIR)
        .count()
        .filter(col("count") >= MIN_MEETINGS)
        .drop("count")
    )


def _as_partners(entries: DataFrame) -> DataFrame:
    return entries.withColumnsRenamed({"plate": "partner", "dist": "partner_dist"})


def _is_within_max_gap() -> Column:
    return F.abs(cells_between("dist", "partner_dist")) <= MAX_GAP


def _neighbour_zones() -> Column:
    return sequence(_zone_at_offset(-MAX_GAP), _zone_at_offset(MAX_GAP))


def _zone_at_offset(cells_ahead: int) -> Column:
    return bucket_index(col("dist").cast("long") + cells_ahead, MAX_GAP + 1)
