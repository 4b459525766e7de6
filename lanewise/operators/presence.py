"""Liveness detection: vehicle exits, silent vehicles and feed outages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, struct, when

from lanewise.functions.clock import bucket_index, format_duration, is_valid_time
from lanewise.functions.road import is_exit_notice
from lanewise.operators.ordering import running
from lanewise.rules import CYCLE_S, HOUR_S, SILENCE_S, VEHICLE_KEYS
from lanewise.sources.scratch import materialize

STATES = ("moving", "silent", "exited")

# A highway with no reports for more than five cycles either has an outage or is empty.
OUTAGE_S = 5 * CYCLE_S


def get_exit_notices(positions: DataFrame) -> DataFrame:
    """Return all stored exit notices; ``exit_time`` is null where the reported time is invalid."""
    time = col("unix_time")
    exit_time = when(is_valid_time(time), time).alias("exit_time")
    return positions.filter(is_exit_notice()).select(
        "object_id", "highway", "plate", exit_time, "lane", "dist"
    )


def ends_in_exit() -> Column:
    """Return an aggregate that is true if any report at the latest timestamp is an exit notice."""
    return F.max(when(is_exit_notice(), col("unix_time"))).eqNullSafe(
        F.max("unix_time")
    )


def last_report_aggregates() -> list[Column]:
    """Return aggregates for the ``last`` report's time and position, and whether it is an exit."""
    last_report = F.max(struct("unix_time", "dist", "lane"))
    return [last_report.alias("last"), ends_in_exit().alias("ends_in_exit")]


def classify_vehicle_states(
    reports: DataFrame, silence_s: float = SILENCE_S
) -> DataFrame:
    """Classify each vehicle as moving, silent or exited, as of the latest report of any vehicle."""
    state = (
        when(col("ends_in_exit"), "exited")
        .when(col("silent_s") > silence_s, "silent")
        .otherwise("moving")
    )
    vehicles = materialize(
        reports.groupBy(*VEHICLE_KEYS).agg(
            F.max("unix_time").alias("last_time"), *last_report_aggregates()
        )
    )
    as_of_time = vehicles.agg(F.max("last_time")).scalar()
    return (
        vehicles.withColumn("silent_s", as_of_time - col("last_time"))
        .withColumn("state", state)
        .select(
            "highway",
            "plate",
            "last_time",
            "last.lane",
            "last.dist",
            "silent_s",
            "state",
        )
    )


def silent_vehicles(states: DataFrame) -> DataFrame:
    """Return the vehicles that stopped reporting without leaving the road."""
    return states.filter(col("state") == "silent").drop("state")


def highway_status(states: DataFrame) -> DataFrame:
    """Count the vehicles in each state per highway."""
    return states.groupBy("highway").agg(
        count("*").alias("vehicles"),
        *(count_if(col("state") == name).alias(name) for name in STATES),
    )


def compute_observation_spans(reports: DataFrame) -> DataFrame:
    """Compute the time from each plate's first report to its last, in whole seconds and as text."""
    span_s = floor(F.max("unix_time") - F.min("unix_time"))
    return reports.groupBy("plate").agg(
        span_s.alias("span_s"), format_duration(span_s).alias("span_text")
    )


def feed_outages(reports: DataFrame, min_gap_s: int = OUTAGE_S) -> DataFrame:
    """Find gaps longer than ``min_gap_s`` between a highway's consecutive reports."""
    return find_feed_gaps(reports, min_gap_s).filter(col("gap_end").isNotNull())


def find_feed_gaps(reports: DataFrame, min_gap_s: int = OUTAGE_S) -> DataFrame:
    """Find each highway's outages, plus an open-ended gap after its last report.

    An outage cannot fit inside a slot of ``min_gap_s`` seconds, so each slot is pre-aggregated to
    its first and last timestamps before sorting.
    """
    time = col("unix_time")
    slot_summary = struct(
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        ends_in_exit().alias("ends_in_exit"),
    )
    slots = reports.groupBy(
        "highway", bucket_index(time, min_gap_s).alias("slot_no")
    ).agg(slot_summary.alias("slot"))
    hour = bucket_index(col("slot_no") * min_gap_s, HOUR_S)
    gap_start = col("slot.last_time")
    gap_end = col("slot_before.first_time")
    return (
        running(slots, ["highway"], ["slot_no"], hour, {"slot": F.min}, descending=True)
        .select(
            "highway",
            gap_start.alias("gap_start"),
            gap_end.alias("gap_end"),
            (gap_end - gap_start).alias("gap_s"),
            col("slot.ends_in_exit").alias("after_exit"),
        )
        .filter(col("gap_s").isNull() | (col("gap_s") > min_gap_s))
    )
