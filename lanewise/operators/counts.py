"""Exact and approximate distinct counts, volumes and percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from lanewise.functions.clock import bucket_index, floor_to
from lanewise.functions.road import is_exit_notice
from lanewise.operators.ordering import running, get_top_k_rows
from lanewise.rules import HOUR_S

# Relative standard error of the overall distinct counts.
DISTINCT_ERROR = 0.025

# A sketch has at most 2 ** SKETCH_BITS registers: 2 KB, with 1.6% standard error.
SKETCH_BITS = 12

# A percentile's rank error is at most the number of values divided by this.
PERCENTILE_ACCURACY = 2000


def estimate_distinct(col_name: str) -> Column:
    """Estimate a column's distinct count in fixed memory, regardless of row order or duplicates."""
    return approx_count_distinct(col_name, DISTINCT_ERROR)


def build_distinct_sketch(col_name: str) -> Column:
    """Build a mergeable HLL sketch. Values are hashed first because sketches skip empty strings."""
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), SKETCH_BITS
    )


def estimate_from_sketch(sketch: Column) -> Column:
    """Estimate a sketch's distinct count. The self-union makes it independent of input order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_percentiles(col_name: str, percents: Sequence[int]) -> list[Column]:
    """Return percentile aggregates (``p50``, ``p99``, ...) that share one mergeable summary."""
    values = percentile_approx(
        col_name, [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return [values[i].alias(f"p{percent}") for i, percent in enumerate(percents)]


def summarize_distinct_count(
    positions: DataFrame, col_name: str, output_col: str
) -> DataFrame:
    """Return one row with a column's approximate distinct count and its non-null count."""
    return positions.agg(
        estimate_distinct(col_name).alias(output_col),
        count(col_name).alias("counted_rows"),
    )


def compute_speed_percentiles(steps: DataFrame) -> DataFrame:
    """Compute the median, 85th and 99th percentile of speed per highway."""
    return steps.groupBy("highway").agg(
        count("*").alias("steps"), *approx_percentiles("speed", [50, 85, 99])
    )


def get_top_plates(positions: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` plates with the most rows.

    The counts are exact. Their aggregation is distributed across the cluster, whereas sufficiently
    accurate frequency sketches would all have to be merged in a single task.
    """
    with_plate = positions.filter(col("plate").isNotNull())
    counts = with_plate.groupBy("plate").agg(count("*").alias("reports"))
    order = [desc("reports"), asc("plate")]
    return get_top_k_rows(counts.orderBy(*order).limit(k), [], order, k)


def compute_cumulative_counts(positions: DataFrame, tick_s: int = 2) -> DataFrame:
    """Compute exact cumulative distinct counts of highways and plates per ``stored_at`` tick.

    Each value is counted in the tick where it first appears, and those counts are accumulated.
    """
    bucketed = positions.withColumn(
        "tick_s", floor_to(unix_seconds("stored_at"), tick_s)
    )

    def get_first_seen_events(col_name: str) -> DataFrame:
        first_seen = (
            bucketed.dropna(subset=col_name)
            .groupBy(col_name)
            .agg(F.min("tick_s").alias("tick_s"))
        )
        return first_seen.select("tick_s", lit(col_name).alias("kind"))

    events = bucketed.select("tick_s", lit("row").alias("kind"))
    kind = col("kind")
    tick_counts = (
        events.union(get_first_seen_events("highway"))
        .union(get_first_seen_events("plate"))
        .groupBy("tick_s")
        .agg(
            *(
                count_if(kind == name).alias(f"{name}s")
                for name in ("row", "highway", "plate")
            )
        )
    )
    aggregations = {"rows": F.sum, "highways": F.sum, "plates": F.sum}
    return running(
        tick_counts, [], ["tick_s"], bucket_index(col("tick_s"), HOUR_S), aggregations
    ).select(
        "tick_s",
        col("rows").alias("new_rows"),
        col("highways_so_far").alias("highways_count"),
        col("plates_so_far").alias("vehicle_count"),
    )


def roll_up_traffic(reports: DataFrame) -> DataFrame:
    """Roll up report counts and exact distinct plates at lane, hour, highway and overall grain.

    Reports are pre-aggregated per plate at the finest grain before being expanded to four grains.
    """
    dimensions = ["highway", "hour_start_s", "lane"]
    grains = {
        "lane": dimensions,
        "hour": dimensions[:2],
        "highway": dimensions[:1],
        "all": [],
    }
    pre_aggregated = (
        _with_hour(reports)
        .groupBy(*dimensions, "plate")
        .agg(count("*").alias("reports"), F.max(is_exit_notice()).alias("exited"))
    )
    return (
        _expand_grouping_sets(pre_aggregated, dimensions, grains)
        .groupBy("grain", *dimensions, "plate")
        .agg(F.sum("reports").alias("reports"), F.max("exited").alias("exited"))
        .groupBy("grain", *dimensions)
        .agg(
            F.sum("reports").alias("reports"),
            count("*").alias("vehicles"),
            count_if("exited").alias("exited_vehicles"),
        )
    )


def build_hourly_plate_sketches(reports: DataFrame) -> DataFrame:
    """Return the report count and a ``plates`` sketch per highway and hour."""
    return (
        _with_hour(reports)
        .groupBy("highway", "hour_start_s")
        .agg(
            count("*").alias("reports"), build_distinct_sketch("plate").alias("plates")
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct plates per highway-hour, highway, hour and overall."""
    dimensions = ["highway", "hour_start_s"]
    grains = {
        "highway_hour": dimensions,
        "highway": ["highway"],
        "hour": ["hour_start_s"],
        "all": [],
    }
    return (
        _expand_grouping_sets(sketches, dimensions, grains)
        .groupBy("grain", *dimensions)
        .agg(
            F.sum("reports").alias("reports"),
            estimate_from_sketch(hll_union_agg("plates")).alias("vehicles"),
        )
    )


def _with_hour(reports: DataFrame) -> DataFrame:
    return reports.withColumn("hour_start_s", floor_to(col("unix_time"), HOUR_S))


def _expand_grouping_sets(
    df: DataFrame, dimensions: Sequence[str], grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replicate each row per named grain, setting the dimensions outside that grain to null."""
    grain_structs = [
        struct(
            lit(grain).alias("grain"),
            *(
                when(lit(name in group_cols), col(name)).alias(name)
                for name in dimensions
            ),
        )
        for grain, group_cols in grains.items()
    ]
    return df.select(inline(array(*grain_structs)), *df.drop(*dimensions).columns)
