"""Vehicle movement relative to other traffic on the same road, computed without pairwise joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    getbit,
    length,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from lanewise.functions.clock import bucket_index, floor_to
from lanewise.functions.kernels import rebatch_by_group, with_flow_speed
from lanewise.operators.hotspots import (
    MIN_SPLITS,
    split_skewed_groups,
    replicate_group_totals,
    pieces,
)
from lanewise.operators.lanes import ENTRY_KEYS, QUEUE_ORDER, ROAD_CYCLE_KEYS
from lanewise.operators.ordering import (
    get_min_rows,
    cumulative_frame,
    full_partition_frame,
)
from lanewise.rules import CYCLE_S, MAX_CYCLE_SPEED

ENTRIES_PER_CHUNK = 50_000
FAST_MARGIN = 1e-6

# Each occupied cell needs a weighted sum over all cells ahead, so on a long road it costs as much
# as sorting this many rows.
CELL_WEIGHT = 100

# Low-traffic roads are partitioned into periods of about one minute.
PERIOD_CYCLES = 32

# Skewed periods are inlined in the query plan. Above this limit, all roads are partitioned by cycle.
MAX_HOT_PERIODS = 10_000


def compute_flow_speeds(
    movements: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Return each entry's speed and the proximity-weighted mean speed at and ahead of it.

    A skew ``sample`` of the reports, taken with ``CELL_WEIGHT``, reduces the shuffle size.
    """
    entries = movements.filter(col("speed").isNotNull()).drop("unix_time", "lane")
    flow_speeds = with_flow(
        entries, ROAD_CYCLE_KEYS, shuffle_by=[_period_start(sample), "highway"]
    )
    return flow_speeds.select(*ENTRY_KEYS, "speed", "flow_speed", "is_fast")


def split_skewed_roads(
    entries: DataFrame,
    sample: DataFrame | None,
    road_keys: Sequence[str] = ROAD_CYCLE_KEYS,
) -> DataFrame:
    """Split roads with very many occupied cells or vehicles across multiple tasks.

    ``sample`` is a skew sample of the entries, taken with ``CELL_WEIGHT``. Each sampled cell is a
    split boundary; additional vehicles in a cell only add boundaries at the rate used for a sort.
    """
    if sample is None:
        return entries
    boundaries = get_min_rows(sample, [*road_keys, "dist"], ["plate"]).union(
        sample.sample(1 / CELL_WEIGHT, 0)
    )
    return split_skewed_groups(entries, boundaries, road_keys, QUEUE_ORDER)


def with_flow(
    entries: DataFrame,
    road_keys: Sequence[str],
    shuffle_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Add ``flow_speed`` and ``is_fast`` to entries with a ``dist`` and a ``speed`` on their road.

    The ``1 / (1 + gap ** 2)`` weighting is not a running sum, so a window function cannot compute
    it. It depends only on cells, so each split of a road evaluates its own cells against the road's
    per-cell totals. ``shuffle_by`` can partition the roads by any keys derived from ``road_keys``.
    """
    split_keys = [*road_keys, *pieces(entries)]
    with_measures = entries.withColumns({"vehicles": lit(1), "cells": col("speed")})
    with_totals = replicate_group_totals(
        with_measures, road_keys, ["dist"], {"vehicles": F.sum, "cells": F.sum}
    )
    flow_speeds = (
        with_totals.repartition(*(shuffle_by or road_keys), *pieces(entries))
        .sortWithinPartitions(*split_keys, "dist")
        .mapInArrow(
            lambda batches: (
                with_flow_speed(chunk, split_keys)
                for chunk in rebatch_by_group(batches, split_keys, ENTRIES_PER_CHUNK)
            ),
            f"{with_totals.schema.toDDL()}, flow_speed double",
        )
    )
    is_fast = col("speed") - col("flow_speed") > FAST_MARGIN
    return flow_speeds.select(*entries.columns, "flow_speed", is_fast.alias("is_fast"))


def overtakes(movements: DataFrame) -> DataFrame:
    """Count how often each vehicle overtook, or was overtaken, between consecutive cycles.

    The speeds in ``movements`` must span exactly one cycle. Overtakes are the inversions between a
    road's previous and current order. They are counted as in a merge sort: at each level, adjacent
    runs of the previous order are merged by current dist, and a running count gives the number of
    vehicles in the other run that each vehicle crossed. Each vehicle produces one row per level,
    which is logarithmic in the road's vehicle count regardless of how many it overtakes.
    """
    split_keys = [*ROAD_CYCLE_KEYS, *pieces(movements)]
    moves = movements.filter(col("speed").isNotNull()).select(
        *split_keys, "plate", (col("dist") - col("speed")).alias("was"), "dist"
    )
    moves = replicate_group_totals(
        moves.withColumn("vehicles", lit(1)),
        ROAD_CYCLE_KEYS,
        ["was", "dist"],
        {"vehicles": F.sum},
    )

    # Break ties in the previous position by treating the vehicle that pulls ahead as behind.
    rear_to_front = Window.partitionBy(*split_keys).orderBy("was", desc("dist"))
    front_to_rear = Window.partitionBy(*split_keys).orderBy(desc("was"), "dist")
    merge_levels = (
        moves.withColumn(
            "passes", col("dist") > F.min("dist").over(cumulative_frame(front_to_rear))
        )
        .withColumn(
            "is_passed",
            col("dist") < F.max("dist").over(cumulative_frame(rear_to_front)),
        )
        .filter(col("passes") | col("is_passed"))
        .withColumn("place", dense_rank().over(rear_to_front) - 1)
        .withColumn(
            "top_level",
            length(F.bin(F.max("place").over(full_partition_frame(rear_to_front)))) - 1,
        )
        .withColumn("level", explode(sequence(lit(0), "top_level")))
        .withColumn("was_ahead", getbit("place", "level") == 1)
        .withColumn("run_pair", expr("shiftright(place, level + 1)"))
    )

    merge_window = Window.partitionBy(*split_keys, "level", "run_pair").orderBy(
        "dist", "was_ahead"
    )
    was_ahead = col("was_ahead")
    front_count = F.sum(zeroifnull(when(was_ahead, col("vehicles"))))
    rear_count = F.sum(zeroifnull(when(~was_ahead, col("vehicles"))))
    overtakes_made = front_count.over(cumulative_frame(merge_window))
    times_overtaken = rear_count.over(
        full_partition_frame(merge_window)
    ) - rear_count.over(cumulative_frame(merge_window))
    return (
        merge_levels.withColumn("made", when(was_ahead, 0).otherwise(overtakes_made))
        .withColumn("suffered", when(was_ahead, times_overtaken).otherwise(0))
        .filter(col("is_own") & (col("made") + col("suffered") > 0))
        .groupBy("highway", "plate")
        .agg(
            F.sum("made").alias("passes_made"), F.sum("suffered").alias("times_passed")
        )
    )


def fit_speed_density(movements: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each cycle's mean speed on its vehicle count, per highway."""
    plausible_speed = when(col("speed").between(0, MAX_CYCLE_SPEED), col("speed"))
    cycle_stats = (
        movements.groupBy(*ROAD_CYCLE_KEYS)
        .agg(count("*").alias("vehicles"), avg(plausible_speed).alias("mean_speed"))
        .filter(col("mean_speed").isNotNull())
    )
    has_variance = F.min("vehicles") < F.max("vehicles")
    return cycle_stats.groupBy("highway").agg(
        count("*").alias("observations"),
        when(has_variance, regr_slope("mean_speed", "vehicles")).alias("slope"),
        when(has_variance, regr_intercept("mean_speed", "vehicles")).alias("intercept"),
    )


def _period_start(sample: DataFrame | None) -> Column:
    """Return the first cycle of an entry's period, for use as a shuffle key.

    A vehicle's consecutive entries differ by only a few bytes, so they compress well when
    co-located. In skewed periods, or without a sample, each cycle gets its own key.
    """
    cycle = col("cycle_no")
    if sample is None:
        return cycle
    start = floor_to(cycle, PERIOD_CYCLES)
    period_key = xxhash64("highway", start)
    sampled = sample.withColumn("cycle_no", bucket_index(col("unix_time"), CYCLE_S))
    skewed_counts = (
        sampled.groupBy(period_key).count().filter(col("count") >= MIN_SPLITS)
    )
    skewed_periods = [key for key, _ in skewed_counts.take(MAX_HOT_PERIODS + 1)]
    if len(skewed_periods) > MAX_HOT_PERIODS:
        return cycle
    return when(period_key.isin(skewed_periods), cycle).otherwise(start)
