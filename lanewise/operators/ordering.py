"""Skew-resistant ordered operations that avoid sending all rows of a key to a single task.

A window partitioned only by vehicle or highway sorts that key's entire history in one task.
These operators split the sort range into blocks, process each block separately, and exchange only
a few rows between blocks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    first,
    row_number,
    sequence,
    when,
)

from lanewise.functions.clock import bucket_index

BLOCK_S = 512

AggregateFn = Callable[[str], Column]


def assign_time_blocks(
    rows: DataFrame, look_back_s: float = 0, look_ahead_s: float = 0
) -> DataFrame:
    """Bucket rows into blocks of ``unix_time``, replicating boundary rows to adjacent blocks.

    Adds ``block`` and ``is_own``, which is false on the replicas. A row's own block then contains
    every row up to ``look_back_s`` before it and ``look_ahead_s`` after it.
    """

    def block_at(offset_s: float) -> Column:
        return bucket_index(col("unix_time") + offset_s, BLOCK_S)

    # Pad by one second so floating-point error at a block boundary cannot drop a neighbouring row.
    first_block = block_at(-look_ahead_s - 1 if look_ahead_s else 0)
    last_block = block_at(look_back_s + 1 if look_back_s else 0)
    replicated = rows.withColumn("block", explode(sequence(first_block, last_block)))
    return replicated.withColumn("is_own", col("block") == block_at(0))


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None,
    folds: Mapping[str, AggregateFn],
    descending: bool = False,
) -> DataFrame:
    """Compute running aggregates per key, sorted by ``order``.

    For each column ``c`` in ``folds``, adds ``c_before`` (over the preceding rows), ``c_so_far``
    (including the current row) and ``c_overall``. Aggregates must be associative, like ``F.sum`` or
    ``F.max``. ``block`` must be non-decreasing in ``order``, and the order columns must not be
    null. Only one partial aggregate row per block is combined across a key's blocks. Pass
    ``block=None`` for groups known to be small.
    """
    direction = desc_nulls_first if descending else asc_nulls_first
    if block is None:
        key_window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return rows.withColumns(_running_aggregates(folds, key_window))

    bucketed = rows.withColumn("block", block)
    seed_rows = (
        bucketed.groupBy(*keys, "block")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in folds.items()))
        .transform(running, keys, ["block"], None, folds, descending)
        .withColumns({name: col(f"{name}_before") for name in folds})
        .select(*keys, "block", *folds, *(f"{name}_overall" for name in folds))
    )

    # A seed row has null order columns, so it sorts first and initializes its block's aggregates.
    block_window = Window.partitionBy(*keys, "block").orderBy(*map(direction, order))
    overall = {
        f"{name}_overall": first(f"{name}_overall").over(cumulative_frame(block_window))
        for name in folds
    }
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(_running_aggregates(folds, block_window) | overall)
        .filter(col(order[0]).isNotNull())
        .drop("block")
    )


def merge_consecutive_spans(
    spans: DataFrame,
    keys: Sequence[str],
    continues_previous: Callable[[WindowSpec], Column],
    folds: Mapping[str, AggregateFn],
) -> DataFrame:
    """Merge each key's consecutive time spans into maximal chains (gaps and islands).

    ``spans`` has ``block``, ``start_time``, ``end_time`` and the columns in ``folds``, whose
    aggregates must be associative. ``continues_previous`` takes a window spec and returns whether
    a span continues the preceding one. If a span is not continued by its successor, it must not be
    continued by any later span either.

    The first pass merges spans within each block. Only a block's first and last chains can extend
    into another block, so only those are merged across blocks in the second pass.
    """

    def merge_within_blocks(df: DataFrame) -> DataFrame:
        block_window = Window.partitionBy(*keys, "block").orderBy("start_time")
        return (
            df.withColumn("opens", ~continues_previous(block_window).eqNullSafe(True))
            .withColumn("chain", count_if("opens").over(cumulative_frame(block_window)))
            .groupBy(*keys, "block", "chain")
            .agg(
                F.min("start_time").alias("start_time"),
                F.max("end_time").alias("end_time"),
                *(agg_fn(name).alias(name) for name, agg_fn in folds.items()),
            )
        )

    last_chain = F.max("chain").over(Window.partitionBy(*keys, "block"))
    is_interior = col("chain").between(2, last_chain - 1)
    partial_chains = merge_within_blocks(spans).withColumn(
        "block", when(is_interior, col("block"))
    )
    return merge_within_blocks(partial_chains).drop("block", "chain")


def get_top_k_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, with their 1-based rank in ``place``.

    Spark also applies this limit before the shuffle, so a task emits at most ``k`` rows per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(col("place") <= k)


def get_max_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int = 1
) -> DataFrame:
    """Return the ``k`` rows per key with the largest ``order_by`` values."""
    return get_top_k_rows(rows, keys, [desc(name) for name in order_by], k).drop(
        "place"
    )


def get_min_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row per key with the smallest ``order_by`` values."""
    return get_top_k_rows(rows, keys, [asc(name) for name in order_by], 1).drop("place")


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the partition's first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame over the whole partition, reusing the sort of the window's other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _running_aggregates(
    folds: Mapping[str, AggregateFn], window: WindowSpec
) -> dict[str, Column]:
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "so_far": cumulative_frame(window),
        "overall": full_partition_frame(window),
    }
    return {
        f"{name}_{suffix}": agg_fn(name).over(frame)
        for name, agg_fn in folds.items()
        for suffix, frame in frames.items()
    }
