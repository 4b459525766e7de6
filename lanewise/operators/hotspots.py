"""Skew handling for groups that are still too large for one task after partitioning by time block.

Time blocks distribute a busy plate or highway across the cluster. They do not help when one sender
emits a burst of reports within seconds, or when very many plates are on one road at once. Such
skewed groups are detected in a small sample and range-partitioned at the sampled rows.

A split DataFrame has a ``piece`` column holding the split ID: 0 for unsplit groups, and 1 upwards
for skewed ones. Operators sort within ``pieces(rows)`` after replicating to each split the data it
needs from the others. The sample only affects how work is distributed, never the result.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    asc,
    col,
    collect_list,
    desc,
    explode,
    get,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from lanewise.operators.ordering import AggregateFn, get_top_k_rows
from lanewise.sources.scratch import materialize

SPLIT_COLUMN = "piece"

# Session config key for the row count at which a group is considered skewed.
MAX_GROUP_ROWS = "spark.lanewise.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 2_000_000

# Only check for skew if a third of the input would be enough to reach the threshold.
MIN_SAMPLED_MULTIPLE = 3

# A group is skewed if it has at least this many sampled rows. Each one becomes a split boundary.
MIN_SPLITS = 8


def sample_for_skew(
    rows: DataFrame, estimated_rows: float, weight: int = 1
) -> DataFrame | None:
    """Sample just enough rows to detect skewed groups, or return None if the input is small.

    ``weight`` is the relative cost of a row and lowers the skew threshold by that factor. The
    sample is materialized, so the input is scanned for it only once.
    """
    threshold = (
        int(rows.sparkSession.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))
        / weight
    )
    if estimated_rows < threshold * MIN_SAMPLED_MULTIPLE:
        return None
    fraction = min(1.0, MIN_SPLITS / threshold)
    num_partitions = math.ceil(estimated_rows * fraction / DEFAULT_MAX_GROUP_ROWS)
    return materialize(rows.sample(fraction, seed=0)).coalesce(num_partitions)


def split_skewed_groups(
    rows: DataFrame, sample: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the split ID as ``piece``, or return the input unchanged if the sample shows no skew.

    ``sample`` comes from :func:`sample_for_skew` on ``rows`` or a cheaper upstream DataFrame, and
    has the same key and order columns. The boundaries are materialized, so Spark knows their size
    and broadcasts them only if they are small. Rows in skewed groups are also materialized, because
    replication rereads them. All other rows pass through.
    """
    max_boundaries = sample.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if max_boundaries < MIN_SPLITS:
        return rows
    boundaries = materialize(
        sample.groupBy(*keys)
        .agg(sort_array(collect_list(struct(*order))).alias("cuts"))
        .filter(size("cuts") >= MIN_SPLITS)
    )

    # Binary search for the number of boundaries at or before the row, unrolled to stay in codegen.
    split_id = col(SPLIT_COLUMN)
    assigned = rows.join(boundaries, list(keys)).withColumn(SPLIT_COLUMN, lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        reaches_boundary = get("cuts", split_id + (2**bit - 1)) <= struct(*order)
        assigned = assigned.withColumn(
            SPLIT_COLUMN, split_id + when(reaches_boundary, 2**bit).otherwise(0)
        )
    skewed = materialize(
        assigned.select(*rows.columns, (split_id + 1).alias(SPLIT_COLUMN))
    )
    unsplit = rows.join(boundaries, list(keys), "left_anti").select(
        *rows.columns, lit(0).alias(SPLIT_COLUMN)
    )
    return unsplit.union(skewed)


def has_splits(rows: DataFrame) -> bool:
    """Return whether any of the DataFrame's groups were split."""
    return SPLIT_COLUMN in rows.columns


def pieces(rows: DataFrame) -> list[str]:
    """Return the extra partition keys needed to sort each split of a group independently."""
    return [SPLIT_COLUMN] if has_splits(rows) else []


def get_split_column(rows: DataFrame) -> Column | None:
    """Return the split ID as the block column for a running aggregate, or None without splits."""
    return col(SPLIT_COLUMN) if has_splits(rows) else None


def lend_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    depth: int,
    ahead: bool = False,
) -> DataFrame:
    """Replicate to each split its group's ``depth`` preceding rows, or following rows if ``ahead``.

    ``lag`` or ``lead`` within a split then gives the same result as over the whole group. Adds
    ``is_own``, which is false for the replicas.
    """
    if not (has_splits(rows) and depth):
        return _union_replicas(rows)
    boundary_order = [asc(name) if ahead else desc(name) for name in order]
    group_window = Window.partitionBy(*keys).orderBy(*boundary_order)
    target_splits = array(
        *(
            lag(SPLIT_COLUMN, offset).over(group_window)
            for offset in range(1, depth + 1)
        )
    )
    replicas = (
        get_top_k_rows(
            _filter_skewed_rows(rows), [*keys, SPLIT_COLUMN], boundary_order, depth
        )
        .withColumn("borrowers", array_compact(target_splits))
        .withColumn(
            SPLIT_COLUMN, explode(array_except("borrowers", array(SPLIT_COLUMN)))
        )
    )
    return _union_replicas(rows, replicas.select(*rows.columns))


def replicate_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    subgroup_keys: Sequence[str],
    aggregations: Mapping[str, AggregateFn],
) -> DataFrame:
    """Aggregate each skewed group by ``subgroup_keys`` and replicate the totals to all its splits.

    Use this when rows affect each other only through such totals, as a road's vehicles do through
    its cells. The totals replace the values of a skewed group's original rows, so those rows get
    null in the ``aggregations`` columns. Adds ``is_own``, which is false for the totals.
    """
    if not has_splits(rows):
        return _union_replicas(rows)
    totals = (
        _filter_skewed_rows(rows)
        .groupBy(*keys, *subgroup_keys)
        .agg(
            F.max(SPLIT_COLUMN).alias(SPLIT_COLUMN),
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()),
        )
        .withColumn(SPLIT_COLUMN, F.max(SPLIT_COLUMN).over(Window.partitionBy(*keys)))
        .withColumn(SPLIT_COLUMN, explode(sequence(lit(1), SPLIT_COLUMN)))
    )
    originals = rows.withColumns(
        {name: when(col(SPLIT_COLUMN) == 0, col(name)) for name in aggregations}
    )
    return _union_replicas(originals, totals)


def _filter_skewed_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(col(SPLIT_COLUMN) > 0)


def _union_replicas(
    originals: DataFrame, replicas: DataFrame | None = None
) -> DataFrame:
    rows = originals.withColumn("is_own", lit(True))
    if replicas is None:
        return rows
    return rows.unionByName(
        replicas.withColumn("is_own", lit(False)), allowMissingColumns=True
    )
