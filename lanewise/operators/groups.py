"""Skew-tolerant connected components and group totals, even with a third of rows in one group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from lanewise.functions.kernels import coalesce_batches, find_local_roots
from lanewise.operators.ordering import AggregateFn
from lanewise.sources.scratch import keeps_only_result, materialize

NUM_SALT_BUCKETS = 1024
EDGES_PER_CHUNK = 1_000_000


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregations: Mapping[str, AggregateFn],
) -> DataFrame:
    """Replace each column in ``aggregations`` with its associative aggregate over the row's group.

    Groups are salted by ``salt_by``, so each task processes only part of a group. ``df`` is read
    twice, and its keys must not be null.
    """
    salted = df.withColumn("salt", pmod(xxhash64(salt_by), NUM_SALT_BUCKETS))
    group_window = Window.partitionBy(*keys)
    totals = (
        salted.groupBy(*keys, "salt")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, agg_fn in aggregations.items()
            }
        )
    )
    return salted.drop(*aggregations).join(totals, [*keys, "salt"]).drop("salt")


@keeps_only_result
def connected_components(
    edges: DataFrame, scope: Sequence[str] = (), edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label the nodes of undirected edges ``(*scope, a, b)`` as ``(*scope, node, component)``.

    Each scope is an independent graph, and a self-loop declares an isolated node.
    ``component`` is an arbitrary member of the component.

    Each pass contracts the local components of a bounded chunk of edges to single nodes. The
    remaining edges connect the roots assigned to the same node in different chunks. Roots are
    chosen by a reseeded hash in each pass, so a long chain shrinks geometrically regardless of node
    numbering. Once the edges fit into one chunk, the last pass needs no shuffle.
    """
    levels = []
    edges = materialize(edges.select(*scope, "a", "b"))
    while edges.count() > edges_per_chunk:
        node_roots = materialize(
            _contract_edges(edges, scope, len(levels), edges_per_chunk)
        )
        is_representative = col("root") == col("component")
        levels.append(node_roots.filter(is_representative).drop("root"))
        edges = (
            node_roots.filter(~is_representative)
            .select(*scope, "root", "component")
            .toDF(*scope, "a", "b")
        )

    final_roots = _find_local_roots(
        edges.coalesce(1), scope, len(levels), edges_per_chunk
    )
    labels = final_roots.withColumnRenamed("root", "component")
    for level in reversed(levels):
        parent_labels = materialize(labels).toDF(*scope, "component", "merged")
        labels = level.join(parent_labels, [*scope, "component"], "left").select(
            *scope, "node", coalesce("merged", "component").alias("component")
        )
    return labels


def find_components_with_size(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each node with the ``least_node`` and ``size`` of its component."""
    labels = connected_components(edges, scope).withColumns(
        {"least_node": col("node"), "size": lit(1)}
    )
    aggregations = {"least_node": F.min, "size": F.sum}
    return with_group_totals(labels, [*scope, "component"], "node", aggregations).drop(
        "component"
    )


def _contract_edges(
    edges: DataFrame, scope: Sequence[str], seed: int, edges_per_chunk: int
) -> DataFrame:
    """Return one row per node and local ``root``, with its representative root as ``component``."""
    # Sorting co-locates neighbours in a chunk and keeps chunk boundaries stable across task retries.
    sorted_edges = (
        edges.select(*scope, least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
        .repartitionByRange(*scope, "a", "b")
        .sortWithinPartitions(*scope, "a", "b")
    )
    node_roots = _find_local_roots(sorted_edges, scope, seed, edges_per_chunk)
    rank_window = Window.partitionBy(*scope, "node").orderBy(
        xxhash64("root", lit(seed)), "root"
    )
    return node_roots.withColumn(
        "component", first("root").over(rank_window)
    ).distinct()


def _find_local_roots(
    edges: DataFrame, scope: Sequence[str], seed: int, chunk_rows: int
) -> DataFrame:
    ranked = edges.withColumns(
        {f"rank_{endpoint}": xxhash64(endpoint, lit(seed)) for endpoint in "ab"}
    )
    return ranked.mapInArrow(
        lambda batches: (
            find_local_roots(chunk, scope)
            for chunk in coalesce_batches(batches, chunk_rows)
        ),
        edges.toDF(*scope, "node", "root").schema,
    )
