"""Near-duplicate document clustering using Order MinHash and banded alignment.

Two texts match if they share an LSH bucket and alignment confirms their similarity. Clusters are
the connected components of the match graph. Aligning all pairs in a bucket is quadratic in its
size, so the same clusters are computed in three steps:

1. Deduplicate exact copies.
2. Salt buckets into blocks, and align only a maximum spanning forest of each block's candidate
   pairs. Every band is salted differently, so the blocks of a large cluster overlap and merge.
3. Exhaustively search buckets that still contain multiple clusters, tile by tile, for cross-cluster
   pairs. Members of a bucket's largest cluster are never compared with each other.

Parity bitmaps prune most pairs before their texts are joined in, with no false negatives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lanewise.functions.kernels import rebatch_by_group
from lanewise.llm import order_minhash
from lanewise.llm.batches import to_struct_array, slice_by_bytes, map_texts
from lanewise.llm.columns import null_to_empty, text_digest, with_struct_fields
from lanewise.llm.order_minhash import shingle_sequences
from lanewise.operators.groups import connected_components
from lanewise.sources.scratch import broadcast_if_small, keeps_only_result, materialize

PAIRS_PER_BATCH = 10_000

# The rows of one tile, as a mapping from column name to array.
Tile = dict[str, np.ndarray]


@dataclass(frozen=True)
class NearDuplicateParams:
    """Similarity and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum similarity for two texts to match.
        bands: Number of LSH buckets per text. With the defaults, a pair at the threshold has a
            1 in 40,000 chance of sharing no bucket.
        picks: Number of shingles hashed into each bucket key.
        block_rows: Approximate maximum number of bucket members on each side of a tile comparison.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 20
    picks: int = 4
    block_rows: int = 256


def assign_duplicate_clusters(
    docs: DataFrame, params: NearDuplicateParams = NearDuplicateParams()
) -> DataFrame:
    """Assign each row of ``docs (doc_id, text)`` to a near-duplicate cluster.

    Returns ``(doc_id, class_id, class_size, is_duplicate)``. ``class_id`` is the smallest ID in the
    cluster, and ``is_duplicate`` flags rows with any other ID.

    Case and whitespace differences are ignored. A text shorter than one shingle only matches texts
    with the same words, and null and empty texts form one cluster. Duplicate rows are preserved,
    ``class_id`` is null only if all IDs in the cluster are null, and other columns are ignored.
    """
    is_duplicate = ~col("doc_id").eqNullSafe(col("class_id"))
    return _cluster_documents(docs, params).select(
        "doc_id", "class_id", "class_size", is_duplicate.alias("is_duplicate")
    )


def drop_near_duplicates(
    docs: DataFrame, params: NearDuplicateParams = NearDuplicateParams()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest ID, preserving all columns.

    Rows without duplicates are not shuffled if the set of duplicated texts can be broadcast.
    """
    duplicates = _cluster_documents(docs, params).filter(col("class_size") > 1)
    digests = broadcast_if_small(materialize(duplicates.select("digest").distinct()))
    canonical = broadcast_if_small(
        materialize(
            duplicates.filter("is_keeper").select("digest", "class_id").distinct()
        )
    )
    digest = text_digest(docs["text"])
    is_canonical = (digest == canonical["digest"]) & docs["doc_id"].eqNullSafe(
        canonical["class_id"]
    )
    deduplicated = (
        docs.join(canonical, is_canonical, "left_semi")
        .select(digest.alias("digest"), struct("*").alias("row"))
        .dropDuplicates(["digest"])
        .select("row.*")
    )
    return docs.join(digests, digest == digests["digest"], "left_anti").union(
        deduplicated
    )


@keeps_only_result
def _cluster_documents(docs: DataFrame, params: NearDuplicateParams) -> DataFrame:
    """Return ``(doc_id, digest, class_id, class_size, is_keeper)`` for each input row."""
    docs = docs.select(
        "doc_id",
        text_digest("text").alias("digest"),
        null_to_empty("text").alias("text"),
    )
    buckets = map_texts(
        "text", lambda texts: _compute_lsh_buckets(texts, params), "array<bigint>"
    )
    sketches = materialize(docs.select("doc_id", "digest", buckets.alias("buckets")))

    labelled = _with_component(
        sketches.drop("buckets"), _find_text_components(docs, sketches, params)
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "digest")
    clusters = materialize(
        labelled.groupBy("component")
        .agg(F.min(sort_key).alias("eldest"), count("*").alias("class_size"))
        .filter(col("class_size") > 1)
    )
    return labelled.join(broadcast_if_small(clusters), "component", "left").select(
        "doc_id",
        "digest",
        coalesce("eldest.doc_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce(col("eldest") == sort_key, lit(True)).alias("is_keeper"),
    )


@keeps_only_result
def _find_text_components(
    docs: DataFrame, sketches: DataFrame, params: NearDuplicateParams
) -> DataFrame:
    """Return ``(node, component)`` for the digest of every text that matches another."""
    shared_buckets = _find_shared_buckets(sketches)
    candidate_digests = broadcast_if_small(
        materialize(shared_buckets.select("digest").distinct())
    )
    parity_col = map_texts(
        "text",
        lambda texts: _compute_parity_sketches(texts, params),
        "size INT, bitmap BINARY",
    )
    texts = materialize(
        with_struct_fields(
            docs.join(candidate_digests, "digest", "left_semi").dropDuplicates(
                ["digest"]
            ),
            parity_col,
        )
    )
    parity_sketches = texts.drop("text")

    blocks = shared_buckets.select(
        "digest", xxhash64("bucket", _block("members", params)).alias("tile")
    )
    forest_edges = _search_tiles(
        blocks.join(parity_sketches, "digest"), _max_spanning_forest, params
    )
    checked_pairs = _verify_pairs(forest_edges, texts, params)
    components = connected_components(checked_pairs.filter("is_link"))

    tiles = _build_cross_cluster_tiles(
        _with_component(shared_buckets, components), params
    )
    unchecked_pairs = _search_tiles(
        tiles.join(parity_sketches, "digest"), _find_cross_cluster_pairs, params
    ).join(checked_pairs, ["a", "b"], "left_anti")
    cross_edges = (
        _verify_pairs(unchecked_pairs, texts, params).filter("is_link").select("a", "b")
    )
    if cross_edges.isEmpty():
        return components
    return connected_components(cross_edges.union(components))


@keeps_only_result
def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, digest, members)`` for buckets with more than one distinct text."""
    texts = sketches.select("digest", "buckets").distinct()
    entries = texts.select(explode("buckets").alias("bucket"), "digest")
    sizes = entries.groupBy("bucket").agg(count("*").alias("members"))
    return entries.join(
        broadcast_if_small(materialize(sizes.filter("members > 1"))), "bucket"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``digest``, defaulting to the digest for unmatched texts."""
    labels = broadcast_if_small(components.withColumnRenamed("node", "digest"))
    labelled = df.join(labels, "digest", "left")
    return labelled.withColumn("component", coalesce("component", "digest"))


def _block_count(count_col: str, params: NearDuplicateParams) -> Column:
    return ceil(col(count_col) / params.block_rows)


def _block(count_col: str, params: NearDuplicateParams) -> Column:
    """Hash a member to one of the blocks for ``count_col`` rows, independently in each bucket."""
    return pmod(xxhash64("digest", "bucket"), _block_count(count_col, params))


def _build_cross_cluster_tiles(
    members: DataFrame, params: NearDuplicateParams
) -> DataFrame:
    """Build tiles that pair each probe with each member of its bucket exactly once.

    Probes are the members outside the bucket's largest cluster.
    """
    mixed_buckets = materialize(
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("probes"),
        )
        .filter("probes > 0")
    )
    members = members.join(broadcast_if_small(mixed_buckets), "bucket")

    def replicate_to_tiles(df: DataFrame, is_probe: bool) -> DataFrame:
        side, other_side = ("probes", "members") if is_probe else ("members", "probes")
        other_blocks = explode(sequence(lit(0), _block_count(other_side, params) - 1))
        blocks = {side: _block(side, params), other_side: col("block")}
        return df.withColumn("block", other_blocks).select(
            "digest",
            "component",
            xxhash64("bucket", blocks["probes"], blocks["members"]).alias("tile"),
            lit(is_probe).alias("is_probe"),
        )

    return replicate_to_tiles(members.filter("component != largest"), True).union(
        replicate_to_tiles(members, False)
    )


def _search_tiles(
    members: DataFrame,
    search_fn: Callable[[Tile, float], np.ndarray],
    params: NearDuplicateParams,
) -> DataFrame:
    """Apply ``search_fn`` to each tile and return the distinct digest pairs, with ``a < b``."""

    def iter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
        for batch in rebatch_by_group(batches, ["tile"], params.block_rows):
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.schema.names
            }
            starts = np.flatnonzero(np.diff(columns["tile"])) + 1
            for start, stop in pairwise([0, *starts, len(batch)]):
                tile = {name: values[start:stop] for name, values in columns.items()}
                yield from tile["digest"][search_fn(tile, params.threshold)].tolist()

    def iter_pair_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = iter_pairs(batches)
        while chunk := list(islice(pairs, PAIRS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(digests) for digests in zip(*map(sorted, chunk))], ["a", "b"]
            )

    tiles = members.repartition("tile").sortWithinPartitions("tile", "digest")
    return tiles.mapInArrow(iter_pair_batches, "a BINARY, b BINARY").distinct()


def _max_spanning_forest(tile: Tile, threshold: float) -> np.ndarray:
    """Return a maximum spanning forest of candidate matches as index pairs (Prim's algorithm)."""
    sketches = tile["size"], tile["bitmap"]
    upper_bounds = order_minhash.similarity_upper_bounds(*sketches, *sketches)
    edges = []
    best_weights = np.zeros(len(upper_bounds))
    parents = np.zeros(len(upper_bounds), dtype=np.int64)
    for _ in upper_bounds:
        node = best_weights.argmax()
        if best_weights[node] >= threshold:
            edges.append((parents[node], node))
        best_weights[node] = upper_bounds[:, node] = -1
        parents[upper_bounds[node] > best_weights] = node
        best_weights = np.maximum(best_weights, upper_bounds[node])
    return np.array(edges, dtype=np.int64).reshape(-1, 2)


def _find_cross_cluster_pairs(tile: Tile, threshold: float) -> np.ndarray:
    """Return the (probe, member) index pairs of all candidate matches across clusters."""
    probes = np.flatnonzero(tile["is_probe"])
    members = np.flatnonzero(~tile["is_probe"])
    sizes, bitmaps = tile["size"], tile["bitmap"]
    upper_bounds = order_minhash.similarity_upper_bounds(
        sizes[probes], bitmaps[probes], sizes[members], bitmaps[members]
    )
    rows, columns = np.nonzero(upper_bounds >= threshold)
    pairs = np.column_stack([probes[rows], members[columns]])
    return pairs[tile["component"][pairs[:, 0]] != tile["component"][pairs[:, 1]]]


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, params: NearDuplicateParams
) -> DataFrame:
    """Add ``is_link`` to digest pairs ``(a, b)``, true if they meet the similarity threshold."""

    @arrow_udf("boolean")
    def is_link(left: pa.Array, right: pa.Array) -> pa.Array:
        results = []
        for chunk in slice_by_bytes(left):
            sequences = (
                shingle_sequences(side[chunk], params.shingle_words)
                for side in (left, right)
            )
            results += [
                order_minhash.meets_similarity_threshold(*pair, params.threshold)
                for pair in zip(*sequences)
            ]
        return pa.array(results, pa.bool_())

    for join_key in "ab":
        pairs = pairs.join(
            texts.select("digest", "text").toDF(join_key, f"text_{join_key}"), join_key
        )
    return materialize(
        pairs.select("a", "b", is_link("text_a", "text_b").alias("is_link"))
    )


def _compute_lsh_buckets(texts: pa.Array, params: NearDuplicateParams) -> pa.Array:
    buckets = [
        order_minhash.order_minhash(shingles, params.bands, params.picks)
        for shingles in shingle_sequences(texts, params.shingle_words)
    ]
    return pa.array(buckets, pa.list_(pa.int64()))


def _compute_parity_sketches(texts: pa.Array, params: NearDuplicateParams) -> pa.Array:
    sequences = shingle_sequences(texts, params.shingle_words)
    return to_struct_array(
        size=pa.array(map(len, sequences), pa.int32()),
        bitmap=pa.array(map(order_minhash.parity_bitmap, sequences), pa.binary()),
    )
