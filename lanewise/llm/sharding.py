"""Partitioning a corpus into shards while minimizing the size of the largest.

Groups of identical texts are laid out contiguously in digest order, which also randomizes them.
A binary search finds the minimum capacity at which a greedy pass packs them into the shards.

The full set of groups is never collected. The search first assumes the corpus can be split at any
byte, and fetches only the groups around its candidate split points. Each search thus gives a lower
bound, and the first whose split points all fall on known group boundaries is the exact optimum.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
)

from lanewise.llm.columns import null_to_empty, text_digest
from lanewise.llm.offsets import with_offsets
from lanewise.sources.scratch import materialize, scratch_scope

# Storage overhead per document: an id and a length, eight bytes each.
RECORD_OVERHEAD = 16

# Fetch radius around a split point, as a multiple of the average group size.
GROUPS_IN_REACH = 64


class Group(NamedTuple):
    """A group's byte range in the corpus and the number of rows that precede it."""

    start: int
    end: int
    rank: int


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Assign every row of ``docs (doc_id, text)`` to a shard, numbered from 0.

    Returns ``(doc_id, digest, size, text_crc32, shard, slot)``. ``size`` is the text's UTF-8 byte
    length plus 16, and ``slot`` is a contiguous zero-based row index within the shard.

    Identical texts share a shard, ordered by id. A group that exceeds the capacity gets its own
    shard, and the rest are balanced without it. No shard is empty unless there are fewer groups than
    shards. A null text is treated as empty. Null ids and duplicate rows are assigned slots as usual,
    and other columns are ignored. The result is independent of input order and partitioning.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    records = docs.select(
        "doc_id",
        text_digest("text").alias("digest"),
        (octet_length(null_to_empty("text")).cast("long") + RECORD_OVERHEAD).alias(
            "size"
        ),
        crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
    )
    record_ranges = with_offsets(
        records, ["digest", "doc_id"], col("size")
    ).withColumns({"start": col("offset"), "end": col("offset") + col("size")})
    with scratch_scope():
        group_aggs = F.min("start"), F.max("end"), F.min("rank")
        groups = (
            record_ranges.groupBy("digest")
            .agg(*group_aggs)
            .drop("digest")
            .toDF(*Group._fields)
        )
        groups = materialize(groups)
        num_groups, total_bytes = groups.agg(
            count("*"), coalesce(F.max("end"), lit(0))
        ).first()
        bin_bytes = total_bytes // num_shards + 1

        def fetch_groups_near(offsets: Sequence[int]) -> list[Group]:
            radius = GROUPS_IN_REACH * total_bytes // num_groups
            spans = {
                "low": [pos - radius for pos in offsets],
                "high": [pos + radius for pos in offsets],
            }
            nearby_groups = _range_join_spans(groups, spans, bin_bytes).select(
                *Group._fields
            )
            return [Group(*row) for row in nearby_groups.collect()]

        last_groups = [
            Group(*row) for row in groups.orderBy(desc("start")).take(num_shards)
        ]
        first_groups = find_minimax_boundaries(
            num_shards, last_groups[::-1], fetch_groups_near
        )

    bounds = [group.start for group in first_groups] + [total_bytes]
    spans = {
        "low": bounds[:-1],
        "high": bounds[1:],
        "shard": range(len(first_groups)),
        "first_rank": [group.rank for group in first_groups],
    }
    record_starts = record_ranges.withColumn("end", col("start") + 1)
    return _range_join_spans(record_starts, spans, bin_bytes).select(
        *records.columns,
        col("shard").cast("int"),
        (col("rank") - col("first_rank")).alias("slot"),
    )


def write_shards(docs: DataFrame, num_shards: int, path: str) -> DataFrame:
    """Write ``(doc_id, text, slot)`` to a new directory, partitioned by ``shard`` and sorted by slot.

    Returns the manifest ``(shard, rows, bytes)``.
    """
    assignments = assign_shards(docs, num_shards)
    texts = docs.select(
        text_digest("text").alias("digest"), null_to_empty("text").alias("text")
    )
    with scratch_scope():
        (
            assignments.join(materialize(texts.dropDuplicates(["digest"])), "digest")
            .select("doc_id", "text", "shard", "slot")
            .orderBy("shard", "slot")
            .write.partitionBy("shard")
            .parquet(path)
        )
    return assignments.groupBy("shard").agg(
        count("*").alias("rows"), F.sum("size").alias("bytes")
    )


def find_minimax_boundaries(
    num_shards: int,
    last_groups: Sequence[Group],
    fetch_groups_near: Callable[[Sequence[int]], Iterable[Group]],
) -> list[Group]:
    """Return the first group of each shard.

    ``last_groups`` holds the last ``num_shards`` groups of the corpus in order, or all if fewer exist.
    ``fetch_groups_near`` must return at least the groups that contain the given byte offsets.
    """
    if len(last_groups) < num_shards:
        return list(last_groups)
    total_bytes = last_groups[-1].end
    known_groups = sorted(last_groups)
    while True:
        capacity = bisect_left(
            range(total_bytes + 1),
            True,
            key=lambda size: _fill(known_groups, size, num_shards)[-1] >= total_bytes,
        )
        # Leave at least one group for each remaining shard.
        greedy_bounds = _fill(known_groups, capacity, num_shards)
        splits = [
            min(split, last.start) for split, last in zip(greedy_bounds, last_groups)
        ]
        if not (
            unresolved := [
                split for split in splits if _find_group_at(known_groups, split) is None
            ]
        ):
            return [_find_group_at(known_groups, split) for split in splits]
        known_groups = sorted({*known_groups, *fetch_groups_near(unresolved)})


def _fill(known_groups: list[Group], capacity: int, num_shards: int) -> list[int]:
    """Return shard boundaries from greedily filling each shard without splitting a known group."""
    bounds = [0]
    for _ in range(num_shards):
        end = bounds[-1] + capacity
        if group := _find_group_at(known_groups, end):
            end = group.start if group.start > bounds[-1] else group.end
        bounds.append(end)
    return bounds


def _find_group_at(groups: list[Group], offset: int) -> Group | None:
    index = bisect_right(groups, offset, key=lambda group: group.start)
    return groups[index - 1] if index and offset < groups[index - 1].end else None


def _range_join_spans(
    rows: DataFrame, spans: dict[str, Sequence[int]], bin_bytes: int
) -> DataFrame:
    """Join rows ``[start, end)`` to overlapping spans ``[low, high)``, once per shared bin.

    There is at most one span per shard. Binning by roughly the shard size makes this an equi-join.
    """

    def explode_bins(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        first, last = (
            expr(f"({bound}) div {bin_bytes}")
            for bound in (start_col, f"{end_col} - 1")
        )
        return df.withColumn("cell", explode(sequence(first, last)))

    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in spans.items()}
    )
    span_bins = explode_bins(rows.sparkSession.createDataFrame(table), "low", "high")
    overlaps = (col("start") < col("high")) & (col("low") < col("end"))
    return (
        explode_bins(rows, "start", "end")
        .join(broadcast(span_bins), "cell")
        .filter(overlaps)
    )
