"""Tests for shard assignment against an exhaustive search over shard boundaries."""

import itertools
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanewise.llm import sharding
from lanewise.llm.sharding import (
    Group,
    assign_shards,
    find_minimax_boundaries,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    property_test_settings,
    generate_text,
)


def reference_min_max_shard_size(sizes, num_shards):
    offsets = [0, *itertools.accumulate(sizes)]
    minimax_sizes = offsets
    for _ in range(num_shards - 1):
        minimax_sizes = [
            min(
                max(minimax_sizes[split], end - offsets[split])
                for split in range(i + 1)
            )
            for i, end in enumerate(offsets)
        ]
    return minimax_sizes[-1]


@property_test_settings
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 200), min_size=1, max_size=40),
    st.integers(1, 8),
)
def test_boundaries_are_optimal_with_lazily_fetched_groups(sizes, num_shards):
    offsets = [0, *itertools.accumulate(sizes)]
    groups = [
        Group(*span, rank) for rank, span in enumerate(itertools.pairwise(offsets))
    ]

    def fetch_groups(positions):
        return [
            group
            for group in groups
            if any(group.start <= pos < group.end for pos in positions)
        ]

    starts = [
        group.start
        for group in find_minimax_boundaries(
            num_shards, groups[-num_shards:], fetch_groups
        )
    ]
    shard_sizes = [
        end - start for start, end in itertools.pairwise([*starts, offsets[-1]])
    ]
    assert (
        starts[0] == 0
        and len(shard_sizes) == min(num_shards, len(sizes))
        and min(shard_sizes) > 0
    )
    assert max(shard_sizes) == reference_min_max_shard_size(sizes, num_shards)


def test_groups_are_not_split_and_oversized_groups_do_not_skew_other_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "GROUPS_IN_REACH", 8)
    texts = (
        [generate_text(seed, 5 + seed % 60) for seed in range(600)]
        + ["a hot text"] * 3000
        + EDGE_CASE_TEXTS
    )
    doc_ids = [*range(600), *[7] * 2999, None, *range(600, 600 + len(EDGE_CASE_TEXTS))]
    rows = assign_shards(
        create_documents_df(spark, texts, doc_ids, size=1, shard=1, rank=1), 10
    ).collect()

    encoded = [(text or "").encode() for text in texts]
    expected = Counter(
        (doc_id, len(raw) + 16, zlib.crc32(raw))
        for doc_id, raw in zip(doc_ids, encoded)
    )
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in rows) == expected
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.digest, row.slot)):
        shards[row.shard].append(row)
    assert list(shards) == list(range(10))
    assert all(
        [row.slot for row in shard] == list(range(len(shard)))
        for shard in shards.values()
    )
    assert len({(row.digest, row.shard) for row in rows}) == len(set(encoded))

    shard_sizes = sorted(sum(row.size for row in shard) for shard in shards.values())
    assert shard_sizes[-2:] == [3000 * 26, len(encoded[-1]) + 16]
    assert shard_sizes[-3] < sum(shard_sizes[:-2]) / 6


def test_written_shards_contain_every_row_in_slot_order(spark, folder):
    texts = ["one", "two", "two", None]
    manifest_df = write_shards(create_documents_df(spark, texts), 5, folder.path)
    assert sorted(row[1:] for row in manifest_df.collect()) == [
        (1, 16),
        (1, 19),
        (2, 38),
    ]
    written_rows = sorted(spark.read.parquet(folder.path).collect())
    assert [row[:3] for row in written_rows] == [
        (0, "one", 0),
        (1, "two", 0),
        (2, "two", 1),
        (3, "", 0),
    ]


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(create_documents_df(spark, ["a"]), 0)
