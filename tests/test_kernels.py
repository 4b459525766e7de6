"""Property-based tests comparing the Arrow kernels with pure Python reference implementations."""

import itertools
import statistics

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.functions import kernels
from tests.comparison import find_reference_components

property_test_settings = settings(deadline=None, database=None, derandomize=True)
small_int_strategy = st.integers(0, 6)


def make_record_batch(rows, *column_names):
    return pa.record_batch([list(column) for column in zip(*rows)], names=column_names)


@property_test_settings
@given(st.lists(small_int_strategy, min_size=1), st.integers(1, 4), st.integers(1, 6))
def test_rebatch_by_group_preserves_rows_and_keeps_groups_intact(
    keys, batch_rows, chunk_rows
):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_rows)
    chunks = [
        c["key"].to_pylist()
        for c in kernels.rebatch_by_group(batches, ["key"], chunk_rows)
    ]
    assert list(itertools.chain(*chunks)) == sorted(keys)
    assert all(left[-1] != right[0] for left, right in itertools.pairwise(chunks))


@property_test_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from("ab"),
            st.floats(0, 45),
            small_int_strategy,
            small_int_strategy,
        ),
        min_size=1,
    )
)
def test_aggregate_slides_returns_count_and_latest_samples(rows):
    slides = itertools.groupby(sorted(rows), lambda row: (row[0], row[1] // 15))
    groups = [list(group) for _, group in slides]
    expected = [
        (*group[-1], "A1", len(group), [row[1:] for row in group[-3:]])
        for group in groups
    ]

    column_names = ("plate", "unix_time", "dist", "lane", "highway")
    actual = kernels.aggregate_slides(
        make_record_batch([(*row, "A1") for row in rows], *column_names), 15, 3
    ).to_pylist()
    for row in actual:
        row["tail"] = [tuple(sample.values()) for sample in row["tail"]]
    assert sorted(tuple(row.values()) for row in actual) == expected


@property_test_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from("ab"),
            small_int_strategy,
            small_int_strategy,
            small_int_strategy,
            st.booleans(),
        ),
        min_size=1,
    )
)
def test_sessionize_reports_splits_on_gaps_and_aggregates_sessions(rows):
    sessions = []
    for row in sorted(rows):
        if (
            not sessions
            or row[0] != sessions[-1][-1][0]
            or row[1] - sessions[-1][-1][1] > 2
        ):
            sessions.append([])
        sessions[-1].append(row)

    def aggregate_session(session):
        _, times, dists, _, exits = zip(*session)
        aggregates = (
            times[0],
            times[-1] - times[0],
            len(session),
            min(dists),
            max(dists),
            any(exits),
        )
        return (*session[-1][:4], *aggregates, (times[-1], True) in zip(times, exits))

    column_names = ("plate", "unix_time", "dist", "lane", "is_exit", "tick")
    actual = kernels.sessionize_reports(
        make_record_batch([(*row, row[1]) for row in rows], *column_names), ["plate"], 2
    )
    assert sorted(tuple(row.values()) for row in actual.to_pylist()) == list(
        map(aggregate_session, sessions)
    )


@property_test_settings
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 20)), min_size=1))
def test_local_root_is_min_rank_node_of_component(edges):
    ranked_edges = make_record_batch(
        [(a, b, -a, -b) for a, b in edges], "a", "b", "rank_a", "rank_b"
    )
    roots = {
        row["node"]: row["root"]
        for row in kernels.find_local_roots(ranked_edges, []).to_pylist()
    }
    assert roots == {
        node: max(nodes) for nodes in find_reference_components(edges) for node in nodes
    }


@property_test_settings
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2),
            small_int_strategy,
            st.just(1),
            small_int_strategy,
            st.booleans(),
        ),
        min_size=1,
    )
)
def test_flow_speed_is_weighted_mean_of_vehicles_at_or_ahead(rows):
    def compute_flow_speed(road, dist):
        rows_ahead = [row for row in rows if row[0] == road and row[1] >= dist]
        weights = [1 / (1 + (row[1] - dist) ** 2) for row in rows_ahead]
        return statistics.fmean([row[3] for row in rows_ahead], weights)

    batch = make_record_batch(
        sorted(rows), "road", "dist", "vehicles", "cells", "is_own"
    )
    expected = [
        compute_flow_speed(road, dist)
        for road, dist, *_, is_own in sorted(rows)
        if is_own
    ]
    actual = kernels.with_flow_speed(batch, ["road"])["flow_speed"]
    assert actual.to_pylist() == pytest.approx(expected)


@property_test_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from("ab"),
            st.integers(0, 20),
            small_int_strategy,
            small_int_strategy,
            st.booleans(),
        ),
        min_size=1,
    ),
    st.integers(1, 8),
    st.integers(1, 8),
)
def test_merged_partial_sessions_match_single_pass_sessionization(
    rows, batch_rows, max_buffered_rows
):
    column_names = (
        "plate",
        "unix_time",
        "dist",
        "lane",
        "is_exit",
        "tick",
        "last_tick",
    )
    reports = make_record_batch([(*row, row[1], row[1]) for row in rows], *column_names)
    partial_sessions = [
        kernels.sessionize_reports(batch, ["plate"], 2)
        for batch in pa.table(reports).to_batches(batch_rows)
    ]

    emitted_batches = list(
        kernels.merge_session_batches(partial_sessions, ["plate"], 2, max_buffered_rows)
    )
    assert all(
        batch.num_rows < max_buffered_rows + batch_rows for batch in emitted_batches
    )
    (merged,) = kernels.merge_session_batches(
        emitted_batches, ["plate"], 2, len(rows) + 1
    )
    sort_keys = [("plate", "ascending"), ("unix_time", "ascending")]
    assert merged.sort_by(sort_keys) == kernels.sessionize_reports(
        reports, ["plate"], 2
    ).sort_by(sort_keys)
