"""Tests for the physical plan properties that jobs rely on to scale."""

import inspect
import re

import pytest

from lanewise import MotionParams
from lanewise.catalog import JOBS
from lanewise.plans import inputs, journeys, roads, traffic, volumes, windows
from lanewise.session import temporary_settings
from lanewise.sources import tables

# These trigger Spark actions while building their result, so the final plan omits most of the work.
ITERATIVE_JOBS = {"convoy_groups", "congestion_clusters", "pileup_groups"}
DECLARATIVE_JOBS = [
    name
    for name, job in JOBS.items()
    if "config" not in inspect.signature(job).parameters and name not in ITERATIVE_JOBS
]


@pytest.fixture
def plan_of(spark, recorded, capsys):
    """Provide a helper that returns a job's physical plan with automatic broadcast joins disabled."""

    def explain(job):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
        with temporary_settings(spark, settings):
            job(spark, recorded).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", DECLARATIVE_JOBS)
def test_plan_has_no_cross_joins_or_row_wise_python_udfs(plan_of, name):
    plan = plan_of(JOBS[name])
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert plan.count("BroadcastExchange") <= plan.count("highways.parquet")


def test_distinct_count_reads_one_column(plan_of):
    assert "ReadSchema: struct<plate:string>" in plan_of(volumes.vehicles_count)


def test_motion_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of(windows.vehicle_motion)
    assert not re.search("in_lane|object_id|stored_at", plan)
    assert "LessThan(unix_time,4.0E9)" in plan


def test_motion_uses_one_scan_one_shuffle_and_no_join(plan_of):
    plan = plan_of(windows.vehicle_motion)
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_exit_event_filter_is_pushed_down(plan_of):
    assert "PushedFilters: [EqualNullSafe(in_lane,False)]" in plan_of(
        journeys.exit_events
    )


def test_window_group_limit_is_applied_before_single_shuffle(plan_of):
    _, before_shuffle = plan_of(windows.speeding_vehicles).split(
        "Exchange hashpartitioning"
    )
    assert re.search(r"WindowGroupLimit .* 2, Partial", before_shuffle)


def test_tracks_are_partitioned_by_block_after_deduplication(plan_of):
    plan = plan_of(traffic.clamp_step)
    assert re.search(
        r"hashpartitioning\(plate#\d+, highway#\d+, block#.*partial_max", plan, re.S
    )


def test_entries_are_deduplicated_early_and_sorted_by_highway_before_each_shuffle(
    plan_of,
):
    _, *stages = plan_of(roads.free_lanes).split("Exchange hashpartitioning")
    assert [re.search(r"Sort \[(\w+)", stage)[1] for stage in stages] == ["highway"] * 3
    assert re.search(r"WindowGroupLimit .* 1, Partial", stages[-1])


def test_highways_table_is_broadcast_only_within_size_limit(plan_of, monkeypatch):
    assert "BroadcastHashJoin" in plan_of(traffic.speeding_by_highway_limit)
    monkeypatch.setattr(tables, "MAX_BROADCAST_REGISTER_BYTES", 100)
    assert "Broadcast" not in plan_of(traffic.speeding_by_highway_limit)


def test_jobs_use_cache_only_inside_shared_stages_context(spark, recorded, plan_of):
    jobs = [
        traffic.segment_flow,
        roads.blocker_ahead,
        windows.top_speeders,
        windows.collision_risk,
    ]
    with inputs.shared_stages(spark, recorded, MotionParams()):
        assert all("InMemoryTableScan" in plan_of(job) for job in jobs)
    assert not any("InMemoryTableScan" in plan_of(job) for job in jobs)
