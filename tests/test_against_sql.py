"""Verify that every job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lanewise.catalog import JOBS
from tests.comparison import assert_same_rows, collect_rows, query_sql_rows
from tests.statements import STATEMENTS


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future for each selected job's rows. Small jobs mostly wait, so run them concurrently."""

    def run_job(name):
        return collect_rows(JOBS[name](spark, data_dir))

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), query_sql_rows(data_dir, STATEMENTS[name]))


@pytest.mark.parametrize(
    "name",
    [
        "blocker_ahead",
        "braking_chain",
        "clamp_step",
        "clean_tracks",
        "collision_risk",
        "collision_slowdown",
        "direction_lookahead",
        "flow_speed",
        "free_lanes",
        "leader_gap",
        "overtakes",
        "projection_error",
        "speeding_episodes",
        "stream_collision_risk",
        "stream_congestion_alerts",
        "traffic_calibration",
        "trip_summary",
    ],
)
def test_splitting_skewed_groups_preserves_results(spark, awkward, tiny_groups, name):
    assert_same_rows(
        JOBS[name](spark, awkward), query_sql_rows(awkward, STATEMENTS[name])
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_reference_sql_returns_rows_for_edge_case_data(awkward, name):
    assert query_sql_rows(awkward, STATEMENTS[name])
