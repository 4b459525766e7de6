"""Verify that approximate aggregations stay within their stated error bounds."""

import bisect
import math

import pytest

from lanewise.plans import store, streams, traffic, volumes, windows_sql
from lanewise.plans.inputs_sql import STAGE_CTES
from tests.comparison import collect_rows, query_sql_rows

EXACT_COUNTS_SQL = """
SELECT count(DISTINCT highway) AS highways, count(highway) AS with_highway,
       count(DISTINCT plate) AS plates, count(plate) AS with_plate
FROM positions
"""

EXACT_ROLLUP_SQL = f"""{STAGE_CTES}
SELECT ['highway_hour', 'highway', 'hour', 'all'][grouping(highway, hour_start_s) + 1] AS grain,
       highway, hour_start_s, count(*) AS reports, count(DISTINCT plate) AS vehicles
FROM (SELECT *, floor(unix_time / 3600)::BIGINT * 3600 AS hour_start_s FROM reports)
GROUP BY CUBE (highway, hour_start_s) HAVING count(*) > 0
"""

SORTED_SPEEDS_SQL = (
    f"{STAGE_CTES} SELECT highway, list(speed ORDER BY speed) FROM steps GROUP BY ALL"
)

SORTED_LAGS_SQL = f"""{STAGE_CTES}
SELECT floor(epoch(stored_at) / 3600)::BIGINT * 3600,
       list_sort(list(epoch_us(stored_at) / 1e6 - unix_time))
FROM reports GROUP BY ALL
"""


def approx_count(count: int):
    return pytest.approx(count, abs=math.ceil(0.08 * count))


def assert_vehicle_counts_are_close(estimated_df, exact_rows):
    def get_counts_by_key(rows):
        return {tuple(row.values())[:-1]: row["vehicles"] for row in rows}

    expected = {
        key: approx_count(count) for key, count in get_counts_by_key(exact_rows).items()
    }
    assert get_counts_by_key(collect_rows(estimated_df)) == expected


def assert_percentiles_are_close(row, sorted_values, percentiles):
    rank_tolerance = 0.001 * len(sorted_values) + 1
    for percentile in percentiles:
        estimate = row[f"p{percentile}"]
        min_rank = bisect.bisect_left(sorted_values, estimate) + 1
        max_rank = bisect.bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank, "the estimate is not one of the values"
        assert (
            min_rank - rank_tolerance
            <= len(sorted_values) * percentile / 100
            <= max_rank + rank_tolerance
        )


def test_batch_distinct_counts_are_within_tolerance(spark, data_dir):
    (exact,) = query_sql_rows(data_dir, EXACT_COUNTS_SQL)
    highways = volumes.highways_count(spark, data_dir).collect()
    vehicles = volumes.vehicles_count(spark, data_dir).collect()
    assert highways == [(approx_count(exact["highways"]), exact["with_highway"])]
    assert vehicles == [(approx_count(exact["plates"]), exact["with_plate"])]


def test_streaming_and_dashboard_counts_match_batch_estimates(spark, data_dir):
    highway_count = volumes.highways_count(spark, data_dir).first().highways_count
    vehicle_count = volumes.vehicles_count(spark, data_dir).first().vehicles_count
    assert streams.stream_highways_upsert(spark, data_dir).collect() == [
        (1, highway_count)
    ]
    assert streams.stream_vehicles_upsert(spark, data_dir).collect() == [
        (1, vehicle_count)
    ]
    assert streams.dashboard_snapshot(spark, data_dir).collect() == [
        (highway_count, vehicle_count)
    ]


def test_sketch_rollup_counts_are_within_tolerance(spark, data_dir):
    estimated_df = volumes.vehicle_count_rollup(spark, data_dir)
    assert_vehicle_counts_are_close(
        estimated_df, query_sql_rows(data_dir, EXACT_ROLLUP_SQL)
    )


def test_closed_window_vehicle_counts_are_within_tolerance(spark, data_dir):
    closed_window_filter = (
        "HAVING window_start_s + 60 <= (SELECT max(unix_time) FROM reports)"
    )
    exact_rows = query_sql_rows(
        data_dir, windows_sql.SLIDING_WINDOW_COUNTS + closed_window_filter
    )
    assert_vehicle_counts_are_close(
        streams.stream_window_vehicles(spark, data_dir), exact_rows
    )


def test_speed_percentiles(spark, data_dir):
    speeds_by_highway = dict(
        row.values() for row in query_sql_rows(data_dir, SORTED_SPEEDS_SQL)
    )
    rows = collect_rows(traffic.speed_percentiles(spark, data_dir))
    assert len(rows) == len(speeds_by_highway)
    for row in rows:
        assert row["steps"] == len(speeds_by_highway[row["highway"]])
        assert_percentiles_are_close(
            row, speeds_by_highway[row["highway"]], [50, 85, 99]
        )


def test_lag_percentiles(spark, data_dir):
    lags_by_hour = dict(
        row.values() for row in query_sql_rows(data_dir, SORTED_LAGS_SQL)
    )
    rows = collect_rows(store.ingest_lag_percentiles(spark, data_dir))
    assert len(rows) == len(lags_by_hour)
    for row in rows:
        lags = lags_by_hour[row["hour_start_s"]]
        assert (row["reports"], row["over_30_s"]) == (
            len(lags),
            sum(lag > 30 for lag in lags),
        )
        assert_percentiles_are_close(row, lags, [50, 95, 99])
