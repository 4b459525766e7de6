"""Road job results do not depend on how rows are grouped or partitioned."""

import pytest
from pyspark.sql.functions import spark_partition_id

from lanewise.operators import flow
from lanewise.operators.hotspots import MAX_GROUP_ROWS
from lanewise.plans import roads, roads_sql
from lanewise.session import temporary_settings
from tests.comparison import assert_same_rows, collect_rows, query_sql_rows
from tests.tables import T0, append_rows, make_position, make_road

FIRST, SECOND = T0 // 2, T0 // 2 + 1


def edge_case_traffic(data_dir):
    """Write duplicated test rows with null keys, empty names and one plate on two highways."""
    rows = [
        make_position("car", 0, 0),
        make_position("car", 2, 5),
        make_position("", 2, 10),
    ]
    rows += [
        make_position("car", 0, 1, highway=""),
        make_position("car", 2, 3, highway=""),
    ]
    rows += [
        make_position(None, 2, 4, highway=""),
        make_position("car", 2, 9, highway=None),
    ]
    highways = [make_road(name, lanes=1) for name in ("A1", "")]
    return append_rows(data_dir, positions=rows * 2, highways=highways)


def test_free_lanes_ignores_duplicates_and_null_keys_and_groups_by_highway(
    spark, tmp_path
):
    assert sorted(roads.free_lanes(spark, edge_case_traffic(tmp_path)).collect()) == [
        ("", FIRST, "car", 0),
        ("", SECOND, "car", 0),
        ("A1", FIRST, "car", 0),
        ("A1", SECOND, "", 0),
    ]


def test_flow_speed_ignores_duplicates_and_null_keys(spark, tmp_path, tiny_groups):
    assert sorted(roads.flow_speed(spark, edge_case_traffic(tmp_path)).collect()) == [
        ("", SECOND, "car", 2, 2.0, False),
        ("A1", SECOND, "car", 5, 5.0, False),
    ]


@pytest.mark.parametrize("max_hot_periods", [1, 0])
def test_only_low_traffic_highway_cycles_share_a_partition(
    spark, tmp_path, monkeypatch, max_hot_periods
):
    rows = [
        make_position(f"car{car}", 2 * cycle, car * cycle, highway=highway)
        for highway, num_cars, num_cycles in [("quiet", 1, 7), ("busy", 5, 30)]
        for car in range(num_cars)
        for cycle in range(num_cycles)
    ]
    data_dir = append_rows(tmp_path, positions=rows)
    monkeypatch.setattr(flow, "MAX_HOT_PERIODS", max_hot_periods)
    settings = {
        MAX_GROUP_ROWS: 12,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with temporary_settings(spark, settings):
        speeds_df = roads.flow_speed(spark, data_dir)
        actual = collect_rows(speeds_df.withColumn("task", spark_partition_id()))

    partition_ids = {"quiet": set(), "busy": set()}
    for row in actual:
        partition_ids[row["highway"]].add(row.pop("task"))
    assert (len(partition_ids["quiet"]) == 1) == (max_hot_periods > 0)
    assert len(partition_ids["busy"]) > 4
    assert_same_rows(actual, query_sql_rows(data_dir, roads_sql.FLOW_SPEED))
