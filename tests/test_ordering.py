"""Verify that processing a group in blocks or skew splits matches sorting the whole group."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lead

from lanewise.operators import flow, hotspots, tracks
from lanewise.operators.hotspots import SPLIT_COLUMN
from lanewise.operators.ordering import BLOCK_S, assign_time_blocks, running
from lanewise.plans import inputs
from lanewise.session import temporary_settings
from tests.comparison import assert_same_rows, collect_rows
from tests.tables import T0, make_position

ROWS = 3000


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame where key 'hot' has a third of the rows and other keys have a few each."""
    rng = random.Random(1)
    rows = [
        (
            "hot" if i % 3 == 0 else f"key{rng.randrange(500)}",
            i,
            rng.choice([None, *range(9)]),
        )
        for i in range(ROWS)
    ]
    return spark.createDataFrame(rows, "key string, at int, value long")


@pytest.fixture(scope="module")
def cut(spark, lopsided):
    with temporary_settings(spark, {hotspots.MAX_GROUP_ROWS: 80}):
        sample_df = hotspots.sample_for_skew(lopsided, ROWS)
    return hotspots.split_skewed_groups(lopsided, sample_df, ["key"], ["at"])


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("block_rows", [None, 1, 100])
def test_running_aggregates_accumulate_across_blocks(lopsided, block_rows, descending):
    block_col = floor(col("at") / block_rows) if block_rows else None
    running_df = running(
        lopsided, ["key"], ["at"], block_col, {"value": F.sum}, descending
    )

    rows = sorted(
        collect_rows(running_df), key=lambda row: row["at"], reverse=descending
    )
    totals = Counter()
    for row in rows:
        assert (row["value_before"] or 0) == totals[row["key"]]
        totals[row["key"]] += row["value"] or 0
        assert (row["value_so_far"] or 0) == totals[row["key"]]
    assert len(rows) == ROWS
    assert all((row["value_overall"] or 0) == totals[row["key"]] for row in rows)


def test_only_boundary_rows_are_replicated_to_adjacent_block(frame):
    offsets_by_plate = {"early": 3, "middle": BLOCK_S / 2, "late": BLOCK_S - 10}
    reports_df = frame(
        [
            make_position(plate, offset_s, 0)
            for plate, offset_s in offsets_by_plate.items()
        ]
    )
    replicas_df = assign_time_blocks(reports_df, look_back_s=10, look_ahead_s=5).filter(
        "not is_own"
    )
    target_blocks = {
        row.plate: row.block - T0 // BLOCK_S for row in replicas_df.collect()
    }
    assert target_blocks == {"early": -1, "late": 1}


def test_only_skewed_group_is_split_into_small_ranges(cut):
    rows = sorted(collect_rows(cut), key=lambda row: row["at"])
    hot_split_ids = [row[SPLIT_COLUMN] for row in rows if row["key"] == "hot"]
    assert {row[SPLIT_COLUMN] for row in rows if row["key"] != "hot"} == {0}
    assert (
        len(hot_split_ids) == ROWS / 3
        and hot_split_ids == sorted(hot_split_ids)
        and hot_split_ids[0] > 0
    )
    assert max(Counter(hot_split_ids).values()) < 80


def test_split_size_stays_bounded_with_many_splits(spark):
    df = spark.range(60_000).selectExpr("'hot' AS key", "id AS at")
    with temporary_settings(spark, {hotspots.MAX_GROUP_ROWS: 160}):
        split_df = hotspots.split_skewed_groups(
            df, hotspots.sample_for_skew(df, 60_000), ["key"], ["at"]
        )
    split_sizes = [
        row["count"] for row in split_df.groupBy(SPLIT_COLUMN).count().collect()
    ]
    assert len(split_sizes) > 2000 and max(split_sizes) < 2 * 160


def test_only_skewed_group_rows_are_rewritten(cut):
    written_tables = [pq.read_table(path) for path in cut.inputFiles()]
    assert (
        sum(
            len(table) for table in written_tables if SPLIT_COLUMN in table.column_names
        )
        == ROWS / 3
    )


def test_splitting_burst_leaves_other_blocks_unsplit(spark, frame, tiny_groups):
    steady_rows = [
        make_position(plate, i * 4 * BLOCK_S, 0)
        for plate in ("car", "van")
        for i in range(1, 30)
    ]
    reports_df = frame(
        steady_rows + [make_position("car", i / 100, 0) for i in range(200)]
    )
    points_df = tracks.split_bursts(
        tracks.deduplicate_points(reports_df), hotspots.sample_for_skew(reports_df, 258)
    )
    max_split_by_burst_flag = {
        row.unix_time - T0 < 2: row[SPLIT_COLUMN]
        for row in points_df.orderBy(SPLIT_COLUMN).collect()
    }
    assert max_split_by_burst_flag[True] > 50 and max_split_by_burst_flag[False] == 0
    blocks_df = tracks.assign_track_blocks(points_df).filter(col("unix_time") > T0 + 2)
    assert blocks_df.select("plate", "block").distinct().count() == len(steady_rows)


def test_long_road_is_split_well_below_group_row_limit(spark):
    entries_df = spark.range(3000).selectExpr(
        "'A1' highway",
        "0L cycle_no",
        "string(id) plate",
        "int(id) dist",
        "id % 7 speed",
    )
    with temporary_settings(spark, {hotspots.MAX_GROUP_ROWS: 50_000}):
        split_df = flow.split_skewed_roads(
            entries_df, hotspots.sample_for_skew(entries_df, 3000, flow.CELL_WEIGHT)
        )
    assert split_df.select(SPLIT_COLUMN).distinct().count() > 20
    assert_same_rows(
        flow.compute_flow_speeds(split_df), flow.compute_flow_speeds(entries_df)
    )


def test_small_input_is_not_sampled(lopsided):
    assert hotspots.sample_for_skew(lopsided, ROWS) is None


def test_input_without_skew_is_returned_unchanged(lopsided):
    balanced_df = lopsided.filter("key != 'hot'")
    assert (
        hotspots.split_skewed_groups(
            balanced_df, balanced_df.sample(0.1, 0), ["key"], ["at"]
        )
        is balanced_df
    )


@pytest.mark.parametrize("ahead", [False, True])
def test_replicated_neighbours_span_splits_smaller_than_depth(lopsided, cut, ahead):
    def with_neighbours(df, *keys):
        window = Window.partitionBy(*keys).orderBy("at")
        offset_fn = lead if ahead else lag
        return df.withColumns(
            {f"at{n}": offset_fn("at", n).over(window) for n in (1, 2, 3)}
        )

    replicated_df = hotspots.lend_neighbours(cut, ["key"], ["at"], depth=3, ahead=ahead)
    actual_df = (
        with_neighbours(replicated_df, "key", SPLIT_COLUMN)
        .filter("is_own")
        .drop("is_own", SPLIT_COLUMN)
    )
    assert_same_rows(actual_df, with_neighbours(lopsided, "key"))


def test_replicated_totals_sum_to_group_total_in_each_split(lopsided, cut):
    cells_df = cut.withColumn("cell", col("at") % 7)
    replicated_df = hotspots.replicate_group_totals(
        cells_df, ["key"], ["cell"], {"value": F.sum}
    )
    totals_df = (
        replicated_df.groupBy("key", SPLIT_COLUMN)
        .agg(F.sum("value"))
        .drop(SPLIT_COLUMN)
        .distinct()
    )
    assert_same_rows(totals_df, lopsided.groupBy("key").agg(F.sum("value")))


@pytest.mark.parametrize("stage", [inputs.points, inputs.queues])
def test_shared_stages_are_split_when_groups_exceed_skew_threshold(
    spark, awkward, stage, request
):
    assert not hotspots.has_splits(stage(spark, awkward))
    request.getfixturevalue("tiny_groups")
    assert hotspots.has_splits(stage(spark, awkward))
