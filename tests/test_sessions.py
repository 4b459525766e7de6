"""Sessions are built from runs of consecutive reports, regardless of chunk boundaries."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lanewise.catalog import JOBS
from lanewise.operators.presence import OUTAGE_S
from lanewise.rules import HOUR_S, SILENCE_S, VEHICLE_KEYS
from lanewise.session import temporary_settings
from lanewise.streaming import watermarks
from tests.comparison import assert_same_rows, query_sql_rows
from tests.statements import STATEMENTS
from tests.tables import T0, append_rows, make_position


@pytest.fixture
def tiny_chunks(spark, monkeypatch):
    """Limit chunks to 20 reports so that sessions span multiple chunks."""
    monkeypatch.setattr(watermarks, "SAMPLES_PER_CHUNK", 20)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}
    ):
        yield


@pytest.fixture
def jumbled(tmp_path):
    """Return a directory of unordered reports with many tied timestamps and gaps at the thresholds."""
    choice = random.Random(1).choice
    offsets = [
        5 * step for step in range(80) if step % 27 < 17 and step % 7 > 1 and step % 5
    ]
    rows = [
        make_position(
            choice("abc"),
            choice(offsets),
            choice(range(9)),
            choice(range(3)),
            choice(["A1", "B2"]),
            in_lane,
        )
        for in_lane in ["True", "True", "False", None] * 100
    ]
    return append_rows(tmp_path, positions=rows)


def test_preaggregates_reports_to_one_row_per_vehicle_session(frame):
    offsets = [start + 2 * cycle for start in (0, 2000) for cycle in range(500)]
    reports_df = frame(
        [make_position(plate, offset_s, 0) for offset_s in offsets for plate in "ab"]
    ).coalesce(1)
    sessions = watermarks.group_by_session(reports_df, VEHICLE_KEYS, SILENCE_S, 30)
    summary_df = sessions.agg(F.max("unix_time") - T0, count("*")).drop(
        "highway", "session_window"
    )
    assert sorted(summary_df.collect()) == [
        (plate, end, 1) for plate in "ab" for end in (998, 2998)
    ]


@pytest.mark.parametrize("name", ["stream_trip_sessions", "stream_silent_vehicles"])
def test_overlapping_runs_merge_into_sessions_across_chunks(
    spark, tiny_chunks, jumbled, name
):
    expected = query_sql_rows(jumbled, STATEMENTS[name])
    assert expected
    assert_same_rows(JOBS[name](spark, jumbled), expected)


def test_session_resumes_from_its_last_report_after_restart(spark, tmp_path, config):
    def run_job(*reports):
        data_dir = append_rows(tmp_path, positions=reports)
        return JOBS["stream_trip_sessions"](spark, data_dir, config).collect()

    assert (
        run_job(
            *(
                make_position("car", offset_s, offset_s)
                for offset_s in range(0, 201, 20)
            )
        )
        == []
    )
    next_batch = [
        make_position("car", 190, 300, in_lane="False"),
        make_position("car", 240, 240),
    ]
    assert run_job(*next_batch, make_position("clock", 310, 0)) == [
        ("A1", "car", T0, T0 + 240, 13, 0, 300, True)
    ]


def test_preaggregates_busy_highway_to_one_row_per_session(frame):
    offsets = [start + 2 * cycle for start in (0, 100) for cycle in range(20)]
    reports_df = frame(
        [
            make_position(f"car{n}", offset_s, 0)
            for offset_s in offsets
            for n in range(50)
        ]
    ).coalesce(1)
    sessions = watermarks.group_by_session(reports_df, ["highway"], OUTAGE_S, 30)
    summary_df = sessions.agg(F.max("unix_time") - T0, count("*")).drop(
        "session_window"
    )
    assert sorted(summary_df.collect()) == [("A1", 38, 1), ("A1", 138, 1)]


def test_gap_filled_by_another_chunk_is_not_an_outage(spark, tiny_chunks, jumbled):
    expected = query_sql_rows(jumbled, STATEMENTS["stream_feed_outages"])
    assert {row["after_exit"] for row in expected} == {True, False}
    assert_same_rows(JOBS["stream_feed_outages"](spark, jumbled), expected)


@pytest.mark.parametrize(
    ("keys", "gap_s"), [(["highway"], OUTAGE_S), (VEHICLE_KEYS, SILENCE_S)]
)
def test_reports_across_partitions_merge_to_one_row_per_session(
    frame, tiny_chunks, keys, gap_s
):
    offsets = [start + 2 * cycle for start in (0, 1200) for cycle in range(500)]
    random.Random(1).shuffle(offsets)
    reports_df = frame(
        [make_position("car", offset_s, 0) for offset_s in offsets]
    ).repartition(4)
    sessions = watermarks.group_by_session(reports_df, keys, gap_s, 30)
    summary_df = sessions.agg(F.max("unix_time") - T0, F.sum("reports"), count("*"))
    assert sorted(summary_df.drop(*keys, "session_window").collect()) == [
        (998, 500, 1),
        (2198, 500, 1),
    ]


def test_long_session_is_preaggregated_by_hour_without_being_split(
    spark, frame, tiny_chunks
):
    offsets = list(range(0, 3 * HOUR_S, OUTAGE_S))
    random.Random(1).shuffle(offsets)
    reports_df = frame(
        [make_position("car", offset_s, 0) for offset_s in offsets]
    ).repartition(4)
    sessions = watermarks.group_by_session(reports_df, ["highway"], OUTAGE_S, 30)
    summary_df = sessions.agg(F.sum("reports"), count("*")).drop(
        "highway", "session_window"
    )
    # Disable AQE so that small partitions are not coalesced, as in a stateful streaming query.
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": False}):
        ((report_count, row_count),) = summary_df.collect()
    assert report_count == len(offsets)
    # Adjacent hours that land in the same partition are merged into one row.
    assert 1 < row_count <= 3


@pytest.mark.parametrize(
    "name", ["stream_feed_outages", "stream_trip_sessions", "stream_silent_vehicles"]
)
def test_runs_flushed_from_a_full_buffer_are_not_lost(
    spark, monkeypatch, tiny_chunks, jumbled, name
):
    monkeypatch.setattr(watermarks, "MAX_HELD_RUNS", 3)
    assert_same_rows(
        JOBS[name](spark, jumbled), query_sql_rows(jumbled, STATEMENTS[name])
    )
