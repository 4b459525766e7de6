"""Tests for streaming jobs across micro-batches, restarts, failures and late data."""

import math
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lanewise import Feed
from lanewise.catalog import JOBS
from lanewise.plans import streams, streams_sql
from lanewise.session import temporary_settings
from lanewise.sources.feeds import read_stream
from lanewise.sources.snapshots import SnapshotTable
from lanewise.streaming import collisions, dashboard, figures, outages
from tests.comparison import assert_same_rows, collect_rows, query_sql_rows
from tests.statements import STATEMENTS
from tests.tables import (
    T0,
    append_rows,
    make_collision,
    make_message,
    format_payload,
    make_position,
    make_redelivered_row,
)

# Jobs that accept arbitrarily late rows, mapped to their streaming source table.
ORDER_INDEPENDENT_JOBS = {
    "stream_ingest_append": "position_messages",
    "scan_declared_schema": "position_changes",
    "stream_change_mirror": "position_changes",
    "stream_fleet_summary": "positions",
    "stream_highway_totals": "positions",
    "stream_latest_positions": "positions",
}
WATERMARKED_JOBS = [
    "stream_motion_append",
    "stream_window_summary",
    "stream_collision_risk",
    "stream_limit_alerts",
    "stream_dedup_reports",
    "stream_trip_sessions",
    "stream_silent_vehicles",
    "stream_feed_outages",
    "stream_collision_context",
    "stream_congestion_alerts",
]


def delete_last_commit(config):
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    for commits_dir in Path(config.output).rglob("checkpoint/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def wait_for_result(job, expected):
    deadline = time.monotonic() + 90
    while job.read().collect() != [expected]:
        assert not any(query.exception() for query in job.queries)
        assert time.monotonic() < deadline, job.read().collect()
        time.sleep(0.5)


def compute_expected_figures(data_dir):
    (exact_metrics,) = query_sql_rows(data_dir, streams_sql.TRAFFIC_FIGURES)
    return exact_metrics | {
        name: pytest.approx(exact_metrics[name], rel=0.05)
        for name in figures.COUNTED_COLUMNS
    }


def reports_to_messages(*reports):
    return [make_message(format_payload(report)) for report in reports]


def make_collision_risk_reports():
    """Build messages for a speeding vehicle that is about to reach a parked one."""
    speeding_reports = [
        make_position("fast", 2 * cycle, 10 * cycle) for cycle in range(3)
    ]
    return reports_to_messages(
        *speeding_reports,
        *(make_position("parked", 2 * cycle, 22) for cycle in range(3)),
    )


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_restarts_and_batch_replay_do_not_change_results(
    spark, awkward, tmp_path, config, name
):
    table = ORDER_INDEPENDENT_JOBS[name]
    rows = query_sql_rows(awkward, f"FROM {table}")
    if name == "stream_change_mirror":
        append_rows(tmp_path, positions=query_sql_rows(awkward, "FROM positions"))

    JOBS[name](spark, append_rows(tmp_path, **{table: rows[0::3]}), config)
    JOBS[name](spark, append_rows(tmp_path, **{table: rows[1::3]}), config)
    delete_last_commit(config)
    result_df = JOBS[name](spark, append_rows(tmp_path, **{table: rows[2::3]}), config)
    assert_same_rows(result_df, query_sql_rows(awkward, STATEMENTS[name]))


@pytest.mark.parametrize("name", WATERMARKED_JOBS)
def test_state_is_recovered_after_failure(spark, awkward, tmp_path, config, name):
    def append_batch(condition):
        where_clause = f"WHERE (unix_time < {T0 + 500}) {condition}"
        tables = {
            t: query_sql_rows(awkward, f"FROM {t} {where_clause}")
            for t in ("positions", "collisions")
        }
        return append_rows(tmp_path, **tables)

    append_rows(tmp_path, highways=query_sql_rows(awkward, "FROM highways"))
    JOBS[name](spark, append_batch("IS TRUE"), config)
    delete_last_commit(config)
    result_df = JOBS[name](spark, append_batch("IS NOT TRUE"), config)
    assert_same_rows(result_df, query_sql_rows(awkward, STATEMENTS[name]))


def test_vehicle_count_persists_across_restarts_and_ignores_duplicates(
    spark, tmp_path, config
):
    def run_job(*plates):
        data_dir = append_rows(
            tmp_path, positions=[make_position(plate, 0, 0) for plate in plates]
        )
        return streams.stream_vehicles_upsert(spark, data_dir, config).collect()

    assert run_job("a", "A", None) == [(1, 2)]
    delete_last_commit(config)
    assert run_job("a", "") == [(1, 3)]
    assert streams.stream_vehicles_upsert(spark, str(tmp_path), config).collect() == [
        (1, 3)
    ]
    (stored_row,) = spark.read.parquet(
        f"{config.output}/vehicles_count/table"
    ).collect()
    assert (
        stored_row[:2] == (1, 3)
        and time.time() - stored_row.updated_at.timestamp() < 600
    )


def test_late_report_counts_only_in_open_windows(spark, tmp_path, config):
    def run_job(*reports):
        result_df = streams.stream_motion_append(
            spark, append_rows(tmp_path, positions=reports), config
        )
        return {
            r.window_start_s - T0: r.reports
            for r in result_df.collect()
            if r.plate == "car"
        }

    bad_timestamp_report = make_position("other", 0, 0, unix_time=T0 * 1000.0)
    assert run_job(
        make_position("car", 1, 0), make_position("other", 45, 0), bad_timestamp_report
    ) == {-15: 1}
    assert run_job(make_position("car", 3, 4), make_position("other", 60, 0)) == {
        -15: 1,
        0: 2,
    }


def test_windows_close_regardless_of_session_conf_and_conf_is_unchanged(
    spark, tmp_path
):
    data_dir = append_rows(
        tmp_path, positions=[make_position("car", 0, 0), make_position("car", 60, 0)]
    )
    with temporary_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": False}
    ):
        conf_before = spark.conf.getAll
        assert streams.stream_window_vehicles(spark, data_dir).count() == 2
        assert spark.conf.getAll == conf_before


def test_late_report_is_dropped_only_beyond_allowed_lateness(spark, tmp_path, config):
    first_report = make_position("first", 100, 0)
    streams.stream_dedup_reports(
        spark, append_rows(tmp_path, positions=[first_report]), config
    )
    next_batch = [
        make_redelivered_row(first_report),
        make_position("in time", 70, 0),
        make_position("too late", 69.99, 0),
    ]
    deduplicated_df = streams.stream_dedup_reports(
        spark, append_rows(tmp_path, positions=next_batch), config
    )
    assert sorted(row.plate for row in deduplicated_df.collect()) == [
        "first",
        "in time",
    ]


def test_downstream_job_can_stream_from_ingest_table(spark, tmp_path, config):
    data_dir = append_rows(
        tmp_path,
        position_messages=[*make_collision_risk_reports(), make_message("cut sh")],
    )
    streams.stream_ingest_append(spark, data_dir, config)
    ingest_feed = Feed(f"{config.output}/ingest/table", "ingested")
    downstream_config = replace(config, feeds={"positions": ingest_feed})
    latest_df = streams.stream_latest_positions(spark, data_dir, downstream_config)
    assert {row.plate: row.dist for row in latest_df.collect()} == {
        "fast": 20,
        "parked": 22,
    }


def test_pipeline_computes_metrics_over_all_messages(spark, data_dir):
    assert collect_rows(streams.messages_to_dashboard(spark, data_dir)) == [
        compute_expected_figures(data_dir)
    ]


def test_pipeline_updates_windows_when_late_data_arrives(
    spark, recorded, tmp_path, config
):
    messages = query_sql_rows(recorded, "FROM position_messages")
    for start in range(3):
        data_dir = append_rows(tmp_path, position_messages=messages[start::3])
        result_df = streams.messages_to_dashboard(spark, data_dir, config)
    assert collect_rows(result_df) == [compute_expected_figures(recorded)]


def test_pipeline_retracts_alert_after_write_failure(
    spark, tmp_path, config, monkeypatch
):
    def run_job():
        return tuple(
            streams.messages_to_dashboard(spark, str(tmp_path), config).first()
        )

    def fail_on_alerts(table, *args, original_replace=SnapshotTable.replace, **kwargs):
        if table.folder.path.endswith("alerts"):
            raise OSError("the disk is gone")
        return original_replace(table, *args, **kwargs)

    append_rows(tmp_path, position_messages=make_collision_risk_reports())
    assert run_job() == (6, 0, 1, 2, 2, 2)

    append_rows(
        tmp_path,
        position_messages=[
            *reports_to_messages(make_position("between", 4, 21)),
            make_message(None),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotTable, "replace", fail_on_alerts)
        run_job()
    assert run_job() == (7, 1, 1, 3, 2, 0)

    files_before = sorted(Path(config.output).rglob("*.parquet"))
    assert run_job() == (7, 1, 1, 3, 2, 0)
    assert sorted(Path(config.output).rglob("*.parquet")) == files_before


def test_live_dashboard_updates_on_new_reports(spark, tmp_path, config):
    live_config = replace(config, live=True)
    data_dir = append_rows(tmp_path, positions=[make_position("a", 0, 0)])
    job = dashboard.maintain_dashboard(
        read_stream(spark, data_dir, "positions", live_config), live_config
    )
    try:
        wait_for_result(job, (1, 1))
        append_rows(
            tmp_path,
            positions=[make_position(plate, 2, 0, highway="B2") for plate in "bc"],
        )
        wait_for_result(job, (2, 3))
    finally:
        job.stop()


def test_live_pipeline_starts_with_empty_source(spark, tmp_path, config):
    live_config = replace(config, live=True)
    (tmp_path / "position_messages.parquet").mkdir()
    messages_df = read_stream(spark, str(tmp_path), "position_messages", live_config)
    job = figures.maintain_traffic_metrics(messages_df, live_config)
    try:
        wait_for_result(job, (0, 0, 0, 0, 0, 0))
        append_rows(tmp_path, position_messages=make_collision_risk_reports())
        wait_for_result(job, (6, 0, 1, 2, 2, 2))
    finally:
        job.stop()


@pytest.mark.parametrize("name", ["stream_fleet_summary", "messages_to_dashboard"])
def test_single_row_batch_does_not_rewrite_other_hour_partitions(
    spark, tmp_path, config, name
):
    def run_job(*reports):
        data_dir = append_rows(
            tmp_path, positions=reports, position_messages=reports_to_messages(*reports)
        )
        return JOBS[name](spark, data_dir, config).first().speeding_count

    def list_first_hour_files():
        return list(Path(config.output).glob(f"*/[!_]*/hour_start_s={T0}/*.parquet"))

    assert (
        run_job(
            *(
                make_position("car", start + delta_s, 5 * delta_s)
                for start in (100, 3700)
                for delta_s in (0, 2)
            )
        )
        == 4
    )
    files_before = list_first_hour_files()
    assert run_job(make_position("car", 3704, 11)) == 2
    assert files_before and list_first_hour_files() == files_before


@pytest.mark.parametrize("name", ["stream_trip_sessions", "stream_silent_vehicles"])
def test_smallest_gap_above_silence_threshold_splits_session(spark, tmp_path, name):
    just_over_threshold = math.nextafter(T0 + 40.5, math.inf)
    rows = [make_position(plate, 0.5, 0) for plate in ("on", "over")] + [
        make_position("on", 40.5, 1)
    ]
    rows += [
        make_position("over", 0, 1, unix_time=just_over_threshold),
        make_position("clock", 200.0009, 0),
    ]
    rows += [make_position("closed", 130, 0), make_position("open", 130.0004, 0)]
    result_df = JOBS[name](spark, append_rows(tmp_path, positions=rows))
    assert sorted(row.plate for row in result_df.collect()) == [
        "closed",
        "on",
        "over",
        "over",
    ]


def test_reports_are_evicted_from_state_while_collision_stream_is_idle(
    spark, tmp_path, config
):
    day_s = 86_400
    append_rows(tmp_path, collisions=[])
    for start in range(0, 5 * day_s, day_s):
        append_rows(
            tmp_path,
            positions=[
                make_position(f"car{n}", start + 600 * (n > 0), 0) for n in range(20)
            ],
        )
        # The file source orders files by modification time, so keep the times distinct.
        time.sleep(0.02)
    daily_feed = Feed(
        str(tmp_path / "positions.parquet"), options={"maxFilesPerTrigger": "1"}
    )
    config = replace(config, feeds={"positions": daily_feed})

    row_count_settings = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": True
    }
    with temporary_settings(
        spark, {**row_count_settings, "spark.sql.shuffle.partitions": 2}
    ):
        input_dfs = [
            read_stream(spark, str(tmp_path), name, config)
            for name in ("collisions", "positions")
        ]
        job = collisions.append_collision_context(*input_dfs, config)
        job.wait()
    state_row_counts = [
        progress.stateOperators[0].numRowsTotal
        for progress in job.queries[0].recentProgress
    ]
    assert len(state_row_counts) >= 5 and 0 < max(state_row_counts) <= 40

    data_dir = append_rows(
        tmp_path, collisions=[make_collision("car0", None, 4 * day_s + 5)]
    )
    result_df = streams.stream_collision_context(spark, data_dir, config)
    assert result_df.select("plate", "seconds_before").collect() == [("car0", 5.0)]


def test_live_job_alerts_when_the_only_highway_stops_reporting(spark, tmp_path, config):
    live_config = replace(config, live=True, lateness_s=0)
    data_dir = append_rows(
        tmp_path, positions=[make_position("car", 0, 0), make_position("car", 2, 4)]
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        job = outages.append_outage_alerts(
            read_stream(spark, data_dir, "positions", live_config), live_config
        )
    try:
        wait_for_result(job, ("A1", T0 + 2.0, False))
    finally:
        job.stop()


def test_congestion_alert_survives_restart_and_clears_without_segment_reports(
    spark, tmp_path, config
):
    def run_job(*reports):
        events_df = streams.stream_congestion_alerts(
            spark, append_rows(tmp_path, positions=reports), config
        )
        return sorted(row[1:] for row in events_df.collect())

    slot = T0 // 15
    slow_reports = [
        make_position("car", offset_s, 20 + offset_s // 10)
        for offset_s in (2, 6, 10, 14, 18, 22, 26)
    ]
    raised_event = (2, slot, "raised", slot, 3, 3)
    assert run_job(*slow_reports, make_position("clock", 45, 0)) == [raised_event]
    assert run_job(make_position("clock", 74.9, 90)) == [raised_event]
    delete_last_commit(config)
    assert run_job(make_position("clock", 75, 91)) == [
        raised_event,
        (2, slot + 2, "cleared", slot, 0, 0),
    ]
