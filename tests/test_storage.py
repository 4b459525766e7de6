"""Tests for output tables, scratch storage and batch maintenance jobs."""

import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanewise import MotionParams
from lanewise.maintenance import repair
from lanewise.maintenance.archive import ArchiveMismatchError, PositionArchive
from lanewise.maintenance.backlog import merge_backlog, quarantine_backlog
from lanewise.operators.ordering import get_max_rows
from lanewise.plans import store
from lanewise.sources import scratch, sinks
from lanewise.sources.files import Location
from lanewise.sources.sinks import AppendTable, UpsertTable
from lanewise.sources.snapshots import HourlyTable, SnapshotTable
from tests.tables import (
    T0,
    append_rows,
    epoch_to_datetime,
    make_message,
    format_payload,
    make_position,
    make_redelivered_row,
)

SCHEMA = "key string, version long"


@pytest.fixture
def versions(spark):
    return lambda **version_by_key: spark.createDataFrame(
        list(version_by_key.items()), SCHEMA
    ).coalesce(1)


def list_parquet_files(folder):
    return sorted(Path(folder.path).rglob("*.parquet"))


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts every row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.coalesce(1).mapInArrow(count_rows, df.schema), rows_read


def run_repair(reports_df, folder, params=MotionParams()):
    """Run a repair and return sorted summaries of its log and the aggregations table."""
    log_rows = repair.repair_aggregations(reports_df, folder, 30, params).collect()
    table_rows = folder.spark.read.parquet((folder / "aggregations").path).collect()
    return (
        sorted(
            (row.plate, row.window_start_s - T0, row.missed, row.old_speed)
            for row in log_rows
        ),
        sorted((row.plate, row.window_start_s - T0, row.reports) for row in table_rows),
    )


def test_append_is_idempotent_per_batch_id(folder, versions):
    table = AppendTable(folder, SCHEMA)
    assert table.read().isEmpty()
    assert table.append(versions(a=1), 0) and table.append(versions(b=1), 1)
    assert not table.append(versions(b=2), 1)
    assert sorted(table.read().collect()) == [("a", 1), ("b", 1)]


def test_read_ignores_uncommitted_batch(folder, versions):
    table = AppendTable(folder, SCHEMA)
    table.append(versions(a=1), 0)
    versions(b=1).write.parquet((folder / "_staging-abandoned").path)
    assert table.read().collect() == [("a", 1)]


def test_replace_keeps_only_latest_snapshot(spark, folder, versions):
    for version in range(3):
        SnapshotTable(folder / "table", SCHEMA).replace(versions(a=version))
    assert spark.read.parquet((folder / "table").path).collect() == [("a", 2)]
    assert len(list_parquet_files(folder / "table")) == 1


def test_replace_deletes_only_snapshots_from_the_same_run(folder, versions):
    SnapshotTable(folder / "table", SCHEMA).replace(versions(a=0))
    table = SnapshotTable(folder / "table", SCHEMA)
    assert all(table.replace(versions(a=batch_id), batch_id) for batch_id in (1, 2, 3))
    assert not table.replace(versions(a=99), 3)
    assert sorted(
        pq.read_table(path)["version"][0].as_py() for path in list_parquet_files(folder)
    ) == [0, 3]


@pytest.mark.parametrize("renames_before_failure", range(5))
def test_partition_swap_is_atomic_on_failure(
    folder, versions, monkeypatch, renames_before_failure
):
    def open_table():
        return SnapshotTable(folder / "table", "version long, key string", ["key"])

    def failing_rename(
        source,
        target,
        original_rename=Location.rename_to,
        call_counter=itertools.count(),
    ):
        if next(call_counter) == renames_before_failure:
            raise OSError("the disk is gone")
        original_rename(source, target)

    open_table().replace(versions(a=0, b=0, c=0))
    table = open_table()
    staged = table.stage(versions(a=1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "rename_to", failing_rename)
        table.swap_in(staged, ["key=a", "key=b"])

    expected = {"a": 1, "c": 0} if renames_before_failure else {"a": 0, "b": 0, "c": 0}
    assert {row.key: row.version for row in open_table().read().collect()} == expected


def test_upsert_keeps_latest_version_after_compaction(folder, versions, monkeypatch):
    monkeypatch.setattr(sinks, "GRACE_BATCHES", 1)
    table = UpsertTable(
        folder, SCHEMA, lambda df: get_max_rows(df, ["key"], ["version"]), 2
    )
    for batch_id, version in enumerate([5, 9, 1, 7, 3]):
        assert table.upsert(
            versions(**{"shared": version, f"own{batch_id}": 0}), batch_id
        )

    assert not table.upsert(versions(shared=99), 1)
    assert dict(table.read().collect()) == {"shared": 9} | {
        f"own{n}": 0 for n in range(5)
    }
    assert len(folder.names()) <= 3


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file_path,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_scratch_scope_deletes_intermediates_but_keeps_result(spark):
    intermediate_dfs = []

    @scratch.keeps_only_result
    def build_self_union():
        intermediate_dfs.append(scratch.materialize(spark.range(3, numPartitions=1)))
        return intermediate_dfs[0].union(intermediate_dfs[0])

    def is_stored(df):
        return Location(spark, df.inputFiles()[0]).exists()

    with scratch.scratch_scope():
        result_df = build_self_union()
        assert result_df.count() == 6 and not is_stored(intermediate_dfs[0])
    assert not is_stored(result_df)


def test_quarantine_retains_all_backlogs_and_counts_only_the_latest(
    spark, frame, folder
):
    payloads = ["A1,car,1,0,0,True", "A1,car,1,0,0,True", "A1,car,1,0,0,yes", "", None]
    backlog_df = frame(
        [make_message(payload) for payload in payloads], "position_messages"
    )
    quarantine_backlog(frame([make_message("earlier")], "position_messages"), folder)
    assert quarantine_backlog(backlog_df, folder).count() == 3
    quarantine_backlog(backlog_df, folder)

    counts_df = spark.read.parquet((folder / "counts").path)
    assert dict(counts_df.collect()) == {"good": 2, "bad_flag": 1, "field_count": 2}
    assert spark.read.parquet((folder / "quarantine").path).count() == 4


def test_merge_backlog_is_idempotent(frame, folder):
    stored_report = make_position("car", 0, 5)
    payloads = [
        format_payload(stored_report | {"dist": 6}),
        format_payload(make_position("car", 2, 9)),
        "A1,car",
    ]
    backlog_df = frame(
        [make_message(payload) for payload in payloads], "position_messages"
    )

    merged_df = merge_backlog(frame([stored_report]), backlog_df, folder)
    assert sorted(merged_df.select("dist", "origin").collect()) == [
        (5, "store"),
        (9, "message"),
    ]

    files_before = list_parquet_files(folder)
    assert merge_backlog(frame([stored_report]), backlog_df, folder).count() == 2
    assert list_parquet_files(folder) == files_before


def test_archive_update_overwrites_only_input_hours(spark, frame, folder):
    earlier_report = make_position("car", 0, 0)
    later_report = make_position("car", 3600, 0)
    rows = [
        earlier_report,
        make_redelivered_row(earlier_report),
        later_report,
        make_position(None, 0, 0),
    ]
    PositionArchive(folder).update(frame(rows))

    files_before = list_parquet_files(folder)
    PositionArchive(folder).update(frame(rows))
    assert list_parquet_files(folder) == files_before

    manifest_df = PositionArchive(folder).update(
        frame([later_report, make_position("van", 3601, 0)])
    )
    assert manifest_df.select("event_hour", "archived").collect() == [(1, 2)]
    archived_df = spark.read.parquet((folder / "reports").path).select(
        "event_hour", "plate"
    )
    assert sorted(archived_df.collect()) == [(0, "car"), (1, "car"), (1, "van")]
    assert spark.read.parquet((folder / "manifest").path).count() == 2
    assert spark.read.parquet((folder / "rejects").path).count() == 1


def test_archive_rejects_partitions_with_missing_rows(frame, folder, monkeypatch):
    archive = PositionArchive(folder)
    original_read = archive.reports.read
    monkeypatch.setattr(
        archive.reports, "read", lambda staged: original_read(staged).limit(1)
    )
    with pytest.raises(ArchiveMismatchError):
        archive.update(frame([make_position("car", 0, 0), make_position("van", 0, 0)]))
    assert list_parquet_files(folder) == []


def test_repair_rewrites_only_affected_hours_and_is_idempotent(
    spark, tmp_path, config, monkeypatch
):
    def make_late_report(plate, offset_s, dist):
        return make_position(
            plate, offset_s, dist, stored_at=epoch_to_datetime(T0 + 151)
        )

    rows = [
        make_position("car", 106, 0),
        make_position("car", 108, 2),
        make_late_report("car", 110, 12),
        make_late_report("van", 107, 0),
    ]
    rows += [make_position("other", offset_s, 0) for offset_s in (150, 4000, 5000)]
    data_dir = append_rows(tmp_path, positions=rows)
    output_dir = Path(config.output, "aggregations_repair")

    def raise_disk_error(*_):
        raise OSError("the disk is gone")

    def read_aggregations():
        rows = (
            spark.read.parquet(str(output_dir / "aggregations"))
            .filter("plate != 'other'")
            .collect()
        )
        return sorted((row.plate, row.window_start_s - T0, row.reports) for row in rows)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(repair, "store_as", raise_disk_error)
        store.aggregations_repair(spark, data_dir, config)
    assert read_aggregations() == [("car", 90, 2), ("car", 105, 3), ("van", 105, 1)]
    unaffected_files = list(
        output_dir.glob(f"aggregations/hour_start_s={T0 + 3600}/*.parquet")
    )

    for _ in range(2):
        assert sorted(store.aggregations_repair(spark, data_dir, config).collect()) == [
            ("car", "A1", T0 + 90, 1, "replaced", 1.0, None, False, 5.0, 14.75, True),
            ("van", "A1", T0 + 90, 1, "inserted", *[None] * 6),
        ]
    assert read_aggregations() == [
        ("car", 90, 3),
        ("car", 105, 3),
        ("van", 90, 1),
        ("van", 105, 1),
    ]
    assert unaffected_files and all(path.exists() for path in unaffected_files)


def test_initial_hourly_upsert_scans_input_once(spark, folder):
    windows_df = spark.createDataFrame([(T0,), (T0 + 3600,)], "window_start_s bigint")
    table = HourlyTable(folder, "window_start_s bigint")
    table.upsert(windows_df.limit(0), ["window_start_s"])
    assert not table.exists()

    input_df, rows_read = with_read_counter(windows_df)
    table.upsert(input_df, ["window_start_s"])
    assert sorted(table.read().collect()) == [(T0, T0), (T0 + 3600, T0 + 3600)]
    assert rows_read.value == 2


def test_initial_repair_scans_input_four_times_and_skips_full_table_read(
    frame, folder, monkeypatch
):
    rows = [
        make_position("car", 110, 0, stored_at=epoch_to_datetime(T0 + 151)),
        make_position("van", 150, 0),
    ]
    reports_df, rows_read = with_read_counter(frame(rows))
    monkeypatch.setattr(
        HourlyTable, "read", lambda _: pytest.fail("the whole table was read")
    )
    assert run_repair(reports_df, folder) == ([("car", 90, 1, None)], [("car", 90, 1)])
    assert rows_read.value == 4 * len(rows)


def test_clock_skew_makes_on_time_report_miss_its_windows(frame, folder):
    rows = [
        make_position("car", 85, 0),
        make_position("car", 95, 20),
        make_position("car", 101, 50),
    ]
    rows += [make_position("van", 150, 0, stored_at=epoch_to_datetime(T0 + 100))]
    log_rows, table_rows = run_repair(frame(rows), folder, MotionParams(slide_s=10))
    assert log_rows == [("car", 80, 1, 2.0), ("car", 90, 1, None)]
    assert table_rows == [
        ("car", 60, 1),
        ("car", 70, 2),
        ("car", 80, 3),
        ("car", 90, 2),
    ]


def test_repair_counts_duplicate_ids_and_reports_with_null_stored_at(frame, folder):
    late_report = make_position("car", 110, 12, stored_at=epoch_to_datetime(T0 + 111))
    rows = [
        make_position("car", offset_s, dist, stored_at=None)
        for offset_s, dist in [(106, 0), (108, 2)]
    ]
    rows += [late_report, late_report, make_position("van", 150, 0, stored_at=None)]
    assert run_repair(frame(rows), folder) == ([("car", 90, 2, 1.0)], [("car", 90, 4)])
