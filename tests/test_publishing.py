"""Tests for reading the document store's native format and publishing to an external sink."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lanewise import Feed
from lanewise.catalog import JOBS
from lanewise.plans import streams, streams_sql
from tests.comparison import assert_same_rows, collect_rows, query_sql_rows
from tests.tables import (
    T0,
    append_rows,
    make_change_event,
    make_position,
    make_redelivered_row,
)
from tests.test_streams import delete_last_commit


def make_document(plate, offset_s, dist, object_id="67d2200000000000000000a1"):
    fields = {
        "highway": "A1",
        "plate": plate,
        "in_lane": "True",
        "lane": 0,
        "dist": dist,
    }
    return {"_id": object_id, "unix_time": str(T0 + offset_s), **fields}


def read_json_lines(directory):
    """Read all JSON Lines records under a directory, as a non-Spark consumer would."""
    files = Path(directory).rglob("*.json")
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def test_reads_document_files_as_streaming_source(spark, tmp_path, config):
    documents = [
        make_document("car", 0.5, 1),
        make_document("van", 2, 7, {"$oid": "67d2200200000000000000b2"}),
    ]
    (tmp_path / "positions.json").write_text(
        "\n".join([*map(json.dumps, documents), '{"cut": '])
    )
    config = replace(
        config, feeds={"positions": Feed(str(tmp_path / "positions.json"), "documents")}
    )

    assert sorted(
        streams.stream_latest_positions(spark, "unused", config).collect()
    ) == [
        ("car", "67d2200000000000000000a1", "A1", T0 + 0.5, 0, 1, "True"),
        ("van", "67d2200200000000000000b2", "A1", T0 + 2.0, 0, 7, "True"),
    ]
    (totals,) = collect_rows(streams.stream_highway_totals(spark, "unused", config))
    assert totals["last_stored_at"].timestamp() == T0 + 2


def test_publishes_closed_windows_and_both_counts(spark, data_dir):
    actual = collect_rows(streams.documents_to_analysis(spark, data_dir))
    expected = query_sql_rows(data_dir, streams_sql.PUBLISHED_ANALYSIS)
    estimated_counts, exact_counts = (
        {row["collection_name"]: row.pop("metric_count") or 0 for row in rows}
        for rows in (actual, expected)
    )
    assert estimated_counts == pytest.approx(exact_counts, rel=0.15)
    assert_same_rows(actual, expected)


def test_publishing_is_idempotent_across_restarts_and_replayed_batches(
    spark, tmp_path, config
):
    sink_dir = tmp_path / "target"
    config = replace(config, publish=Feed(str(sink_dir), "json", key="record_key"))

    def run_pipeline(*documents):
        events = [make_change_event("insert", "id", 0, doc) for doc in documents]
        streams.documents_to_analysis(
            spark, append_rows(tmp_path, position_changes=events), config
        )

    run_pipeline(
        make_document("car", 0, 0),
        make_document("car", 2, 8),
        make_document("van", 45, 0),
    )
    delete_last_commit(config)
    run_pipeline(make_document("bus", 60, 0))

    windows = read_json_lines(sink_dir / "aggregations")
    assert sorted((row["window_start_s"] - T0, row["speed"]) for row in windows) == [
        (-15, 4),
        (0, 4),
    ]
    (record,) = read_json_lines(sink_dir / "vehicles_count")
    assert record.pop("updated_at") and record == {"record_key": 1, "vehicles_count": 3}


def test_unwritable_sink_fails_pipeline(spark, tmp_path, config):
    (tmp_path / "file").touch()
    config = replace(config, publish=Feed(str(tmp_path / "file/target")))
    data_dir = append_rows(
        tmp_path,
        position_changes=[
            make_change_event("insert", "id", 0, make_document("car", 0, 0))
        ],
    )
    with pytest.raises(StreamingQueryException):
        streams.documents_to_analysis(spark, data_dir, config)
    assert not spark.streams.active


def test_micro_batch_append_job_publishes_each_row_once(spark, tmp_path, config):
    config = replace(config, publish=Feed(str(tmp_path / "target"), "json"))
    first_report = make_position("car", 0, 0)
    for rows in (
        [first_report],
        [make_redelivered_row(first_report), make_position("van", 1, 0)],
    ):
        streams.stream_dedup_reports(
            spark, append_rows(tmp_path, positions=rows), config
        )
    assert sorted(row["plate"] for row in read_json_lines(tmp_path / "target")) == [
        "car",
        "van",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_latest_positions",
        "stream_highway_totals",
        "stream_change_mirror",
        "backlog_merge",
    ],
)
def test_job_without_publish_support_rejects_sink(spark, awkward, config, name):
    with pytest.raises(ValueError, match="cannot publish"):
        JOBS[name](spark, awkward, replace(config, publish=Feed("anywhere")))


def test_feed_without_path_sets_collection_option():
    feed = Feed(format="mongodb", options={"database": "analysis"})
    assert feed.collection("counts").options == {
        "database": "analysis",
        "collection": "counts",
    }
