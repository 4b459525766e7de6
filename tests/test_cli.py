"""Tests for running jobs by name from the command line."""

import math

import pytest

from lanewise import Feed, MotionParams, cli
from lanewise.plans.cluster import cluster_check
from tests.tables import append_rows, make_position


@pytest.fixture
def steady_car(tmp_path):
    """Return a data directory with one vehicle moving at two cells per second."""
    return append_rows(
        tmp_path, positions=[make_position("car", 0, 0), make_position("car", 2, 4)]
    )


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["no_such_job"],
        ["fleet_summary", "--slide-s", "7"],
        ["stream_motion_append", "stream_fleet_summary", "--live"],
        ["stream_motion_append", "--feed", "no_such_table", "path=x"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2
    assert "error" in capsys.readouterr().err


def test_builds_config_from_arguments():
    command_line = "stream_ingest_append --live --max-speed 4.5"
    command_line += " --feed position_messages format=kafka subscribe=position"
    config = cli.config_from_args(cli.build_parser().parse_args(command_line.split()))
    assert config.live and config.motion == MotionParams(max_speed=4.5)
    assert config.feeds == {
        "position_messages": Feed(None, "kafka", {"subscribe": "position"})
    }


def test_batch_job_writes_output(spark, steady_car, folder):
    cli.main(
        [
            "fleet_summary",
            "--data",
            steady_car,
            "--output",
            folder.path,
            "--max-speed",
            "1",
        ]
    )
    output_df = spark.read.parquet(f"{folder.path}/results/fleet_summary")
    assert output_df.select("vehicle_count", "speeding_count").collect() == [(2, 2)]


def test_runs_multiple_jobs_sequentially(spark, steady_car, folder):
    jobs = ["segment_flow", "trip_summary"]
    cli.main([*jobs, "--data", steady_car, "--output", folder.path, "--share-stages"])
    assert (
        sorted(name for name in (folder / "results").names() if name[0] != "_") == jobs
    )


def test_streaming_job_prints_full_summary_after_each_batch(spark, tmp_path, capsys):
    rows = [
        make_position(f"car{i}", offset_s, 5 * offset_s)
        for i in range(30)
        for offset_s in (0, 2)
    ]
    data_dir = append_rows(tmp_path, positions=rows)
    cli.main(["stream_fleet_summary", "--data", data_dir, "--console", "--show", "0"])
    assert capsys.readouterr().out.count("60\t60\tcar") == 60


def test_count_job_upserts_target_record(spark, steady_car, folder):
    target_args = ["format=json", f"path={folder.path}", "key=id"]
    for _ in range(2):
        cli.main(
            ["stream_vehicles_upsert", "--data", steady_car, "--publish", *target_args]
        )
    assert spark.read.json(folder.path).select("id", "vehicles_count").collect() == [
        (1, 1)
    ]


def test_cluster_check_counts_all_samples_and_estimates_pi(spark):
    assert cluster_check(spark).collect() == [
        (100_000, pytest.approx(math.pi, abs=0.04))
    ]
