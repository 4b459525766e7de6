"""Tests for the ML jobs: output rows and labels, data leakage, and accuracy against baselines."""

import math
import random
import statistics
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from lanewise.models.openings import OPENING_FEATURES, extract_opening_features
from lanewise.models.styles import STYLE_FEATURES, NUM_STYLES
from lanewise.operators import tracks
from lanewise.plans import journeys_sql, learning, learning_sql
from tests.comparison import assert_same_rows, collect_rows, query_sql_rows
from tests.tables import T0, append_rows, make_position, make_road

# Maps each job to its reference SQL query and prediction column.
MODEL_JOBS = {
    learning.collision_model: (learning_sql.CRASH_LABELS, "score"),
    learning.travel_time_model: (learning_sql.TRAVEL_TIME_LABELS, "predicted_s"),
    learning.next_position_model: (learning_sql.NEXT_POSITION_LABELS, "predicted_dist"),
    learning.driving_style_clusters: (learning_sql.DRIVING_HABITS, "style_no"),
}


def run_and_verify_job(job, spark, data_dir, config):
    """Return the job's rows after checking that predictions are finite and other columns match SQL."""
    reference_sql, prediction_col = MODEL_JOBS[job]
    rows = collect_rows(job(spark, data_dir, config))
    labels = [
        {name: row[name] for name in row if name != prediction_col} for row in rows
    ]
    assert_same_rows(labels, query_sql_rows(data_dir, reference_sql))
    assert all(math.isfinite(row[prediction_col]) for row in rows)
    return rows


def get_saved_model_path(config, artifact_name):
    (path,) = Path(config.output).glob(f"*/run=0/{artifact_name}")
    return str(path)


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_empty_input_returns_no_rows(spark, empty, config, job):
    assert run_and_verify_job(job, spark, empty, config) == []


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_labels_and_scores_edge_case_data(spark, awkward, config, job):
    assert run_and_verify_job(job, spark, awkward, config)


@pytest.mark.parametrize(
    "job", [learning.travel_time_model, learning.next_position_model]
)
def test_labels_are_computed_across_track_splits(
    spark, awkward, config, tiny_groups, job
):
    assert run_and_verify_job(job, spark, awkward, config)


def test_collision_model_meets_min_roc_auc(spark, recorded, config):
    rows = run_and_verify_job(learning.collision_model, spark, recorded, config)
    positive_scores, negative_scores = (
        np.array(
            [
                row["score"]
                for row in rows
                if row["held_out"] and row["crashed"] == label
            ]
        )
        for label in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.65
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert spark.read.parquet(
        get_saved_model_path(config, "quality")
    ).first().roc_area == pytest.approx(roc_auc)


def test_travel_time_model_beats_median_baseline(spark, recorded, config):
    rows = run_and_verify_job(learning.travel_time_model, spark, recorded, config)
    train_median = statistics.median(
        row["remaining_s"] for row in rows if not row["held_out"]
    )
    holdout_rows = [row for row in rows if row["held_out"]]
    mae = statistics.mean(
        abs(row["predicted_s"] - row["remaining_s"]) for row in holdout_rows
    )
    assert mae <= 0.6 * statistics.mean(
        abs(train_median - row["remaining_s"]) for row in holdout_rows
    )
    assert spark.read.parquet(
        get_saved_model_path(config, "quality")
    ).first().model_mae == pytest.approx(mae)


def test_next_position_model_beats_constant_speed_baseline(spark, recorded, config):
    rows = run_and_verify_job(learning.next_position_model, spark, recorded, config)
    mse = statistics.mean(
        (row["predicted_dist"] - row["target_dist"]) ** 2
        for row in rows
        if row["held_out"]
    )
    (baseline,) = query_sql_rows(recorded, learning_sql.CONSTANT_SPEED_MSE)
    metrics = spark.read.parquet(get_saved_model_path(config, "quality")).first()
    assert mse < 0.9 * baseline["mse"]
    assert (metrics.model_mse, metrics.baseline_mse) == pytest.approx(
        (mse, baseline["mse"])
    )


def test_style_clusters_explain_at_least_half_of_variance(spark, recorded, config):
    rows = run_and_verify_job(learning.driving_style_clusters, spark, recorded, config)
    features = np.array([[row[name] for name in STYLE_FEATURES] for row in rows])
    scaled_features = features / features.std(axis=0)
    styles = np.array([row["style_no"] for row in rows])
    clusters = [scaled_features[styles == style] for style in range(NUM_STYLES)]
    within_cluster_sse = sum(
        cluster.var(axis=0).sum() * len(cluster) for cluster in clusters
    )
    assert within_cluster_sse <= 0.5 * scaled_features.size

    _, scaler, cluster_model = PipelineModel.load(
        get_saved_model_path(config, "model")
    ).stages
    assert scaler.mean.toArray() == pytest.approx(features.mean(axis=0))
    assert len(cluster_model.clusterCenters()) == NUM_STYLES


def test_features_do_not_leak_data_after_third_point(frame):
    def collect_features(rows):
        reports_df = frame(rows)
        features_df = extract_opening_features(
            reports_df,
            tracks.deduplicate_points(reports_df),
            frame([make_road("A1")], "highways"),
        )
        return features_df.filter("plate = 'car'").select(*OPENING_FEATURES).collect()

    past_rows = [
        make_position("other", offset_s, offset_s) for offset_s in range(0, 21, 2)
    ]
    past_rows += [
        make_position("car", offset_s, 2 * offset_s - 32) for offset_s in (16, 18, 20)
    ]
    future_rows = [
        make_position(plate, 20.5 + offset_s, 9)
        for plate in ("car", "other", "new")
        for offset_s in (0, 2)
    ]
    assert (
        collect_features(past_rows) == collect_features(past_rows + future_rows) != []
    )


def test_every_trip_gets_one_finite_anomaly_score(spark, data_dir):
    scores = collect_rows(learning.trip_anomaly_scores(spark, data_dir))
    trip_cols = ("highway", "plate", "start_time", "points")
    expected_trips = query_sql_rows(
        data_dir, f"SELECT {', '.join(trip_cols)} FROM ({journeys_sql.TRIP_SUMMARY})"
    )
    assert_same_rows(
        [{name: row[name] for name in trip_cols} for row in scores], expected_trips
    )
    assert all(0 <= row["anomaly_score"] < math.inf for row in scores)
    assert all(row["is_unusual"] == (row["suspect"] is not None) for row in scores)


def test_anomalous_trips_are_flagged_with_correct_cause(spark, tmp_path):
    rng = random.Random(2)

    def make_trip(plate, lanes=(0,), jump=0):
        dists = np.cumsum(rng.choices([3, 4], k=30))
        return [
            make_position(
                plate, 2 * i, int(dist) + jump * (i % 2), lanes[i % len(lanes)]
            )
            for i, dist in enumerate(dists)
        ]

    normal_rows = [row for i in range(60) for row in make_trip(f"car{i}")]
    outlier_rows = (
        make_trip("weaver", lanes=(0, 1))
        + make_trip("jumper", jump=60)
        + [make_position("once", -T0, 0)]
    )
    data_dir = append_rows(
        tmp_path, positions=normal_rows + outlier_rows, highways=[make_road("A1")]
    )

    scores = collect_rows(learning.trip_anomaly_scores(spark, data_dir))
    assert len(scores) == 63
    anomalies = [row for row in scores if row["is_unusual"]]
    assert {
        (row["plate"], row["main_signal"], row["suspect"]) for row in anomalies
    } == {
        ("weaver", "lane_change_rate", "driving"),
        ("jumper", "impossible_move_rate", "sender"),
    }
