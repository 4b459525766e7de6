"""Tests for motion analysis, using cases small enough to verify by hand."""

import pytest

from lanewise import MotionParams
from lanewise.operators import motion
from tests.comparison import collect_rows
from tests.tables import INT_MAX, INT_MIN, T0, make_position


@pytest.fixture
def first_window(frame):
    """Provide a helper that applies an operator to reports and returns the ``T0`` window's rows by plate."""

    def apply_operator(operator, reports, params=MotionParams()):
        rows = collect_rows(
            operator(motion.assign_sliding_windows(frame(reports), params), params)
        )
        return {row["plate"]: row for row in rows if row["window_start_s"] == T0}

    return apply_operator


def make_trajectory(plate, *dists, lane=0):
    return [make_position(plate, 2 * i, dist, lane) for i, dist in enumerate(dists)]


def test_motion_metrics_are_null_without_enough_points(first_window):
    reports = (
        make_trajectory("one", 5)
        + make_trajectory("two", 0, 8)
        + make_trajectory("four", 90, 0, 4, 12)
    )
    rows = first_window(motion.motion, reports)

    metric_cols = (
        "reports",
        "speed",
        "prev_speed",
        "acceleration",
        "future_position",
        "is_speeding",
    )
    assert [rows["one"][name] for name in metric_cols] == [
        1,
        None,
        None,
        None,
        None,
        None,
    ]
    assert [rows["two"][name] for name in metric_cols] == [
        2,
        4.0,
        None,
        None,
        None,
        True,
    ]
    assert [rows["four"][name] for name in metric_cols] == [
        4,
        4.0,
        2.0,
        1.0,
        14.125,
        True,
    ]


def test_speed_equal_to_threshold_is_not_speeding(first_window):
    rows = first_window(
        motion.speeds, make_trajectory("at", 0, 6) + make_trajectory("above", 0, 7)
    )
    assert (rows["at"]["is_speeding"], rows["above"]["is_speeding"]) == (False, True)


def test_duplicate_last_report_yields_null_speed(first_window):
    reports = make_trajectory("car", 0, 9)
    row = first_window(motion.motion, reports + reports[-1:])["car"]
    assert (row["delta_time"], row["speed"], row["prev_speed"]) == (0.0, None, 4.5)


def test_max_displacement_does_not_overflow(first_window):
    rows = first_window(motion.speeds, make_trajectory("car", INT_MIN, INT_MAX))
    assert rows["car"]["speed"] == (2**32 - 1) / 2


def test_window_start_is_inclusive_and_end_is_exclusive(frame):
    samples = collect_rows(
        motion.assign_sliding_windows(
            frame([make_position("car", 15, 0), make_position("car", 30, 1)])
        )
    )
    window_assignments = {(row["dist"], row["window_start_s"] - T0) for row in samples}
    assert window_assignments == {(0, 0), (0, 15), (1, 15), (1, 30)}


def test_collision_risk_considers_only_next_vehicle_in_lane(first_window):
    reports = [
        *make_trajectory("closing", 0, 10, 20),
        *make_trajectory("parked", 21, 21, 21),
        *make_trajectory("beside", 0, 10, 20, lane=1),
        *make_trajectory("screened", 0, 10, 20, lane=2),
        *make_trajectory("unknown", 21, lane=2),
        *make_trajectory("beyond", 22, 22, 22, lane=2),
    ]
    rows = first_window(
        lambda *args: motion.with_risk(motion.compute_projections(*args)), reports
    )
    assert [plate for plate, row in rows.items() if row["is_risky"]] == ["closing"]


def test_params_control_window_threshold_and_projection(first_window):
    params = MotionParams(window_s=60, slide_s=20, max_speed=0.5, risk_time_s=2.0)
    reports = [
        make_position("car", offset_s, dist)
        for offset_s, dist in ((0, 0), (20, 20), (59, 59), (60, 99))
    ]
    row = first_window(motion.motion, reports, params)["car"]
    assert (row["reports"], row["is_speeding"], row["future_position"]) == (
        3,
        True,
        61.0,
    )


@pytest.mark.parametrize(("window_s", "slide_s"), [(30, 0), (30, 20), (15, 30)])
def test_window_duration_must_be_multiple_of_slide(window_s, slide_s):
    with pytest.raises(ValueError, match="multiple"):
        MotionParams(window_s, slide_s)
