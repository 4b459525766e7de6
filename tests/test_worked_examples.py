"""Test jobs on small inputs against hand-computed results at each rule's boundary."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lanewise.catalog import JOBS
from tests.comparison import assert_same_rows, collect_rows
from tests.tables import (
    T0,
    append_rows,
    make_collision,
    epoch_to_datetime,
    make_vehicle_list_row,
    make_position,
    make_road,
)

START_TIME = float(T0)
FIRST, SECOND = T0 // 2, T0 // 2 + 1


def make_trajectory(plate, *dists, start=0, **fields):
    """Build one position report per cycle at the given distances."""
    return [
        make_position(plate, start + 2 * cycle, dist, **fields)
        for cycle, dist in enumerate(dists)
    ]


def make_exit_report(plate, offset_s, dist, **fields):
    return make_position(plate, offset_s, dist, in_lane="False", **fields)


def make_stored_report(plate, offset_s, stored_offset_s):
    return make_position(
        plate,
        offset_s,
        0,
        object_id=plate,
        stored_at=epoch_to_datetime(T0 + stored_offset_s),
    )


# In the second cycle, a would just reach b, and b would just reach c in the other lane.
THREE_CAR_TABLES = {
    "positions": make_trajectory("a", 0, 5)
    + make_trajectory("b", 9, 10)
    + make_trajectory("c", 9, 11, lane=1)
}
LAST_SEEN_TABLES = {
    "positions": [
        make_position("now", 100, 0),
        make_position("a", 60, 1),
        make_position("b", 59.5, 2),
        make_exit_report("c", 0, 3),
    ]
}
LATE_ARRIVAL_TABLES = {
    "positions": [
        make_stored_report("new", 100, 100),
        *(
            make_stored_report(str(offset_s), offset_s, 101)
            for offset_s in (70, 69.5, 54)
        ),
    ]
}

# Job name -> (input tables, expected rows). The highways table contains A1, with two lanes.
EXAMPLES = {
    "leader_gap": (
        THREE_CAR_TABLES,
        [
            ("A1", FIRST, "a", 0, 0, "b", 9),
            ("A1", FIRST, "b", 0, 9, None, None),
            ("A1", FIRST, "c", 1, 9, None, None),
            ("A1", SECOND, "a", 0, 5, "b", 5),
            ("A1", SECOND, "b", 0, 10, None, None),
            ("A1", SECOND, "c", 1, 11, None, None),
        ],
    ),
    "blocker_ahead": (THREE_CAR_TABLES, [("A1", SECOND, "a", 0, 5, 5, "b", 10)]),
    "free_lanes": (
        THREE_CAR_TABLES,
        [("A1", FIRST, plate, lane) for plate in "abc" for lane in (0, 1)]
        + [
            ("A1", SECOND, *free_lane)
            for free_lane in [("a", 1), ("b", 0), ("c", 0), ("c", 1)]
        ],
    ),
    "entry_lanes_open": (
        {"positions": make_trajectory("a", 1, 2)},
        [("A1", FIRST, 1), ("A1", SECOND, 0), ("A1", SECOND, 1)],
    ),
    "flow_speed": (
        THREE_CAR_TABLES,
        [
            ("A1", SECOND, "a", 5, (5 + 1 / 26 + 2 / 37) / (1 + 1 / 26 + 1 / 37), True),
            ("A1", SECOND, "b", 1, 4 / 3, False),
            ("A1", SECOND, "c", 2, 2.0, False),
        ],
    ),
    "braking_chain": (
        {
            "positions": make_trajectory("front", 10, 10)
            + make_trajectory("a", 6, 9)
            + make_trajectory("b", 3, 7)
            + make_trajectory("c", 1, 4)
        },
        [("A1", SECOND, "a", 0, 12, 9, 1), ("A1", SECOND, "b", 0, 11, 8, 2)],
    ),
    "near_misses": (
        {
            "positions": make_trajectory("far", -8, 1)
            + make_trajectory("near", 0, 5)
            + make_trajectory("front", 7, 8)
        },
        [("A1", SECOND, "near", 0, 5, "front", 4, 1.5)],
    ),
    "overtakes": (
        {
            "positions": make_trajectory("fast", 0, 6)
            + make_trajectory("slow", 3, 5)
            + make_trajectory("level", 4, 6)
        },
        [("A1", "fast", 1, 0), ("A1", "slow", 0, 1)],
    ),
    "window_samples": (
        {"positions": make_trajectory("a", 0, 1, start=13)},
        [
            ("a", "A1", T0 - 15, 1, START_TIME + 13, START_TIME + 13),
            ("a", "A1", T0, 2, START_TIME + 13, START_TIME + 15),
            ("a", "A1", T0 + 15, 1, START_TIME + 15, START_TIME + 15),
        ],
    ),
    "trip_summary": (
        {
            "positions": [
                make_position("a", offset_s, dist)
                for offset_s, dist in [(0, 0), (40, 10), (44, 0), (84.5, 3)]
            ]
            + [make_exit_report("a", 42, 12)]
        },
        [
            ("A1", "a", START_TIME, START_TIME + 42, 3, 0, 12, 12, True),
            ("A1", "a", START_TIME + 44, START_TIME + 44, 1, 0, 0, 0, False),
            ("A1", "a", START_TIME + 84.5, START_TIME + 84.5, 1, 3, 3, 0, False),
        ],
    ),
    "crossing_times": (
        {
            "positions": [
                make_position("a", 0, 0),
                make_position("b", 0, 5),
                make_position("unseen entering", 0, 6),
            ]
            + [
                make_exit_report("a", 10, 200),
                make_exit_report("b", 20, 200),
                make_exit_report("unseen entering", 30, 200),
            ]
        },
        [("A1", T0, 2, 15.0, 10.0, 20.0)],
    ),
    "cloned_plates": (
        {
            "positions": make_trajectory("abc1234", 0, 1)
            + make_trajectory("abc1234", 0, 1, start=2, highway="B2")
            + make_trajectory("abc1234", 0, start=4.5, highway="C3")
        },
        [("abc1234", "A1", START_TIME, "B2", START_TIME + 2, 0.0)],
    ),
    "highway_transfers": (
        {
            "positions": [
                make_exit_report("a", 0, 200),
                make_position("a", 3600, 0, highway="B2"),
            ]
            + [
                make_exit_report("b", 0, 200),
                make_position("b", 3600.5, 0, highway="B2"),
            ]
        },
        [("A1", "B2", 1, 1, 3600.0)],
    ),
    "silent_vehicles": (LAST_SEEN_TABLES, [("A1", "b", START_TIME + 59.5, 0, 2, 40.5)]),
    "highway_status": (LAST_SEEN_TABLES, [("A1", 4, 2, 1, 1)]),
    "clean_tracks": (
        {
            "positions": [
                make_position("a", offset_s, dist)
                for offset_s, dist in [(1, 2), (3, 90), (5, 10), (6, 10)]
            ]
            + [
                make_exit_report("a", 7, 10),
                make_position("a", 10, 0, lane=1),
                make_position("between ticks", 1, 0),
            ]
        },
        [
            ("A1", "a", T0 + 2, START_TIME + 1, 4.0, 0, 4.0),
            ("A1", "a", T0 + 4, START_TIME + 1, 8.0, 0, 4.0),
            ("A1", "a", T0 + 6, START_TIME + 1, 10.0, 0, 0.0),
            ("A1", "a", T0 + 10, START_TIME + 10, 0.0, 1, 0.0),
        ],
    ),
    "clamp_step": (
        {"positions": make_trajectory("a", 0, 9, 9, 12)},
        [
            ("A1", "a", START_TIME + 2, 9, None, 5, None),
            ("A1", "a", START_TIME + 4, 0, -9, 1, -1),
            ("A1", "a", START_TIME + 6, 3, 3, 3, 1),
        ],
    ),
    "speeding_by_highway_limit": (
        {
            "positions": make_trajectory("at the limit", 0, 5)
            + make_trajectory("above", 0, 6, 12)
        },
        [("A1", 5, 3, 2, 1)],
    ),
    "speeding_episodes": (
        {"positions": make_trajectory("a", 0, 7, 15, 21, 28)},
        [
            ("A1", "a", START_TIME, START_TIME + 4, 2, 15, 4.0),
            ("A1", "a", START_TIME + 6, START_TIME + 8, 1, 7, 3.5),
        ],
    ),
    "lane_changes": (
        {
            "positions": make_trajectory("a", 0, 1, 2)
            + make_trajectory("a", 3, start=6, lane=1)
        },
        [("A1", 0, 0, 2, 1, 2 / 3), ("A1", 0, 1, 1, 1, 1 / 3)],
    ),
    "segment_flow": (
        {"positions": make_trajectory("a", 0, 19, 39, 60)},
        [
            ("A1", 0, T0, 1, 19 / 1200, 2 / 1200, 9.5),
            ("A1", 1, T0, 1, 20 / 1200, 2 / 1200, 10.0),
        ],
    ),
    "collision_slowdown": (
        {
            "collisions": [make_collision("x", "y", 100, 50, collision_id=1)],
            "positions": make_trajectory("first before", 16, 20, start=58)
            + make_trajectory("first after", 49, 50, start=98)
            + make_trajectory("too late", 30, 40, start=138)
            + make_trajectory("ahead", 41, 51, start=98),
        },
        [(1, 1, 1, 2.0, 0.5)],
    ),
    "pileup_groups": (
        {
            "collisions": [
                make_collision("a", "b", 0, collision_id=1),
                make_collision("c", "b", 40, collision_id=2),
                make_collision("d", "c", 80.5, collision_id=3),
            ]
        },
        [(1, 1, 2, 3), (2, 1, 2, 3), (3, 3, 1, 2)],
    ),
    "collision_black_spots": (
        {
            "collisions": [
                make_collision("a", "b", 0, 19),
                make_collision("b", "a", 0, 19),
            ],
            "positions": make_trajectory("c", 0, 10, 20),
        },
        [("A1", 0, 1, 10, 0.5, 2 / 1.5), ("A1", 1, 0, 10, 0.5, 1 / 1.5)],
    ),
    "unexplained_silences": (
        {
            "collisions": [make_collision("other", "logged", 42)],
            "positions": make_trajectory("steady", *range(100))
            + [
                row
                for plate in ("crash", "logged", "lost")
                for row in make_trajectory(plate, 0, 4)
            ]
            + [make_exit_report("lost", 70, 200), make_position("stray", 2, 4)]
            + make_trajectory("outage", 0, 4, highway="B2")
            + make_trajectory(
                "clock", 0, 4, start=-T0, stored_at=epoch_to_datetime(T0)
            ),
        },
        [
            ("A1", "crash", START_TIME + 2, 4, 2, "likely_collision"),
            ("A1", "lost", START_TIME + 2, 4, 2, "lost_contact"),
            ("A1", "stray", START_TIME + 2, 4, 1, "stray_point"),
            ("B2", "outage", START_TIME + 2, 4, 2, "feed_outage"),
            ("A1", "clock", 2.0, 4, 2, "broken_clock"),
        ],
    ),
    "lane_availability": (
        {
            "incoming_vehicles": [
                make_vehicle_list_row("a", 0, 5, 1),
                make_vehicle_list_row("a", 1, 5, 0, collision_cycle=0),
            ]
            + [
                make_vehicle_list_row(str(lane), 2, 5, 0, lane, collision_cycle=0)
                for lane in (0, 1, 2)
            ],
            "outgoing_vehicles": [make_vehicle_list_row("b", 0, 5, 1)],
        },
        [(1, "A1", "incoming", 3, 2, 1, 0.5), (1, "A1", "outgoing", 1, 0, 0, 1.0)],
    ),
    "direction_lookahead": (
        {
            "incoming_vehicles": [
                *(make_vehicle_list_row("a", cycle, 0, 2) for cycle in (0, 1)),
                *(
                    make_vehicle_list_row("wreck", cycle, 2, 4, collision_cycle=0)
                    for cycle in (0, 1)
                ),
                make_vehicle_list_row("beside", 1, 1, 3, lane=1),
            ],
            "outgoing_vehicles": [make_vehicle_list_row("oncoming", 0, 1, 5)],
        },
        [
            (1, "A1", "incoming", 0, "a", 2 / 1.2, True, "wreck", True, "swerve"),
            (1, "A1", "incoming", 1, "a", 3.5 / 1.7, False, "wreck", True, "brake"),
            (1, "A1", "incoming", 1, "beside", 3 / 1.5, True, None, None, "go"),
            (1, "A1", "outgoing", 0, "oncoming", 5.0, False, None, None, "go"),
        ],
    ),
    "traffic_calibration": (
        {
            "incoming_vehicles": [
                make_vehicle_list_row("hits", 0, 1, 4),
                make_vehicle_list_row("hits", 1, 5, 0, collision_cycle=1),
                make_vehicle_list_row("swerves", 0, 5, 1),
                make_vehicle_list_row("swerves", 1, 6, 1, lane=1),
                make_vehicle_list_row("stays", 0, 2, 1, lane=1),
                make_vehicle_list_row("stays", 1, 3, 1, lane=1),
            ],
            "outgoing_vehicles": [make_vehicle_list_row("new", 3, 0, 1)],
        },
        [("A1", 11, 1, 1 / 11, 1.5, 1 / 0.8**2)],
    ),
    "late_rows": (
        LATE_ARRIVAL_TABLES,
        [
            ("69.5", "A1", "69.5", START_TIME + 69.5, T0 + 101, START_TIME + 70, 0),
            ("54", "A1", "54", START_TIME + 54, T0 + 101, START_TIME + 70, 1),
        ],
    ),
    "lateness_tradeoff": (
        LATE_ARRIVAL_TABLES,
        [(0, 3, 0.75), (5, 3, 0.75), (15, 3, 0.75), (30, 2, 0.5)]
        + [(lateness_s, 0, 0.0) for lateness_s in (60, 300, 900, 3600)],
    ),
    "report_loss": (
        {
            "positions": [
                make_position("a", offset_s, int(offset_s))
                for offset_s in (0, 2, 5.99, 8.98, 68.98)
            ]
            + [make_exit_report("left", 0, 200), make_position("left", 10, 0)]
            + [make_position("came back", 0, 50), make_position("came back", 60, 0)]
        },
        [("A1", T0, 4, 1 + 29, 30 / 34)],
    ),
    "feed_outages": (
        {
            "positions": [
                *(make_position("a", offset_s, 0) for offset_s in (0, 10, 40)),
                make_exit_report("a", 20.5, 0),
            ]
        },
        [
            ("A1", START_TIME + 10, START_TIME + 20.5, 10.5, False),
            ("A1", START_TIME + 20.5, START_TIME + 40, 19.5, True),
        ],
    ),
    "stream_feed_outages": (
        {
            "positions": [
                *(make_position("a", offset_s, 0) for offset_s in (0, 10, 40, 60.5)),
                make_exit_report("a", 20.5, 0),
            ]
        },
        [("A1", START_TIME + 10, False), ("A1", START_TIME + 20.5, True)],
    ),
    "position_quality_audit": (
        {
            "positions": [
                make_position("abc1234", 0, 204, lane=1),
                make_position("abc1234", 0, 205, lane=2),
                make_position(
                    "abc123", 0, None, highway="Z9", in_lane="true", unix_time=4e9
                ),
            ]
        },
        [
            (rule, 1, 3)
            for rule in """missing_field bad_time bad_plate bad_flag unknown_highway lane_range
                dist_range repeat""".split()
        ],
    ),
    "unregistered_highways": (
        {
            "positions": [
                make_position("a", 0, 0, highway=name)
                for name in ("A1", "a 1", "Z9", "Z9")
            ]
        },
        [
            ("a 1", 1, epoch_to_datetime(T0), "A1"),
            ("Z9", 2, epoch_to_datetime(T0), None),
        ],
    ),
    "replay_messages": (
        {
            "positions": [
                make_position("a", 0.25, 7, object_id="1"),
                make_position("a,b", 0, 7, object_id="2"),
                make_position("a", 0, 7, in_lane=None, object_id="3"),
            ]
        },
        [
            ("1", epoch_to_datetime(T0 + 0.25), f"A1,a,{T0}.250000,0,7,True", None),
            ("2", epoch_to_datetime(T0), None, "comma_in_name"),
            ("3", epoch_to_datetime(T0), None, "bad_flag"),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a result future per selected job. Small jobs mostly wait, so they run concurrently."""

    def run_job(name, data_dir):
        return collect_rows(JOBS[name](spark, data_dir))

    def write_input_tables(name):
        highways = [make_road("A1", lanes=2)]
        return append_rows(
            tmp_path_factory.mktemp(name), highways=highways, **EXAMPLES[name][0]
        )

    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_job, name, write_input_tables(name)) for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(outcomes, name):
    actual = [dict(enumerate(row.values())) for row in outcomes[name].result()]
    assert_same_rows(actual, [dict(enumerate(row)) for row in EXAMPLES[name][1]])
