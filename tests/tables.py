"""Builders for small test input tables. All rows, including the corrupted ones, are synthetic."""

import itertools
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lanewise.rules import DEFAULT_ROAD
from lanewise.sources.schemas import TABLE_SCHEMAS

# Base epoch timestamp, aligned to day, window and time-block boundaries.
T0 = 1_741_824_000
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = itertools.count(1)


def epoch_to_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_position(
    plate, time_offset, dist, lane=0, highway="A1", in_lane="True", **overrides
) -> dict:
    """Build a position row with event and storage times ``time_offset`` seconds after ``T0``."""
    return {
        "object_id": f"{next(_id_counter):024x}",
        "highway": highway,
        "plate": plate,
        "in_lane": in_lane,
        "unix_time": float(T0 + time_offset),
        "lane": lane,
        "dist": dist,
        "stored_at": epoch_to_datetime(T0 + time_offset),
    } | overrides


def make_redelivered_row(row: dict, **overrides) -> dict:
    return row | {"object_id": f"{next(_id_counter):024x}"} | overrides


def make_message(payload, time_offset=0) -> dict:
    return {
        "message_id": next(_id_counter),
        "received_at": epoch_to_datetime(T0 + time_offset),
        "payload": payload,
    }


def format_payload(row: dict) -> str:
    return "{highway},{plate},{unix_time},{lane},{dist},{in_lane}".format(**row)


def make_change_event(change_type, object_id, time_offset, document=None) -> dict:
    return {
        "change_id": next(_id_counter),
        "changed_at": epoch_to_datetime(T0 + time_offset),
        "change_type": change_type,
        "object_id": object_id,
        "full_document": (
            json.dumps(document) if isinstance(document, dict) else document
        ),
    }


def make_collision(
    plate, struck_plate, time_offset, dist=0, highway="A1", **overrides
) -> dict:
    return {
        "collision_id": next(_id_counter),
        "highway": highway,
        "plate": plate,
        "struck_plate": struck_plate,
        "unix_time": float(T0 + time_offset),
        "lane": 0,
        "dist": dist,
        "logged_at": epoch_to_datetime(T0),
    } | overrides


def make_vehicle_list_row(
    plate, cycle_no, dist, speed, lane=0, collision_cycle=None
) -> dict:
    """Build a row for a highway's incoming or outgoing vehicle list."""
    vehicle_state = {
        "cycle_no": cycle_no,
        "lane": lane,
        "dist": dist,
        "speed": speed,
        "acceleration": 0,
    }
    return {
        "run_id": 1,
        "highway": "A1",
        "plate": plate,
        **vehicle_state,
        "collision_cycle": collision_cycle,
    }


def make_road(highway, **overrides) -> dict:
    return {"highway": highway, **DEFAULT_ROAD, **overrides}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema([(c, _ARROW_TYPES[dtype]) for c, dtype in columns])
    )


def append_rows(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table under ``data_dir`` and return that directory."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file, then rename it so a running stream never reads a partial file.
        temp_path = table_dir / f".{next(_id_counter)}.parquet"
        pq.write_table(make_arrow_table(table_name, rows), temp_path)
        temp_path.rename(table_dir / temp_path.name[1:])
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all input tables with many ties, boundary values, nulls, duplicates and outliers."""
    rng = random.Random(seed)
    positions = _generate_edge_case_positions(rng)
    for part in range(3):
        append_rows(data_dir, positions=positions[part::3])
    return append_rows(
        data_dir,
        highways=_EDGE_CASE_ROADS,
        position_messages=_generate_edge_case_messages(rng, positions),
        position_changes=_generate_edge_case_changes(rng, positions),
        incoming_vehicles=_generate_edge_case_vehicle_list(rng),
        outgoing_vehicles=_generate_edge_case_vehicle_list(rng),
        collisions=_generate_edge_case_collisions(rng, positions),
    )


_EDGE_CASE_ROADS = [
    make_road("A1", lanes=3, road_size=60, speed_limit=4),
    make_road("a1", lanes=1, cycle_seconds=1.0, max_speed=8, collision_duration=3),
    make_road("Rua São, 5", lanes=0, min_speed=4, max_speed=2, cycle_seconds=0.0),
    make_road(
        "B2", lanes=4, road_size=INT_MAX, max_speed=INT_MAX, collision_duration=INT_MAX
    ),
    make_road("unused"),
]
_HIGHWAYS = ["A1", "A1", "A1", "a1", "B2", "A1 ", "", "Rua São, 5", "Rua São, 5"]
# The last two sort differently by code point and by UTF-16 code unit.
_EDGE_CASE_PLATES = [
    "",
    "car0001 ",
    "CAR0001",
    "car0001\n",
    "a\0b",
    "a\0c",
    "Ａ",
    "\U0001f697",
]
_PLATES = [f"car{number:04d}" for number in range(40)] + _EDGE_CASE_PLATES


def _generate_edge_case_positions(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(260):
        start_offset = (
            rng.choice([-30, -30, 480, 3570, 90_000, -T0]) + rng.randrange(80) / 2
        )
        rows += _generate_trajectory(
            rng,
            rng.choice(_PLATES),
            rng.choice(_HIGHWAYS),
            start_offset,
            rng.randrange(1, 25),
        )
    # Add one vehicle that drives continuously, one that always speeds and one with many short trips.
    rows += [
        make_position("car0001", step * 7.5, step * 3, step % 2)
        for step in range(-150, 300)
    ]
    rows += [
        make_position("car0002", step * 40, step * 130, highway="B2")
        for step in range(-30, 30)
    ]
    for step in range(-200, 200):
        in_lane = rng.choice(["True", "False"])
        rows.append(
            make_position(
                "car0003", step / 16, step, 0, rng.choice(["A1", "B2", "a1"]), in_lane
            )
        )

    corruptions = [
        *(
            {name: None}
            for name in ("highway", "plate", "in_lane", "unix_time", "lane", "dist")
        ),
        *({"unix_time": time} for time in (NAN, INF, -INF, -1.0, 0.0, 4e9, 1.7e12)),
        *(
            {name: value}
            for name in ("lane", "dist")
            for value in (INT_MIN, INT_MAX, -1, 99)
        ),
        *({"in_lane": in_lane} for in_lane in ("False", "false", "", "None", "True\n")),
    ]
    for row in rng.sample(rows, 900):
        delay = timedelta(seconds=rng.choice([0, 0.4, 29, 31, 50, 70, 4000]))
        corruption = rng.choice(corruptions) if rng.random() < 0.5 else {}
        for _ in range(rng.choice([1, 1, 1, 2, 4])):
            rows.append(
                make_redelivered_row(
                    row, stored_at=row["stored_at"] + delay, **corruption
                )
            )
    rng.shuffle(rows)
    return rows


def _generate_trajectory(
    rng: random.Random, plate: str, highway: str, time_offset: float, length: int
) -> list[dict]:
    rows = []
    dist = rng.randrange(7)
    lane = rng.randrange(3)
    dist_deltas = rng.choice([[0, 1, 1], [2, 3], [5, 6, 7, 8], [-1, 0, 3, 9]])
    for remaining in range(length, 0, -1):
        is_exit = rng.random() < (0.7 if remaining == 1 else 0.02)
        rows.append(
            make_position(
                plate, time_offset, dist, lane, highway, "False" if is_exit else "True"
            )
        )
        time_offset += rng.choice(
            [2] * 20 + [0.25, 0.5, 4, 6, 10, 10.25, 15, 40, 40.000001]
        )
        dist += rng.choice(dist_deltas)
        lane += rng.choice([0] * 10 + [-1, 1])
    return rows


def _generate_edge_case_messages(
    rng: random.Random, positions: list[dict]
) -> list[dict]:
    payloads = [format_payload(row) for row in positions[:300]]
    payloads += [format_payload(row | {"dist": 5}) for row in positions[:100]]
    for plate in _PLATES:
        payloads += [
            format_payload(row)
            for row in _generate_trajectory(rng, plate, "C3", rng.randrange(20), 12)
        ]
    payloads += [
        None,
        "",
        ",,,,,",
        "A1,p,1,2,3",
        "A1,p,1,2,3,True,",
        '"A,1",p,1,2,3,True',
    ]
    numbers = [
        " 7 ",
        "+7",
        "-0",
        "007",
        "7.0",
        "7\n",
        "\t7",
        "٧",
        "",
        "x",
        "- 7",
        "0" * 40,
    ]
    payloads += [
        f"A1,p,5,{number},1,True" for number in [*numbers, INT_MIN, INT_MAX + 1]
    ]
    times = [
        "5.",
        ".5",
        "1e3",
        " 5",
        "5\n",
        "-5",
        "nan",
        "4000000000",
        "3999999999.9",
        "9" * 400,
    ]
    payloads += [f",,{time},1,1,False" for time in times]
    payloads += [f"A1,p,5,1,1,{in_lane}" for in_lane in ("true", "True\n", " True", "")]
    return [
        make_message(payload, rng.randrange(5))
        for payload in payloads + rng.sample(payloads, 80)
    ]


def _generate_edge_case_changes(
    rng: random.Random, positions: list[dict]
) -> list[dict]:
    field_values = {
        "plate": ["car0001", "ç\U0001f697", 'a"b', "", 1234567, None, True, ["x"]],
        "highway": ["A1", "12", 12, {"name": "A1"}],
        "lane": [
            1,
            -1,
            "2",
            "02",
            "+2",
            " 2",
            1.0,
            "1.0",
            True,
            INT_MAX + 1,
            str(INT_MIN),
            None,
        ],
        "dist": [5, 40.5, "x", INT_MAX, 10**30, "1e2"],
        "unix_time": [
            f"{T0}.884794",
            T0 + 0.463877,
            17,
            "1e3",
            "unset",
            "NaN",
            ".5",
            False,
        ],
        "Plate": ["other"],
        "retries": [1, 10**25, 10**45, None],
        "ratio": [1, 0.5],
        "nothing": [None],
        "sensor": [{"plate": "inner"}, {}],
        "tags": [[], [1, "a"]],
        "verified": [True, False],
    }
    invalid_payloads = [
        None,
        "",
        "[]",
        "null",
        "7",
        '"text"',
        '{"plate": "x"',
        '{"lane": 1} x',
        "{}{}",
        "{}",
    ]
    object_ids = [row["object_id"] for row in positions[:40]] + [
        f"new{n}" for n in range(60)
    ]
    events = []
    for _ in range(400):
        document = {
            name: rng.choice(field_values[name])
            for name in rng.sample(list(field_values), 8)
        }
        payload = json.dumps(
            document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        change_type = rng.choice(["insert", "insert", "replace", "delete", "drop"])
        if change_type == "delete" or rng.random() < 0.15:
            payload = rng.choice(invalid_payloads)
        events.append(
            make_change_event(
                change_type, rng.choice(object_ids), rng.randrange(4), payload
            )
        )
    return events + rng.sample(events, 40)


def _generate_edge_case_vehicle_list(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": rng.randrange(2),
            "highway": rng.choice(["a1", "B2", "elsewhere"]),
            "cycle_no": rng.choice([0, 0, 0, 5, 30, INT_MAX]),
            "plate": rng.choice(_PLATES[-12:]),
            "lane": 0,
            "dist": rng.choice([0, 0, 0, 1]),
            "speed": rng.randrange(3),
            "acceleration": 0,
            "collision_cycle": rng.choice([None] * 8 + [0, 0, 4, INT_MAX]),
            "in_lane": rng.choice([True, None]),
        }
        for _ in range(300)
    ]


def _generate_edge_case_collisions(
    rng: random.Random, positions: list[dict]
) -> list[dict]:
    complete_rows = [row for row in positions if None not in row.values()]
    collisions = []
    for row in rng.sample(complete_rows, 160):
        time = row["unix_time"] + rng.choice([0, 0, 0.5, 15, 15.25, 30, 40, -2])
        struck_plate = rng.choice([None, row["plate"], *rng.sample(_PLATES, 4)])
        dist = rng.choice([row["dist"]] * 5 + [None, 30, INT_MIN])
        collisions.append(
            make_collision(
                row["plate"], struck_plate, 0, dist, row["highway"], unix_time=time
            )
        )
    for time in (NAN, NAN, INF, INF, -INF, 1e300, 1e300, -1e300, -3.0, -43.0):
        collisions.append(make_collision("car0001", "car0002", 0, 20, unix_time=time))
    collisions += [
        make_collision(f"link{n}", f"link{n + 1}", 40 * n + (n > 20) / 4)
        for n in range(30)
    ]
    ids = rng.sample(range(-50, 1000), len(collisions))
    return [
        collision | {"collision_id": collision_id}
        for collision, collision_id in zip(collisions, ids)
    ]
