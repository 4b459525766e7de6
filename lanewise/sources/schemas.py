"""Declared schemas of the input tables."""

_VEHICLE_LIST_SCHEMA = (
    "run_id bigint, highway string, cycle_no int, plate string, lane int, dist int, speed int, "
    "acceleration int, collision_cycle int, in_lane boolean"
)

TABLE_SCHEMAS = {
    "positions": (
        "object_id string, highway string, plate string, in_lane string, unix_time double, "
        "lane int, dist int, stored_at timestamp"
    ),
    "position_messages": "message_id bigint, received_at timestamp, payload string",
    "position_changes": (
        "change_id bigint, changed_at timestamp, change_type string, object_id string, "
        "full_document string"
    ),
    "highways": (
        "highway string, lanes int, road_size int, speed_limit int, min_speed int, max_speed int, "
        "min_acceleration int, max_acceleration int, collision_duration int, cycle_seconds double"
    ),
    "incoming_vehicles": _VEHICLE_LIST_SCHEMA,
    "outgoing_vehicles": _VEHICLE_LIST_SCHEMA,
    "collisions": (
        "collision_id bigint, highway string, plate string, struck_plate string, "
        "unix_time double, lane int, dist int, logged_at timestamp"
    ),
}

# The subset of position columns used by the motion analysis.
SAMPLE_SCHEMA = "highway string, plate string, unix_time double, lane int, dist int"

# Ingest job output: typed fields for valid messages, payload and reason for quarantined ones.
INGESTED_SCHEMA = (
    "message_id bigint, received_at timestamp, highway string, plate string, unix_time double, "
    "lane int, dist int, in_lane boolean, payload string, reason string, outcome string"
)
