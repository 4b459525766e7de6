"""Telemetry conventions shared by all jobs.

A highway is a sequence of cells with lanes numbered from 0. Each vehicle reports once per cycle,
sends one exit notice at the end of the road, and stops reporting after a collision.
"""

# Plate comes first: Spark sorts on a prefix of the first key, and plate is more selective.
VEHICLE_KEYS = ("plate", "highway")

# The two values of a report's in_lane flag.
ON_ROAD = "True"
EXITED = "False"

# Sender timestamps (epoch seconds) at or above this are invalid, typically sent in milliseconds.
MAX_UNIX_TIME = 4e9

CYCLE_S = 2
HOUR_S = 3600
DAY_S = 86400

# A vehicle that has not reported for more than 20 cycles is considered inactive.
SILENCE_S = 20 * CYCLE_S

# Speeds above these thresholds (cells per second and cells per cycle) indicate a sender error.
MAX_PLAUSIBLE_SPEED = 10
MAX_CYCLE_SPEED = MAX_PLAUSIBLE_SPEED * CYCLE_S

# Highway segment length, in cells, for aggregations by location.
SEGMENT_CELLS = 20

# Defaults for highways missing from the road register. Speeds are in cells per cycle.
DEFAULT_ROAD = {
    "lanes": 5,
    "road_size": 200,
    "speed_limit": 5,
    "min_speed": 1,
    "max_speed": 5,
    "min_acceleration": -1,
    "max_acceleration": 1,
    "collision_duration": 20,
    "cycle_seconds": 2.0,
}
