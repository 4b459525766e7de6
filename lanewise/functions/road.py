"""Column expressions for vehicle position and motion."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, pmod, shiftright, when

from lanewise.rules import EXITED, MAX_PLAUSIBLE_SPEED

# A plate is seven ASCII letters or digits.
PLATE_PATTERN = r"\A[0-9a-zA-Z]{7}\z"

_INT_RANGE = 2**32
_INT_MIN = -(2**31)


def is_exit_notice() -> Column:
    """Check whether ``in_lane`` indicates that the vehicle left the road. Never returns null."""
    return col("in_lane").eqNullSafe(EXITED)


def is_valid_plate(plate: Column) -> Column:
    """Check that the text matches the license plate format."""
    return plate.rlike(PLATE_PATTERN)


def is_plausible_speed(speed: Column) -> Column:
    """Check that a speed, in cells per second, is physically plausible."""
    return speed.between(0, MAX_PLAUSIBLE_SPEED)


def cells_between(start_col: str, end_col: str) -> Column:
    """Return the signed distance between two dist columns, as a long to avoid overflow."""
    return col(end_col).cast("long") - col(start_col)


def project_position(
    dist: Column, speed: Column, acceleration: Column, seconds: float
) -> Column:
    """Return a vehicle's position after ``seconds`` at constant acceleration."""
    return dist + speed * seconds + acceleration * (seconds * seconds / 2)


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls. ``low`` applies if the bounds cross."""
    return when(value.isNotNull(), greatest(least(value, high), low))


def pack_int_pair(major: Column, minor: Column) -> Column:
    """Pack two 32-bit integers into one long that preserves the pair's sort order.

    ``max`` over a long uses a hash aggregate, whereas ``max`` over a struct forces a sort.
    """
    return major.cast("long") * _INT_RANGE + (minor.cast("long") - _INT_MIN)


def unpack_int_pair(packed: Column) -> tuple[Column, Column]:
    """Recover the two integers packed by :func:`pack_int_pair`."""
    major = shiftright(packed, 32)
    minor = pmod(packed, _INT_RANGE) + _INT_MIN
    return major.cast("int"), minor.cast("int")
