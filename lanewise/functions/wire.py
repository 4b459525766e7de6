"""Field parsers and formatters for the queue's wire format: CSV without a header or quoting."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, floor, least, lit, lpad, when

from lanewise.functions.clock import is_valid_time
from lanewise.rules import EXITED, ON_ROAD

# Message fields in wire order.
WIRE_FIELDS = ("highway", "plate", "unix_time", "lane", "dist", "in_lane")

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_SECONDS_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign and space padding; return null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_time(text: Column) -> Column:
    """Parse epoch seconds in plain decimal notation; return null if malformed or out of range."""
    seconds = when(text.rlike(_SECONDS_PATTERN), text.try_cast("double"))
    return when(is_valid_time(seconds), seconds)


def parse_flag(text: Column) -> Column:
    """Parse the in-lane flag as a boolean; return null unless it matches a flag value exactly."""
    return when(text == ON_ROAD, True).when(text == EXITED, False)


def format_time(seconds: Column) -> Column:
    """Format valid epoch seconds in plain decimal notation, to the nearest microsecond."""
    whole_seconds = floor(seconds)
    micros = least(floor((seconds - whole_seconds) * 1e6 + 0.5), lit(999_999))
    return concat_ws(".", whole_seconds, lpad(micros.cast("string"), 6, "0"))


def format_flag(flag: Column) -> Column:
    """Format the in-lane flag as the string used in messages and in the position store."""
    return when(flag, ON_ROAD).when(~flag, EXITED)
