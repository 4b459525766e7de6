"""Helpers shared by the message and document parsers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a single-row generator so it is evaluated only once.

    Catalyst would inline a plain projection into every filter that uses it, reparsing each row.
    """
    return rows.withColumn(name, explode(array(value)))
