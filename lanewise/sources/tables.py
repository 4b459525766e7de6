"""Batch readers. Each table is a ``NAME.parquet`` file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from lanewise.sources.files import Location
from lanewise.sources.schemas import TABLE_SCHEMAS

MAX_BROADCAST_REGISTER_BYTES = 8 * 2**20

# Approximate size of a telemetry row in compressed Parquet.
BYTES_PER_ROW = 16


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path under the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of the table's files in bytes."""
    return Location(spark, table_path(data_dir, name)).size()


def estimate_row_count(spark: SparkSession, data_dir: str, name: str) -> int:
    """Estimate the table's row count from its file size, without running a Spark job."""
    return table_bytes(spark, data_dir, name) // BYTES_PER_ROW


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a job to infer it from file footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the road register, with a broadcast hint if its files are small enough.

    A larger register uses a shuffle join, where adaptive query execution splits skewed highways.
    """
    register = read_table(spark, data_dir, "highways")
    can_broadcast = (
        table_bytes(spark, data_dir, "highways") <= MAX_BROADCAST_REGISTER_BYTES
    )
    return broadcast(register) if can_broadcast else register
