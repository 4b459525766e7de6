"""Streaming readers for the input tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft
from pyspark.sql.types import StructType

from lanewise.config import Feed, JobConfig
from lanewise.operators import messages
from lanewise.sources.files import Location
from lanewise.sources.schemas import INGESTED_SCHEMA, TABLE_SCHEMAS
from lanewise.sources.tables import table_path

_ADAPTED_FORMATS = ("kafka", "ingested", "mongodb", "documents")

# A message ID packs the Kafka offset into its low bits and the partition into its high bits.
_OFFSET_BITS = 48


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    config: JobConfig,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a table as a stream, using its declared schema or a narrower one.

    The source is the table's entry in ``config.feeds``, falling back to its files in ``data_dir``.
    Some formats use an adapter: 'kafka' reads raw messages from one topic, and 'ingested' reads
    positions from the ingest job's output table. 'documents' and 'mongodb' parse positions from
    document store records, in JSON Lines files and the store's change stream respectively.
    """
    feed = _resolve_feed(data_dir, table_name, config)
    reader = spark.readStream.options(**feed.options)
    if feed.format == "kafka":
        return kafka_records_to_messages(reader.format("kafka").load())
    if feed.format == "ingested":
        ingested_df = read_ingested(spark, feed.path, **feed.options)
        return messages.messages_to_positions(messages.get_valid_messages(ingested_df))
    if feed.format == "mongodb":
        changes_df = reader.format("mongodb").schema("fullDocument string").load()
        return messages.documents_to_positions(changes_df.toDF("full_document"))
    path = feed.path and _to_stream_path(Location(spark, feed.path))
    if feed.format == "documents":
        return messages.documents_to_positions(reader.text(path).toDF("full_document"))
    return (
        reader.format(feed.format)
        .schema(schema or TABLE_SCHEMAS[table_name])
        .load(path)
    )


def read_stream_inferred(
    spark: SparkSession, data_dir: str, table_name: str, config: JobConfig
) -> DataFrame:
    """Read a table as a stream, inferring the schema from its existing data.

    Formats that use an adapter keep their fixed schema.
    """
    feed = _resolve_feed(data_dir, table_name, config)
    if feed.format in _ADAPTED_FORMATS:
        return read_stream(spark, data_dir, table_name, config)
    schema = (
        spark.read.format(feed.format).options(**feed.options).load(feed.path).schema
    )
    return read_stream(spark, data_dir, table_name, config, schema)


def read_ingested(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read the ingest job's output table as a stream, including quarantined messages."""
    return spark.readStream.options(**options).schema(INGESTED_SCHEMA).parquet(path)


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records from a single topic to the message table schema."""
    message_id = shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")
    return records_df.select(
        message_id.alias("message_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def _resolve_feed(data_dir: str, table_name: str, config: JobConfig) -> Feed:
    return config.feeds.get(table_name) or Feed(table_path(data_dir, table_name))


def _to_stream_path(location: Location) -> str:
    """Convert a single-file path to a glob, since file streams require a folder or a glob."""
    if not location.is_file():
        return location.path
    return re.sub(r"[^/]+\Z", r"{\g<0>}", location.path)
