"""Publish results to an external target: a folder of files or any store with a Spark connector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, struct, to_json
from pyspark.sql.types import StructType

from lanewise.config import Feed
from lanewise.sources.files import Location, OwnFolder
from lanewise.sources.snapshots import SnapshotTable


def publish(df: DataFrame, target: Feed) -> None:
    """Append rows to the target. Stores that upsert by ``target.key`` keep the latest per key."""
    df.write.save(target.path, target.format, "append", **target.options)


def publish_batch(df: DataFrame, target: Feed, batch_name: str) -> bool:
    """Publish a micro-batch idempotently. Return False if a file target already contains it.

    Files are committed atomically to a folder named after the batch. For other stores, each row
    is keyed by a hash of its values.
    """
    if not target.is_files:
        publish(df.withColumn(target.key, sha2(to_json(struct("*")), 256)), target)
        return True
    folder = Location(df.sparkSession, target.path)
    if (folder / f"batch={batch_name}").exists():
        return False
    staging = OwnFolder(folder.beside(f"_{folder.name}.work"), "staged")
    df.write.save(staging.location.path, target.format, **target.options)
    staging.rename_to(folder / f"batch={batch_name}")
    return True


def read_published(
    spark: SparkSession, target: Feed, schema: StructType | str
) -> DataFrame:
    """Read the target's published rows as a downstream consumer would see them."""
    if target.is_files and not Location(spark, target.path).exists():
        return spark.createDataFrame([], schema)
    return spark.read.load(target.path, target.format, schema, **target.options).drop(
        "batch"
    )


class PublishedRecord:
    """A single record in the target, with its ``metric_id`` column renamed to ``target.key``."""

    def __init__(self, spark: SparkSession, target: Feed) -> None:
        self.target = target
        self.files = None
        if target.is_files:
            folder = Location(spark, target.path)
            self.files = SnapshotTable(
                folder, StructType(), (), target.format, **target.options
            )

    def replace(self, record_df: DataFrame) -> None:
        """Upsert the record into the target."""
        keyed_df = record_df.withColumnRenamed("metric_id", self.target.key)
        if self.files:
            self.files.replace(keyed_df)
        else:
            publish(keyed_df, self.target)
