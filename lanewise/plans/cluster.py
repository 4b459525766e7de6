"""A cluster smoke test that needs no input data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, hypot, rand

from lanewise.sources.scratch import materialize


def cluster_check(
    spark: SparkSession, _data_dir: str = "", darts: int = 100_000
) -> DataFrame:
    """Estimate pi by Monte Carlo to verify that executors run and share the scratch directory."""
    is_hit = hypot(rand(), rand()) < 1
    samples = materialize(spark.range(darts).select(is_hit.alias("is_hit")))
    return samples.agg(
        count("*").alias("darts"), (4 * count_if("is_hit") / count("*")).alias("pi")
    )
