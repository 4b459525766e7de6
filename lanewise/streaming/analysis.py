"""Streaming jobs that read position documents and publish window aggregates and distinct counts."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lanewise.config import Feed, JobConfig
from lanewise.operators import messages
from lanewise.sources.publishing import read_published
from lanewise.sources.scratch import get_job_folder
from lanewise.streaming.dashboard import COUNTED_COLUMNS, maintain_distinct_count
from lanewise.streaming.revisions import GROUP_SCHEMA
from lanewise.streaming.runner import StreamJob
from lanewise.streaming.windows import append_motion

_PUBLISHED_SCHEMA = (
    f"{GROUP_SCHEMA}, reports bigint, speed double, acceleration double, future_position double, "
    "is_speeding boolean"
)


def publish_analysis(changes: DataFrame, config: JobConfig) -> StreamJob:
    """Publish the ``aggregations``, ``highways_count`` and ``vehicles_count`` collections.

    The target is ``config.publish``, defaulting to a directory under the job folder. The job's
    result is the union of all three collections, read back from the target.
    """
    spark = changes.sparkSession
    folder = get_job_folder(spark, config, "analysis")
    target = config.publish or Feed((folder / "target").path)

    def build_config(collection: str) -> JobConfig:
        return replace(
            config, output=folder.path, publish=target.collection(collection)
        )

    def read_collection(collection: str, schema: str) -> DataFrame:
        records = read_published(spark, target.collection(collection), schema)
        return records.select(lit(collection).alias("collection_name"), "*")

    def read() -> DataFrame:
        collections = [read_collection("aggregations", _PUBLISHED_SCHEMA)]
        for metric, count_job in count_jobs.items():
            # Reading a count job that processed no batches makes it write and publish a zero.
            count_job.read()
            record = read_collection(metric, f"`{target.key}` int, {metric} bigint")
            collections.append(
                record.toDF("collection_name", "metric_id", "metric_count")
            )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), collections
        )

    positions = messages.documents_to_positions(changes)
    count_jobs = {
        name: maintain_distinct_count(positions, name, build_config(name))
        for name in COUNTED_COLUMNS
    }
    metrics_job = StreamJob(
        [query for job in count_jobs.values() for query in job.queries], read
    )
    try:
        motion_job = append_motion(positions, build_config("aggregations"))
    except Exception:
        metrics_job.stop()
        raise
    return StreamJob([*metrics_job.queries, *motion_job.queries], read)
