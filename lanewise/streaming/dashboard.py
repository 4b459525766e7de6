"""Dashboard count metrics, each stored in a single-row table."""

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, lit, zeroifnull

from lanewise.config import JobConfig
from lanewise.operators.counts import estimate_distinct
from lanewise.sources.files import Location
from lanewise.sources.scratch import get_job_folder
from lanewise.sources.snapshots import SnapshotTable
from lanewise.streaming.runner import StreamJob, make_record_publisher, for_each_batch

# Minimum interval between dashboard refreshes in live mode.
REFRESH_S = 2

# Column holding each stored record's last update timestamp.
UPDATED_AT = "updated_at"

# Maps each metric to the column whose distinct values it counts.
COUNTED_COLUMNS = {"highways_count": "highway", "vehicles_count": "plate"}


def maintain_distinct_count(
    positions: DataFrame, metric: str, config: JobConfig
) -> StreamJob:
    """Maintain one of the ``COUNTED_COLUMNS`` metrics, using a single fixed-size sketch as state."""
    folder = get_job_folder(positions.sparkSession, config, metric)
    table = build_metric_table(folder / "table", metric)
    record = build_metric_record(
        positions, estimate_distinct(COUNTED_COLUMNS[metric]).alias(metric)
    )
    publish = make_record_publisher(positions.sparkSession, config)

    def write_batch(batch_df: DataFrame, batch_id: int | None) -> bool:
        is_new = table.replace(with_updated_at(batch_df), batch_id)
        publish(table.record)
        return is_new

    def read() -> DataFrame:
        if not (query.isActive or table.exists()):
            write_batch(
                build_metric_record(table.read(), count("*").alias(metric)), None
            )
        return table.record().drop(UPDATED_AT)

    query = for_each_batch(record, write_batch, folder, config, "complete")
    return StreamJob([query], read)


def maintain_dashboard(positions: DataFrame, config: JobConfig) -> StreamJob:
    """Run both distinct-count jobs and maintain the dashboard record built from their tables.

    In live mode, a third query streams the jobs' commit logs, so it triggers only after one of them
    commits a batch, and at most once every ``REFRESH_S`` seconds.
    """
    spark = positions.sparkSession
    folder = get_job_folder(spark, config, "dashboard")
    count_config = replace(config, output=folder.path, console=False, publish=None)
    count_jobs = [
        maintain_distinct_count(positions, metric, count_config)
        for metric in COUNTED_COLUMNS
    ]
    metrics = ["highways_count", "vehicle_count"]
    table = build_metric_table(folder / "table", *metrics)
    publish = make_record_publisher(spark, config)
    queries = [query for job in count_jobs for query in job.queries]

    def read() -> DataFrame:
        return table.record().select(*metrics)

    def refresh(*_args: object) -> None:
        current = combine_metric_records(*(job.read() for job in count_jobs)).toDF(
            "metric_id", *metrics
        )
        if not table.exists() or current.first()[1:] != read().first():
            table.replace(with_updated_at(current))
        publish(table.record)

    if not config.live:
        StreamJob(queries, read).wait()
        refresh()
        return StreamJob(queries, read)
    commit_logs = folder / f"{{{','.join(COUNTED_COLUMNS)}}}/checkpoint/commits/*"
    refresh_config = replace(config, trigger_s=REFRESH_S)
    refresh_query = for_each_batch(
        spark.readStream.text(commit_logs.path), refresh, folder, refresh_config
    )
    return StreamJob([*queries, refresh_query], read)


def build_metric_table(
    folder: Location, *metrics: str, sketches: Iterable[str] = ()
) -> SnapshotTable:
    """Build a single-row metrics table, with a ``_sketch`` column for each name in ``sketches``."""
    columns = [f"{name} bigint" for name in metrics]
    columns += [f"{name}_sketch binary" for name in sketches]
    return SnapshotTable(
        folder, ", ".join(["metric_id int", *columns, f"{UPDATED_AT} timestamp"])
    )


def with_updated_at(record: DataFrame) -> DataFrame:
    """Set the ``updated_at`` column to the current timestamp."""
    return record.withColumn(UPDATED_AT, current_timestamp())


def build_metric_record(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate all rows into a single record with ``metric_id`` 1."""
    return df.agg(lit(1).alias("metric_id"), *agg_exprs)


def combine_metric_records(*records: DataFrame) -> DataFrame:
    """Combine several metric records into one. Metrics from empty tables default to zero."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), records
    ).drop("metric_id")
    agg_exprs = [zeroifnull(F.max(name)).alias(name) for name in unioned.columns]
    return build_metric_record(unioned.coalesce(1), *agg_exprs)
