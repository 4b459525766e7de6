"""Start and await streaming queries with checkpoint, trigger and state store settings."""

import json
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lanewise.config import JobConfig
from lanewise.session import (
    Settings,
    get_unset_settings,
    get_single_machine_settings,
    temporary_settings,
)
from lanewise.sources.files import Location
from lanewise.sources.publishing import PublishedRecord, publish_batch
from lanewise.sources.scratch import scratch_scope
from lanewise.sources.sinks import AppendTable

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STATE_STORE_CONF_PREFIX = f"{_STREAMING_CONF_PREFIX}.stateStore"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# A query copies the session configuration on startup, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A set of running streaming queries and a ``read`` callable for their current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> None:
        """Block until the backlog is processed or a live run is stopped.

        If any query fails, the remaining queries are stopped.
        """
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def result(self) -> DataFrame:
        """Wait for the job to terminate and return its output."""
        self.wait()
        return self.read()

    def stop(self) -> None:
        """Stop all queries. The job can be restarted with the same output folder."""
        for query in self.queries:
            query.stop()


def append_to_table(
    stream_df: DataFrame,
    folder: Location,
    config: JobConfig,
    partition_by: Sequence[str] = (),
    waits_for_watermark: bool = True,
) -> StreamJob:
    """Append the stream's rows exactly once to the Parquet table ``folder/table`` and publish them.

    Publishing runs as a separate query that streams from the table, so a target that is added
    later or recovers from an outage still receives every row.
    """
    spark = stream_df.sparkSession
    path = (folder / "table").path
    writer = stream_df.writeStream.format("parquet").option("path", path)
    query = _start_query(
        writer.partitionBy(list(partition_by)), folder, config, waits_for_watermark
    )
    job = StreamJob([query], lambda: spark.read.schema(stream_df.schema).parquet(path))
    if not config.publish:
        return job
    if not config.live:
        job.wait()
    appended_df = spark.readStream.schema(stream_df.schema).parquet(path)
    publish = make_batch_publisher(folder / "publishing", config)
    publish_query = for_each_batch(appended_df, publish, folder / "publishing", config)
    return StreamJob([query, publish_query], job.read)


def append_batches(
    stream_df: DataFrame,
    table: AppendTable,
    write_batch: Callable[[DataFrame, int], bool | None],
    folder: Location,
    config: JobConfig,
    output_mode: str = "append",
) -> StreamJob:
    """Append each micro-batch's results to the table with ``write_batch`` and publish them."""
    publish = make_batch_publisher(folder, config)

    def write_and_publish(batch_df: DataFrame, batch_id: int) -> bool | None:
        is_new = write_batch(batch_df, batch_id)
        if config.publish and table.last_batch() == batch_id:
            publish(table.read_batch(batch_id), batch_id)
        return is_new

    query = for_each_batch(stream_df, write_and_publish, folder, config, output_mode)
    return StreamJob([query], table.read)


def make_batch_publisher(
    folder: Location, config: JobConfig
) -> Callable[[DataFrame, int], bool]:
    """Return a callback that publishes micro-batches of the query checkpointed in ``folder``.

    Batch names include the query ID, so they are unique across queries.
    """

    def publish(batch_df: DataFrame, batch_id: int) -> bool:
        query_id = json.loads((folder / "checkpoint/metadata").read_text())["id"]
        return publish_batch(batch_df, config.publish, f"{query_id}-{batch_id}")

    return publish


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], bool | None],
    folder: Location,
    config: JobConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its batch ID.

    ``write_batch`` returns ``False`` if the batch was already written.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            is_new = write_batch(batch_df, batch_id)
        if is_new is False:
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(
        writer, folder, config, waits_for_watermark=output_mode == "append"
    )


def make_record_publisher(
    spark: SparkSession, config: JobConfig
) -> Callable[[Callable[[], DataFrame]], None]:
    """Return a callback that prints a job's record and overwrites it in the publish target.

    Each step runs only if it is enabled in ``config``.
    """
    published_record = config.publish and PublishedRecord(spark, config.publish)

    def publish_record(read_record: Callable[[], DataFrame]) -> None:
        if config.console:
            print_rows(read_record())
        if published_record:
            published_record.replace(read_record())

    return publish_record


def print_rows(df: DataFrame) -> None:
    """Print every row, fetching only one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def require_no_publish_target(config: JobConfig) -> None:
    """Raise if a publish target is set. Used by upsert jobs, whose tables cannot be published."""
    if config.publish:
        raise ValueError(
            "this job keeps a table of changing rows and cannot publish it"
        )


def _start_query(
    writer: DataStreamWriter,
    folder: Location,
    config: JobConfig,
    waits_for_watermark: bool,
) -> StreamingQuery:
    if config.live:
        writer = writer.trigger(
            processingTime=f"{int(config.trigger_s * 1000)} milliseconds"
        )
    else:
        writer = writer.trigger(availableNow=True)
    writer = writer.option("checkpointLocation", (folder / "checkpoint").path)

    # A no-data micro-batch emits buffered rows and advances the watermark for the next run. A
    # one-off run that buffers no rows needs neither.
    enable_no_data_batches = (
        waits_for_watermark or config.live or config.output is not None
    )
    with _QUERY_START_LOCK:
        settings = {
            **get_unset_settings(
                folder.spark,
                _get_tuning_settings(folder, config.live, enable_no_data_batches),
            ),
            f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled": enable_no_data_batches,
        }
        with temporary_settings(folder.spark, settings):
            return writer.start()


def _get_tuning_settings(
    folder: Location, live: bool, enable_no_data_batches: bool
) -> Settings:
    """Return tuning defaults. They do not affect results, so the session may override them."""
    settings = {
        # Store state on disk, since a backlog's open windows may not fit in executor heap memory.
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": True,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": live,
        f"{_STATE_STORE_CONF_PREFIX}.unloadOnCommit": not enable_no_data_batches,
        # Without this, all of a vehicle's reports are shuffled to one task before sessions merge.
        f"{_STREAMING_CONF_PREFIX}.sessionWindow.merge.sessions.in.local.partition": True,
        **get_single_machine_settings(folder.spark),
    }
    if folder.is_local():
        # On a local disk, the default manager spawns a shell process for every rename.
        settings[f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass"] = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    return settings
