"""Jobs that ingest reports from the message queue and the store's change feed into durable tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp

from lanewise.config import JobConfig
from lanewise.functions.wire import WIRE_FIELDS
from lanewise.operators import messages, tracks
from lanewise.operators.ordering import get_max_rows
from lanewise.sources.scratch import cached, get_job_folder
from lanewise.sources.sinks import AppendTable, UpsertTable
from lanewise.streaming.runner import (
    StreamJob,
    append_batches,
    append_to_table,
    for_each_batch,
    require_no_publish_target,
)
from lanewise.streaming.watermarks import CLOCK, with_gap_watermark

MIRRORED_COLUMNS = ("object_id", "highway", "plate", "unix_time", "lane", "dist")


def ingest_messages(queue: DataFrame, config: JobConfig) -> StreamJob:
    """Decode each message and route it to the position store or to quarantine.

    These are the ``outcome=stored`` and ``outcome=quarantined`` partitions of one table. Each batch
    is decoded once and committed to both atomically, so an interruption leaves them consistent.
    """
    folder = get_job_folder(queue.sparkSession, config, "ingest")
    return append_to_table(
        messages.decode(queue), folder, config, partition_by=["outcome"]
    )


def coerce_documents(changes: DataFrame, config: JobConfig) -> StreamJob:
    """Write each change event with its document fields cast to their declared types.

    Events without a valid document go to the ``has_document=false`` partition. Each batch also
    reports their count in the query progress, under the observed metric ``documents``.
    """
    events = (
        messages.with_document_fields(changes)
        .select("change_id", "object_id", *messages.DOCUMENT_FIELDS, "has_document")
        .observe(
            "documents",
            count_if("has_document").alias("usable"),
            count_if(~col("has_document")).alias("unusable"),
        )
    )
    folder = get_job_folder(changes.sparkSession, config, "documents")
    return append_to_table(events, folder, config, partition_by=["has_document"])


def mirror_store(
    positions: DataFrame, changes: DataFrame, config: JobConfig
) -> StreamJob:
    """Load an initial snapshot of the position table, then keep it in sync from its change feed.

    The latest event per document is stored separately and overrides the snapshot. Deletes are
    retained as tombstones, so an older insert that arrives late cannot restore a deleted row.
    """
    require_no_publish_target(config)
    folder = get_job_folder(positions.sparkSession, config, "mirror")
    snapshot = positions.select(*MIRRORED_COLUMNS)
    base_table = AppendTable(folder / "loaded", snapshot.schema)
    base_table.append(snapshot, batch_id=0)

    events = messages.with_document_fields(changes)
    cdc_columns = [*MIRRORED_COLUMNS, "change_id", "changed_at", "change_type"]
    cdc_table = UpsertTable(
        folder / "applied",
        events.select(*cdc_columns).schema,
        lambda df: get_max_rows(df, ["object_id"], ["changed_at", "change_id"]),
    )
    quarantine_table = AppendTable(folder / "quarantine", changes.schema)
    change_type = col("change_type")
    is_delete = change_type == "delete"
    is_valid = is_delete | (change_type.isin("insert", "replace") & col("has_document"))

    def apply_changes(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine_table.append(
                batch_df.filter(~is_valid).select(*changes.columns), batch_id
            )
            cdc_table.upsert(batch_df.filter(is_valid).select(*cdc_columns), batch_id)

    def read() -> DataFrame:
        latest_changes = cdc_table.read()
        changed = latest_changes.filter(~is_delete).select(
            *MIRRORED_COLUMNS, col("change_id").alias("last_change_id")
        )
        unchanged = base_table.read().join(latest_changes, "object_id", "left_anti")
        return changed.unionByName(unchanged, allowMissingColumns=True)

    return StreamJob([for_each_batch(events, apply_changes, folder, config)], read)


def deduplicate_reports(positions: DataFrame, config: JobConfig) -> StreamJob:
    """Deduplicate reports, appending each one as soon as it first arrives.

    Uses an aggregation because streaming ``dropDuplicates`` would shuffle every duplicate of a
    report to one task. A report is new if all its occurrences are in the current batch.
    """
    # Spark also drops rows exactly at the watermark, so add a millisecond to include them.
    watermarked = with_gap_watermark(
        tracks.reports(positions), config.lateness_s + 0.001
    )
    new_reports = (
        watermarked.withColumn("batch_time", current_timestamp())
        .groupBy(CLOCK, *WIRE_FIELDS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(*WIRE_FIELDS)
    )
    folder = get_job_folder(positions.sparkSession, config, "distinct_reports")
    table = AppendTable(folder / "table", new_reports.schema)
    return append_batches(new_reports, table, table.append, folder, config, "update")
