"""Batch processing for a backlog of raw messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from lanewise.functions.wire import WIRE_FIELDS, parse_flag
from lanewise.operators import messages
from lanewise.operators.ordering import get_min_rows
from lanewise.sources.files import Location
from lanewise.sources.scratch import materialize
from lanewise.sources.sinks import AppendTable
from lanewise.sources.snapshots import store_as

REPORT_KEY = ("plate", "highway", "unix_time")


def quarantine_backlog(backlog: DataFrame, folder: Location) -> DataFrame:
    """Idempotently insert this backlog's invalid messages into ``quarantine`` and return them.

    ``counts`` is overwritten with this backlog's totals: one row per rejection reason and a 'good'
    row for the valid messages.
    """
    invalid = materialize(messages.get_quarantined_messages(messages.decode(backlog)))
    AppendTable(folder / "quarantine", invalid.schema).insert_missing(
        invalid, ["message_id"]
    )

    # Derive the valid count as total minus quarantined to avoid decoding the backlog again.
    valid_count = backlog.agg(
        lit("good"), count("*") - invalid.agg(count("*")).scalar()
    )
    counts = (
        invalid.groupBy("reason").count().union(valid_count).toDF("outcome", "messages")
    )
    store_as(counts, folder / "counts")
    return invalid


def merge_backlog(
    reports: DataFrame, backlog: DataFrame, folder: Location
) -> DataFrame:
    """Merge the backlog into ``store``, deduplicated by vehicle and event time, and return the table.

    The first run seeds the table from ``reports``. Each run then inserts the earliest valid message
    for each new key and adds invalid messages to ``quarantine``. Existing rows are never updated.
    """
    initial_load = get_min_rows(reports, REPORT_KEY, ["stored_at", "object_id"])
    initial_load = _with_origin(
        initial_load.withColumn("in_lane", parse_flag(col("in_lane"))), "store"
    )
    store = AppendTable(folder / "store", initial_load.schema)
    store.append(initial_load, batch_id=0)

    decoded = materialize(messages.decode(backlog))
    invalid = messages.get_quarantined_messages(decoded)
    AppendTable(folder / "quarantine", invalid.schema).insert_missing(
        invalid, ["message_id"]
    )

    earliest = get_min_rows(
        messages.get_valid_messages(decoded), REPORT_KEY, ["received_at", "message_id"]
    )
    store.insert_missing(_with_origin(earliest, "message"), REPORT_KEY)
    return store.read()


def _with_origin(df: DataFrame, origin: str) -> DataFrame:
    return df.select(*WIRE_FIELDS, lit(origin).alias("origin"))
