"""Watermarked event-time columns for rows with a valid ``unix_time``."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    floor,
    make_interval,
    rint,
    session_window,
    timestamp_micros,
    when,
)

from lanewise.functions import kernels
from lanewise.functions.clock import bucket_index
from lanewise.functions.road import is_exit_notice
from lanewise.operators.motion import SAMPLES_PER_CHUNK
from lanewise.rules import EXITED, HOUR_S, ON_ROAD

CLOCK = "clock"

# A task flushes once it buffers this many partial sessions; Spark's session window merges them.
MAX_HELD_RUNS = 1_000_000

_TICKS_PER_S = 10**9
_RUN_TOTALS = (
    "first_time double, ticks bigint, reports bigint, min_dist int, max_dist int, "
    "has_exit boolean, ends_in_exit boolean"
)


def with_window_watermark(rows: DataFrame, lateness_s: float) -> DataFrame:
    """Add a watermarked event-time column for time windows.

    Times are floored to microseconds, so rounding never moves a row into another window.
    """
    return _with_watermark(rows, CLOCK, floor(col("unix_time") * 1e6), lateness_s)


def with_gap_watermark(
    rows: DataFrame, lateness_s: float, name: str = CLOCK
) -> DataFrame:
    """Add a watermarked event-time column for comparing rows, rounded to the nearest microsecond.

    Times are shifted forward by one second. Spark initializes the watermark to the epoch and drops
    rows at or before it, which would otherwise lose a report at time 0.
    """
    micros = rint(col("unix_time") * 1e6).cast("long") + 1_000_000
    return _with_watermark(rows, name, micros, lateness_s)


def group_by_session(
    reports: DataFrame, keys: Sequence[str], gap_s: int, lateness_s: float
) -> GroupedData:
    """Group each key's reports into sessions with no gap longer than ``gap_s``.

    Spark hashes and sorts all of a task's rows before merging sessions, so reports are first
    pre-aggregated into runs (partial sessions), which become the rows of each group. A run has the
    values of its last report, plus ``first_time``, ``reports``, ``min_dist``, ``max_dist`` and
    ``has_exit``.

    Event times are more precise than Spark's microsecond timestamps, so they are scaled by 1000
    for sessionization. The watermark still advances in whole milliseconds of the original event
    time.
    """
    gap_ticks = gap_s * _TICKS_PER_S
    runs_df = _preaggregate_runs(reports, keys, gap_ticks)
    millis = floor(rint(col("unix_time") * 1e6) / 1000) + 1000
    watermarked_df = _with_watermark(runs_df, CLOCK, millis * 10**6, lateness_s * 1000)
    start_time = timestamp_micros(_to_ticks(col("first_time")))
    # Copy the column metadata, which Spark uses to identify the watermarked column.
    event_time_col = start_time.alias(
        CLOCK, metadata=watermarked_df.schema[CLOCK].metadata
    )
    gap_duration = make_interval(
        secs=(col("ticks") + gap_ticks).cast("decimal(18, 0)") / 10**6
    )
    return watermarked_df.select(*runs_df.columns, event_time_col).groupBy(
        *keys, session_window(CLOCK, gap_duration)
    )


def _preaggregate_runs(
    reports: DataFrame, keys: Sequence[str], gap_ticks: int
) -> DataFrame:
    """Pre-aggregate each key's reports into runs (partial sessions).

    A run is marked as an exit notice if any report at its latest timestamp is one.

    Reports may arrive out of order, so an input task may see only fragments of a run. Fragments
    are repartitioned by key and hour, which spreads a hot key across tasks, and merged again.
    """

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = kernels.coalesce_batches(batches, SAMPLES_PER_CHUNK)
        return kernels.merge_session_batches(chunks, keys, gap_ticks, MAX_HELD_RUNS)

    def sessionize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = kernels.coalesce_batches(batches, SAMPLES_PER_CHUNK)
        return merge_runs(
            kernels.sessionize_reports(chunk, keys, gap_ticks) for chunk in chunks
        )

    tick = _to_ticks(col("unix_time"))
    report_cols = [*keys, "unix_time", "dist", "lane", tick.alias("last_tick")]
    helper_cols = [tick.alias("tick"), is_exit_notice().alias("is_exit")]
    schema = f"{reports.select(*report_cols).schema.toDDL()}, {_RUN_TOTALS}"
    runs_df = (
        reports.select(*report_cols, *helper_cols)
        .mapInArrow(sessionize_partition, schema)
        .repartition(*keys, bucket_index(col("first_time"), HOUR_S))
        .mapInArrow(merge_runs, schema)
    )
    in_lane = when(col("ends_in_exit"), EXITED).otherwise(ON_ROAD)
    return runs_df.withColumn("in_lane", in_lane).drop("ends_in_exit")


def _to_ticks(unix_time: Column) -> Column:
    seconds = floor(unix_time)
    return (seconds + 1) * _TICKS_PER_S + floor((unix_time - seconds) * _TICKS_PER_S)


def _with_watermark(
    rows: DataFrame, name: str, micros: Column, lateness_s: float
) -> DataFrame:
    timestamped_df = rows.withColumn(name, timestamp_micros(micros))
    return timestamped_df.withWatermark(name, f"{lateness_s:.3f} seconds")
