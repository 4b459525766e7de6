"""Backfill stored window aggregations with reports that arrived after the window closed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    unix_seconds,
    when,
)

from lanewise.config import MotionParams
from lanewise.functions.clock import floor_to, window_starts
from lanewise.operators import motion, quality
from lanewise.operators.motion import SAMPLE_COLUMNS, VEHICLE_WINDOW_KEYS
from lanewise.rules import VEHICLE_KEYS
from lanewise.sources.files import Location
from lanewise.sources.scratch import materialize, scratch_scope
from lanewise.sources.snapshots import HourlyTable, store_as

LOGGED = ("speed", "future_position", "is_speeding")


def repair_aggregations(
    reports: DataFrame, folder: Location, lateness_s: float, params: MotionParams
) -> DataFrame:
    """Recompute the closed windows in ``aggregations`` from all reports and return the repair ``log``.

    If the table does not exist, it is first seeded with what a streaming job would have written.
    Only hourly partitions with stale or missing rows are then rewritten. The log depends only on
    the reports and their arrival times, so rerunning after any interruption gives the same result.
    """
    with scratch_scope():
        batches = materialize(quality.compute_arrival_batches(reports))
        max_event_time, clock_skew_s = batches.agg(
            F.max("newest"), _max_clock_skew()
        ).first()
        late_candidates = reports.filter(_may_be_late(lateness_s, clock_skew_s))
        late_arrivals = materialize(
            _find_late_arrivals(late_candidates, batches, lateness_s, params)
        )
        late_counts = materialize(
            late_arrivals.groupBy(*VEHICLE_WINDOW_KEYS).agg(count("*").alias("missed"))
        )
        incomplete = materialize(
            _aggregate_on_time_reports(reports, late_counts, late_arrivals, params)
        )

        is_closed = (
            col("window_start_s") + params.window_s + lateness_s <= max_event_time
        )
        closed_windows = motion.compute_motion_from_reports(reports, params).filter(
            is_closed
        )
        # The windows are already partitioned by the join key, so this join does not shuffle them.
        complete = materialize(
            closed_windows.join(late_counts, list(VEHICLE_WINDOW_KEYS), "left")
        )
        affected = materialize(complete.filter(col("missed").isNotNull()))

        table = HourlyTable(
            folder / "aggregations", complete.drop("missed").schema.toDDL()
        )
        if table.exists():
            # Reports are append-only, so a window with a matching report count is up to date.
            stale_or_missing = complete.join(
                table.read(), [*VEHICLE_WINDOW_KEYS, "reports"], "left_anti"
            )
            repairs = materialize(stale_or_missing)
        else:
            unaffected = complete.filter(col("missed").isNull()).drop("missed")
            table.upsert(unaffected.unionByName(incomplete), VEHICLE_WINDOW_KEYS)
            repairs = affected

        repair_log = store_as(_build_log_entries(incomplete, affected), folder / "log")
        table.upsert(repairs.drop("missed"), VEHICLE_WINDOW_KEYS)
    return repair_log


def _max_clock_skew() -> Column:
    """Return the maximum lead, in seconds, of a batch's latest event time over its arrival time.

    Reports with a null arrival time are treated as a batch arriving one second before the first.
    """
    batch_s = col("batch_s")
    max_event_time = col("newest")
    null_arrival_skew = F.max(when(batch_s.isNull(), max_event_time)) - (
        F.min(batch_s) - 1
    )
    return greatest(F.max(max_event_time - batch_s), null_arrival_skew)


def _may_be_late(lateness_s: float, clock_skew_s: float | None) -> Column:
    """Build a prefilter from :func:`_max_clock_skew` that keeps all late reports and drops most others.

    Watermarks are derived from earlier batches, which leaves a one-second margin for rounding errors.
    """
    return col("unix_time") < unix_seconds("stored_at") + clock_skew_s - lateness_s


def _find_late_arrivals(
    reports: DataFrame, batches: DataFrame, lateness_s: float, params: MotionParams
) -> DataFrame:
    """Return one row per (report, window) pair where the report arrived after the window closed."""
    return (
        _explode_windows(
            quality.find_late_reports(reports, lateness_s, params, batches), params
        )
        .filter(col("window_start_s") + params.window_s <= col("watermark_s"))
        .select(*VEHICLE_WINDOW_KEYS, "object_id")
    )


def _aggregate_on_time_reports(
    reports: DataFrame,
    affected_windows: DataFrame,
    late_arrivals: DataFrame,
    params: MotionParams,
) -> DataFrame:
    """Compute motion aggregates for ``affected_windows`` using only on-time reports.

    Reports are joined to windows by slide interval, so each report is shuffled once regardless of
    how many windows contain it.
    """
    window_start = col("window_start_s")
    slide_starts = sequence(
        window_start, window_start + params.window_s - 1, lit(params.slide_s)
    )
    slides = affected_windows.withColumn("slide_start_s", explode(slide_starts))
    samples = materialize(
        reports.withColumn("slide_start_s", floor_to(col("unix_time"), params.slide_s))
        .join(slides, [*VEHICLE_KEYS, "slide_start_s"])
        .join(late_arrivals, late_arrivals.columns, "left_anti")
        .select(*VEHICLE_WINDOW_KEYS, *SAMPLE_COLUMNS)
    )
    return motion.motion(samples, params)


def _build_log_entries(before: DataFrame, after: DataFrame) -> DataFrame:
    old_columns = [f"old_{name}" for name in LOGGED]
    replaced = before.select(*VEHICLE_WINDOW_KEYS, lit("replaced"), *LOGGED).toDF(
        *VEHICLE_WINDOW_KEYS, "repair_type", *old_columns
    )
    return (
        after.join(replaced, list(VEHICLE_WINDOW_KEYS), "left")
        .fillna({"repair_type": "inserted"})
        .select(*VEHICLE_WINDOW_KEYS, "missed", "repair_type", *old_columns, *LOGGED)
    )


def _explode_windows(reports: DataFrame, params: MotionParams) -> DataFrame:
    return reports.withColumn(
        "window_start_s", explode(window_starts(col("unix_time"), params))
    )
