"""Checks on the position store: broken fields, unknown roads, repeated, late or lost reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count_if,
    floor,
    greatest,
    lit,
    regexp_replace,
    size,
    try_divide,
    unix_micros,
    unix_seconds,
)

from lanewise.config import DEFAULT_MOTION, MotionParams
from lanewise.functions.clock import (
    bucket_index,
    floor_to,
    is_valid_time,
    window_starts,
)
from lanewise.functions.road import is_valid_plate
from lanewise.functions.wire import WIRE_FIELDS
from lanewise.operators.counts import approx_percentiles
from lanewise.operators.ordering import running
from lanewise.operators.tracks import with_road
from lanewise.operators.trips import with_resumption
from lanewise.rules import EXITED, HOUR_S, ON_ROAD
from lanewise.sources.scratch import materialize

LATENESS_CHOICES_S = (0, 5, 15, 30, 60, 300, 900, 3600)


def count_rule_violations(positions: DataFrame, register: DataFrame) -> DataFrame:
    """One row per rule, with the number of stored rows that break it. A row may break several."""
    rules = _violation_conditions()
    roads = register.select("highway", "lanes", "road_size", "max_speed")
    broken = positions.join(roads, "highway", "left").select(
        lit(1).alias("total_rows"),
        *(breaks.cast("long").alias(name) for name, breaks in rules.items()),
    )
    instant = ["highway", "plate", "unix_time"]
    repeats = (
        positions.filter(~_any_null(instant))
        .groupBy(*instant)
        .agg((F.count("*") - 1).alias("repeat"))
        .select("repeat")
    )
    tallies = broken.unionByName(repeats, allowMissingColumns=True)
    return (
        tallies.agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in tallies.columns)
        )
        .unpivot("total_rows", [*rules, "repeat"], "rule_name", "failed_rows")
        .select("rule_name", "failed_rows", "total_rows")
    )


def compute_arrival_batches(reports: DataFrame) -> DataFrame:
    """Each second of arrival, ``batch_s``, with the ``newest`` event time that came in it."""
    return (
        _with_arrival_batch(reports)
        .groupBy("batch_s")
        .agg(F.max("unix_time").alias("newest"))
    )


def find_late_reports(
    reports: DataFrame,
    lateness_s: float,
    params: MotionParams = DEFAULT_MOTION,
    batches: DataFrame | None = None,
) -> DataFrame:
    """The reports behind the watermark of a job that takes one batch per second of arrival.

    Given the :func:`arrival_batches` of all reports, ``reports`` may be any part of them.
    """
    watermark = col("newest_before") - lateness_s
    closed = F.filter(
        window_starts(col("unix_time"), params),
        lambda start: start + params.window_s <= watermark,
    )
    return (
        _with_prior_max_event_time(reports, batches)
        .filter(col("unix_time") < watermark)
        .select(
            "object_id",
            "highway",
            "plate",
            "unix_time",
            "batch_s",
            watermark.alias("watermark_s"),
            size(closed).alias("closed_windows"),
        )
    )


def lateness_tradeoff(
    reports: DataFrame, choices_s: Sequence[int] = LATENESS_CHOICES_S
) -> DataFrame:
    """For each choice of allowed lateness, how many reports :func:`late_reports` would list."""
    late = {
        str(allowed): count_if(col("unix_time") < col("newest_before") - allowed)
        for allowed in choices_s
    }
    return (
        _with_prior_max_event_time(reports)
        .agg(
            F.count("*").alias("reports"),
            *(count.alias(name) for name, count in late.items()),
        )
        .unpivot("reports", list(late), "lateness_s", "late_reports")
        .select(
            col("lateness_s").cast("int"),
            "late_reports",
            try_divide("late_reports", "reports").alias("late_share"),
        )
    )


def report_loss(steps: DataFrame, trips: DataFrame, register: DataFrame) -> DataFrame:
    """Per highway and hour, the reports that should have come during a drive but never did.

    A gap of about two cycles of its road skipped one report, and so on. Gaps are the steps of a
    trip, and the longer dropouts after which the same drive goes on. Each counts in the hour of its
    end.
    """
    short_gaps = with_road(
        steps.filter(~col("prev1_exited")), register, "cycle_seconds"
    ).select("highway", "cycle_seconds", "unix_time", "seconds")
    resumed = col("resumed_time")
    dropouts = (
        with_resumption(trips, register)
        .filter(resumed.isNotNull())
        .select("highway", "cycle_seconds", resumed, resumed - col("end_time"))
    )
    skipped = greatest(floor(try_divide("seconds", "cycle_seconds") + 0.5) - 1, lit(0))
    return (
        short_gaps.union(dropouts)
        .groupBy("highway", floor_to(col("unix_time"), HOUR_S).alias("hour_start_s"))
        .agg(F.count("*").alias("received"), F.sum(skipped).alias("lost"))
        .withColumn("loss_rate", col("lost") / (col("lost") + col("received")))
    )


def unregistered_highways(positions: DataFrame, register: DataFrame) -> DataFrame:
    """The highway names that the register lacks, each with its traffic and ``likely_name``.

    That is a registered name which differs only in case, white space or Unicode form. Where there
    is none, the road is probably new.
    """
    loosely = collate(regexp_replace("highway", r"\s", ""), "UNICODE_CI").alias(
        "loose_name"
    )
    spellings = register.groupBy(loosely).agg(F.min("highway").alias("likely_name"))
    return (
        positions.filter(col("highway").isNotNull())
        .groupBy("highway")
        .agg(
            F.count("*").alias("stored_rows"),
            F.max("stored_at").alias("last_stored_at"),
        )
        .join(register, "highway", "left_anti")
        .select("*", loosely)
        .join(spellings, "loose_name", "left")
        .drop("loose_name")
    )


def compute_lag_percentiles(reports: DataFrame) -> DataFrame:
    """Per hour of arrival, how long reports took to reach the store."""
    return (
        reports.withColumn("lag", _ingest_lag())
        .groupBy(floor_to(unix_seconds("stored_at"), HOUR_S).alias("hour_start_s"))
        .agg(
            F.count("*").alias("reports"),
            count_if(col("lag") > 30).alias("over_30_s"),
            *approx_percentiles("lag", [50, 95, 99]),
        )
    )


def _with_prior_max_event_time(
    reports: DataFrame, batches: DataFrame | None = None
) -> DataFrame:
    """Add ``batch_s``, the second of arrival, and the newest event time of all earlier seconds."""
    batched = _with_arrival_batch(reports)
    batches = batches or compute_arrival_batches(reports)
    hour = bucket_index(col("batch_s"), HOUR_S)
    progress = running(batches, [], ["batch_s"], hour, {"newest": F.max})
    # Once written, its size is known, and if it is small the reports are not shuffled at all.
    return batched.join(
        materialize(progress.select("batch_s", "newest_before")), "batch_s"
    )


def _with_arrival_batch(reports: DataFrame) -> DataFrame:
    return reports.withColumn("batch_s", unix_seconds("stored_at"))


def _ingest_lag() -> Column:
    return unix_micros("stored_at") / 1e6 - col("unix_time")


def _violation_conditions() -> dict[str, Column]:
    """What breaks each rule. A null value breaks only the first, as the others turn null on it."""
    lane, dist = col("lane"), col("dist")
    off_the_end = col("road_size").cast("long") + col("max_speed")
    return {
        "missing_field": _any_null(list(WIRE_FIELDS)),
        "bad_time": ~is_valid_time(col("unix_time")),
        "bad_plate": ~is_valid_plate(col("plate")),
        "bad_flag": ~col("in_lane").isin(ON_ROAD, EXITED),
        "unknown_highway": col("highway").isNotNull() & col("lanes").isNull(),
        "lane_range": col("lanes").isNotNull() & ((lane < 0) | (lane >= col("lanes"))),
        "dist_range": col("lanes").isNotNull() & ((dist < 0) | (dist >= off_the_end)),
    }


def _any_null(names: list[str]) -> Column:
    return greatest(*(col(name).isNull() for name in names))
