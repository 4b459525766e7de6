"""Streaming jobs that maintain running totals over all input, including late data."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from lanewise.config import JobConfig, MotionParams
from lanewise.functions.road import is_exit_notice
from lanewise.operators import motion, tracks
from lanewise.operators.ordering import get_max_rows
from lanewise.sources.files import Location
from lanewise.sources.scratch import get_job_folder
from lanewise.sources.sinks import UpsertTable
from lanewise.sources.snapshots import HourlyTable
from lanewise.streaming.dashboard import (
    build_metric_record,
    build_metric_table,
    with_updated_at,
)
from lanewise.streaming.revisions import GROUP_SCHEMA, WindowTails
from lanewise.streaming.runner import (
    StreamJob,
    make_record_publisher,
    for_each_batch,
    print_rows,
    require_no_publish_target,
)

FLEET_TOTALS = ("vehicle_count", "speeding_count")


def maintain_highway_totals(positions: DataFrame, config: JobConfig) -> StreamJob:
    """Maintain a table with the row count, exit count and latest arrival time per highway.

    Each batch writes cumulative totals rather than increments, so replaying it is idempotent.
    """
    require_no_publish_target(config)
    folder = get_job_folder(positions.sparkSession, config, "highway_totals")
    totals_df = (
        positions.filter(col("highway").isNotNull())
        .groupBy("highway")
        .agg(
            count("*").alias("total_rows"),
            count_if(is_exit_notice()).alias("exits"),
            F.max("stored_at").alias("last_stored_at"),
        )
    )
    table = UpsertTable(
        folder / "table",
        totals_df.schema,
        lambda df: get_max_rows(df, ["highway"], ["total_rows"]),
    )
    query = for_each_batch(totals_df, table.upsert_merged, folder, config, "update")
    return StreamJob([query], table.read)


def maintain_fleet_summary(positions: DataFrame, config: JobConfig) -> StreamJob:
    """Update the fleet totals and the full list of speeding vehicles after each micro-batch.

    The full summary is printed to the console; only the totals record is published externally.
    """
    folder = get_job_folder(positions.sparkSession, config, "fleet_summary")
    summary = FleetSummary(folder, config.motion)
    publish_record = make_record_publisher(
        positions.sparkSession, replace(config, console=False)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary.add(batch_df, batch_id)
        publish_record(summary.totals.record)
        if config.console:
            print_rows(summary.read())

    samples_df = motion.assign_sliding_windows(tracks.reports(positions), config.motion)
    return StreamJob(
        [for_each_batch(samples_df, write_batch, folder, config)], summary.read
    )


class FleetSummary:
    """Backing tables for the running fleet summary: ``totals`` and ``speeding`` vehicles.

    Each batch rewrites only the affected hourly partitions of ``speeding`` and applies its delta
    to ``totals``, so the cost per batch does not grow with the history.
    """

    def __init__(self, folder: Location, params: MotionParams) -> None:
        self.params = params
        self.tails = WindowTails(
            folder / "tails", k=2, scope=motion.VEHICLE_WINDOW_KEYS
        )
        self.speeding = HourlyTable(
            folder / "speeding", f"{GROUP_SCHEMA}, speed double"
        )
        self.totals = build_metric_table(folder / "totals", *FLEET_TOTALS)

    def add(self, samples_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. Retrying it after a failure completes the remaining steps."""
        revision = self.tails.add(samples_df, batch_id)
        before_df = motion.with_speed(revision.before, self.params)
        after_df = motion.with_speed(revision.after, self.params)
        self.speeding.upsert(
            motion.speeding(after_df), self.tails.scope, touched=after_df
        )

        speeding_flag = col("is_speeding").cast("int")
        totals_and_deltas_df = (
            self.totals.read()
            .select(*FLEET_TOTALS)
            .union(before_df.select(lit(-1), -speeding_flag))
            .union(after_df.select(lit(1), speeding_flag))
        )
        sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in FLEET_TOTALS]
        self.totals.replace(
            with_updated_at(build_metric_record(totals_and_deltas_df, *sum_exprs)),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per speeding vehicle and window, with both fleet totals.

        If no vehicle is speeding, return a single row containing only the totals.
        """
        totals = self.totals.record().select(*FLEET_TOTALS).first() or (0, 0)
        speeding_df = self.speeding.read().select("plate", "speed")
        if not totals[1]:
            speeding_df = speeding_df.agg(
                *(F.max(name).alias(name) for name in speeding_df.columns)
            )
        total_cols = [
            lit(total).cast("long").alias(name)
            for name, total in zip(FLEET_TOTALS, totals)
        ]
        return speeding_df.select(*total_cols, "plate", "speed")
