"""Stream-stream join of logged collisions with the preceding reports of the vehicles involved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from lanewise.config import JobConfig
from lanewise.functions import kernels
from lanewise.functions.clock import bucket_index, is_valid_time
from lanewise.operators import tracks
from lanewise.operators.motion import SAMPLES_PER_CHUNK
from lanewise.rules import VEHICLE_KEYS
from lanewise.sources.scratch import get_job_folder
from lanewise.streaming.runner import StreamJob, append_to_table
from lanewise.streaming.watermarks import CLOCK, with_gap_watermark

CONTEXT_S = 30
REPORTS_PER_BUNDLE = 1024


def append_collision_context(
    collisions: DataFrame, positions: DataFrame, config: JobConfig
) -> StreamJob:
    """Append both vehicles' reports from the 30 seconds before each collision.

    Reports are buffered in join state as bundles per vehicle and 30-second slot, which uses far less
    state than individual rows. Bundles are salted to spread a hot key across tasks, and evicted once
    newer reports advance the watermark past the collision log's allowed lateness.
    """
    reports = tracks.reports(positions)
    bundles = _bundle_reports(reports, config).alias("waiting")
    keyed_collisions = _explode_collision_join_keys(collisions, reports, config).alias(
        "crash"
    )
    tolerance = expr(f"INTERVAL {CONTEXT_S + 1} SECONDS")
    join_conditions = [
        col("waiting.plate") == col("party_plate"),
        *(
            col(f"waiting.{key}") == col(f"crash.{key}")
            for key in ("highway", "slot", "salt")
        ),
        col(CLOCK).between(
            col("crash_clock") - tolerance, col("crash_clock") + tolerance
        ),
    ]
    seconds_before = col("crash.unix_time") - col("report.unix_time")
    party = when(col("party_plate") == col("crash.plate"), "striking").otherwise(
        "struck"
    )
    context_df = (
        keyed_collisions.join(bundles, join_conditions)
        .withColumn("report", explode("bundle"))
        .filter(seconds_before.between(0, CONTEXT_S))
        .select(
            "collision_id",
            "report.object_id",
            party.alias("party"),
            "waiting.plate",
            seconds_before.alias("seconds_before"),
            "report.lane",
            "report.dist",
        )
    )
    folder = get_job_folder(context_df.sparkSession, config, "collision_context")
    return append_to_table(context_df, folder, config, waits_for_watermark=False)


def _bundle_reports(reports: DataFrame, config: JobConfig) -> DataFrame:
    """Bundle reports by vehicle and slot, using each bundle's latest timestamp as its event time."""
    keys = [*VEHICLE_KEYS, "slot"]
    slotted = reports.withColumn("slot", bucket_index(col("unix_time"), CONTEXT_S))
    fields = ["object_id", "unix_time", "lane", "dist"]
    bundled = slotted.select(*keys, *fields).mapInArrow(
        lambda batches: (
            kernels.bundle_rows(chunk, keys, REPORTS_PER_BUNDLE)
            for chunk in kernels.coalesce_batches(batches, SAMPLES_PER_CHUNK)
        ),
        slotted.select(
            *keys, array(struct(*fields)).alias("bundle")
        ).schema.simpleString(),
    )
    salt = pmod(F.hash(col("bundle")[0].object_id), config.context_salts)
    salted = bundled.withColumns(
        {"salt": salt, "unix_time": array_max("bundle.unix_time")}
    )
    return with_gap_watermark(salted, config.lateness_s)


def _explode_collision_join_keys(
    collisions: DataFrame, reports: DataFrame, config: JobConfig
) -> DataFrame:
    """Explode each collision into one row per join key that could match its reports.

    A join evicts state based on the slower of its two watermarks, and the collision log can be idle
    for days. Report timestamps are unioned in to advance this side's watermark, then filtered out.
    """
    time = col("unix_time")
    parties = array_compact(array_distinct(array("plate", "struck_plate")))
    slots = sequence(
        bucket_index(time - CONTEXT_S - 1, CONTEXT_S), bucket_index(time, CONTEXT_S)
    )
    entries = collisions.filter(is_valid_time(time)).select(
        time,
        array(struct("collision_id", "highway", "plate", "struck_plate")).alias(
            "entries"
        ),
    )
    with_heartbeats = entries.unionByName(
        reports.select(time), allowMissingColumns=True
    )
    # Reference the event-time column so Catalyst cannot filter out heartbeats before the watermark.
    guarded_entries = when(
        col("crash_clock") > timestamp_seconds(lit(0)), col("entries")
    )
    return (
        with_gap_watermark(with_heartbeats, config.incident_lateness_s, "crash_clock")
        .select("crash_clock", time, inline(guarded_entries))
        .withColumn("party_plate", explode(parties))
        .withColumn("slot", explode(slots))
        .withColumn("salt", explode(sequence(lit(0), lit(config.context_salts - 1))))
    )
