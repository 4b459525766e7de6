"""Raise and clear congestion alerts per road segment.

Points are buffered in streaming state until their time slot closes. Each micro-batch therefore
receives complete slots in order and processes them with the batch operators. Only open alerts and
points that could still start a step are carried over to the next batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lag,
    lit,
    unix_seconds,
    when,
    window,
)

from lanewise.config import JobConfig
from lanewise.functions.clock import bucket_index
from lanewise.functions.road import pack_int_pair, unpack_int_pair
from lanewise.operators import moves, tracks
from lanewise.operators.hotspots import sample_for_skew
from lanewise.operators.moves import PATCH_S
from lanewise.operators.ordering import BLOCK_S, merge_consecutive_spans, get_max_rows
from lanewise.rules import ON_ROAD, SILENCE_S, VEHICLE_KEYS
from lanewise.sources.files import Location
from lanewise.sources.scratch import get_job_folder, materialize
from lanewise.sources.sinks import AppendTable
from lanewise.sources.snapshots import SnapshotTable
from lanewise.streaming.runner import StreamJob, append_batches
from lanewise.streaming.watermarks import CLOCK, with_window_watermark

SEGMENT_KEYS = ("highway", "segment_no")

_POINT_SCHEMA = "plate string, highway string, unix_time double, dist int, lane int"
_ALERT_SCHEMA = "highway string, segment_no int, start_time bigint, end_time bigint"
_EVENT_SCHEMA = (
    "highway string, segment_no int, slot_no bigint, event_type string, raised_slot bigint, "
    "steps bigint, slow_steps bigint"
)


def append_congestion_alerts(positions: DataFrame, config: JobConfig) -> StreamJob:
    """Append an event when a segment's congestion status changes between consecutive closed slots."""
    folder = get_job_folder(positions.sparkSession, config, "congestion_alerts")
    log = AlertLog(folder)
    return append_batches(
        _stream_closed_slots(positions, config), log.events, log.add, folder, config
    )


class AlertLog:
    """The ``events`` output table and the state tables ``open_alerts`` and ``last_points``."""

    def __init__(self, folder: Location) -> None:
        self.events = AppendTable(folder / "table", _EVENT_SCHEMA)
        self.open_alerts = SnapshotTable(folder / "open_alerts", _ALERT_SCHEMA)
        self.last_points = SnapshotTable(folder / "last_points", _POINT_SCHEMA)

    def add(self, closed_slots: DataFrame, batch_id: int) -> bool:
        """Process newly closed slots. Return False if this batch was already committed.

        Each table is written before the tables it is derived from, so retrying a failed batch
        completes the remaining writes.
        """
        if self.last_points.last_batch() == batch_id:
            return False
        closed_slots = materialize(closed_slots)
        row_count, last_slot = closed_slots.agg(count("*"), F.max("slot_no")).first()
        if not row_count:
            return True
        previous_points = self.last_points.read()
        points = (
            closed_slots.dropna()
            .select(*previous_points.columns)
            .union(previous_points)
        )
        sample = sample_for_skew(points.withColumn("in_lane", lit(ON_ROAD)), row_count)
        steps = tracks.steps(
            tracks.split_bursts(points.withColumn("exited", lit(False)), sample)
        )
        patches = materialize(moves.aggregate_patches(steps))
        alerts = materialize(_build_alerts(patches, self.open_alerts.read()))

        self.events.append(_build_alert_events(alerts, patches, last_slot), batch_id)
        open_alerts = alerts.filter(col("end_time") == last_slot).drop("is_new")
        self.open_alerts.replace(open_alerts, batch_id)
        recent_points = points.filter(
            col("unix_time") >= (last_slot + 1) * PATCH_S - SILENCE_S - 1
        )
        self.last_points.replace(
            get_max_rows(recent_points, VEHICLE_KEYS, ["unix_time"]), batch_id
        )
        return True


def _stream_closed_slots(positions: DataFrame, config: JobConfig) -> DataFrame:
    """Emit the points of each ``slot_no`` once the slot closes.

    Each report also adds a placeholder row to the next slot, so that slot closes and can clear an
    alert even if it has no data. Placeholders are one slot ahead in event time, so the watermark
    delay is extended by one slot.
    """
    is_real = col("is_real")
    with_placeholders = (
        tracks.reports(positions)
        .withColumn("is_real", explode(lit([True, False])))
        .select(
            *(when(is_real, col(name)).alias(name) for name in VEHICLE_KEYS),
            when(is_real, col("unix_time")).alias("instant"),
            pack_int_pair(col("dist"), col("lane")).alias("place"),
            (col("unix_time") + when(is_real, 0).otherwise(PATCH_S)).alias("unix_time"),
        )
    )
    dist, lane = unpack_int_pair(F.max("place"))
    return (
        with_window_watermark(with_placeholders, config.lateness_s + PATCH_S)
        .groupBy(*VEHICLE_KEYS, "instant", window(CLOCK, f"{PATCH_S} seconds"))
        .agg(dist.alias("dist"), lane.alias("lane"))
        .withColumn("slot_no", bucket_index(unix_seconds("window.start"), PATCH_S))
        .withColumnRenamed("instant", "unix_time")
        .drop("window")
    )


def _build_alerts(patches: DataFrame, open_alerts: DataFrame) -> DataFrame:
    """Merge consecutive slow slots per segment. ``start_time`` and ``end_time`` are slot numbers."""
    slow_spans = patches.filter("is_slow").select(
        *SEGMENT_KEYS, "slot_no", "slot_no", lit(True)
    )
    spans = open_alerts.withColumn("is_new", lit(False)).union(slow_spans)
    return merge_consecutive_spans(
        spans.withColumn("block", bucket_index(col("end_time"), BLOCK_S)),
        SEGMENT_KEYS,
        lambda window_spec: lag("end_time").over(window_spec) + 1 == col("start_time"),
        {"is_new": F.min},
    )


def _build_alert_events(
    alerts: DataFrame, patches: DataFrame, last_slot: int
) -> DataFrame:
    start = col("start_time")
    end = col("end_time")
    raised = alerts.filter("is_new").select(*SEGMENT_KEYS, start, lit("raised"), start)
    cleared = alerts.filter(end < last_slot).select(
        *SEGMENT_KEYS, end + 1, lit("cleared"), start
    )
    return (
        raised.union(cleared)
        .toDF(*SEGMENT_KEYS, "slot_no", "event_type", "raised_slot")
        .join(patches.drop("is_slow"), [*SEGMENT_KEYS, "slot_no"], "left")
        .fillna(0)
    )
