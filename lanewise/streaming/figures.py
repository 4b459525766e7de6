"""End-to-end pipeline from the message queue to the dashboard's four metrics and two alert lists."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    hll_union_agg,
    when,
    zeroifnull,
)

from lanewise.config import JobConfig, MotionParams
from lanewise.operators import counts, messages, motion
from lanewise.operators.hotspots import sample_for_skew
from lanewise.sources.feeds import read_ingested
from lanewise.sources.files import Location
from lanewise.sources.scratch import cached, get_job_folder, materialize
from lanewise.sources.snapshots import HourlyTable
from lanewise.streaming.dashboard import (
    REFRESH_S,
    build_metric_record,
    build_metric_table,
    combine_metric_records,
    with_updated_at,
)
from lanewise.streaming.ingest import ingest_messages
from lanewise.streaming.revisions import GROUP_SCHEMA, WindowTails
from lanewise.streaming.runner import StreamJob, make_record_publisher, for_each_batch

OUTCOMES = ("stored", "quarantined")
FLAGS = ("speeding", "risky")
ALERT_COUNTS = tuple(f"{flag}_count" for flag in FLAGS)

# Maps each approximate metric to the column whose distinct values it counts.
COUNTED_COLUMNS = {"highways_count": "highway", "vehicle_count": "plate"}


def maintain_traffic_metrics(queue: DataFrame, config: JobConfig) -> StreamJob:
    """Ingest the queue into a table, then stream from that table to update all metrics."""
    spark = queue.sparkSession
    folder = get_job_folder(spark, config, "traffic_figures")
    ingest_job = ingest_messages(
        queue, replace(config, output=folder.path, publish=None)
    )
    if not config.live:
        ingest_job.wait()

    metrics = TrafficMetrics(folder, config.motion)
    publish = make_record_publisher(spark, config)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        metrics.add(batch_df, batch_id)
        publish(lambda: with_updated_at(metrics.record()))

    ingested = read_ingested(spark, (folder / "ingest/table").path)
    refresh_config = replace(config, trigger_s=max(config.trigger_s, REFRESH_S))
    metrics_query = for_each_batch(ingested, write_batch, folder, refresh_config)
    return StreamJob([*ingest_job.queries, metrics_query], metrics.read)


class TrafficMetrics:
    """Metric tables derived from ingested messages.

    ``volumes`` and ``alerts`` are single-row tables. ``lists`` holds the flagged vehicles,
    partitioned by hour, with a ``flag`` of 'speeding' or 'risky'. Each batch rewrites only the
    affected partitions and updates the counts incrementally.
    """

    def __init__(self, folder: Location, params: MotionParams) -> None:
        self.params = params
        # A late sample can reorder vehicles, so its window is recomputed for the whole road.
        self.tails = WindowTails(folder / "tails", k=3, scope=motion.ROAD_WINDOW_KEYS)
        self.lists = HourlyTable(
            folder / "lists", f"{GROUP_SCHEMA}, speed double, flag string"
        )
        self.volumes = build_metric_table(
            folder / "volumes", *OUTCOMES, *COUNTED_COLUMNS, sketches=COUNTED_COLUMNS
        )
        self.alerts = build_metric_table(folder / "alerts", *ALERT_COUNTS)

    def add(self, ingested: DataFrame, batch_id: int) -> None:
        """Process new messages. Retrying a failed batch completes the remaining writes."""
        revision = self.tails.add(
            motion.assign_sliding_windows(
                messages.get_valid_messages(ingested), self.params
            ),
            batch_id,
        )
        self.volumes.replace(
            with_updated_at(_accumulate_volumes(self.volumes.read(), ingested)),
            batch_id,
        )

        def to_count_deltas(flagged: DataFrame, sign: int) -> DataFrame:
            return flagged.select(*(when(col("flag") == flag, sign) for flag in FLAGS))

        with cached(self._flagged(revision.after)) as flagged:
            self.lists.upsert(flagged, self.tails.scope, touched=revision.after)
            counts_df = (
                self.alerts.read()
                .select(*ALERT_COUNTS)
                .union(to_count_deltas(flagged, 1))
            )
            if batch_id:
                counts_df = counts_df.union(
                    to_count_deltas(self._flagged(materialize(revision.before)), -1)
                )
            sums = [zeroifnull(F.sum(name)).alias(name) for name in ALERT_COUNTS]
            self.alerts.replace(
                with_updated_at(build_metric_record(counts_df, *sums)), batch_id
            )

    def record(self) -> DataFrame:
        """Return all metrics as a single record, including ``metric_id``."""
        volumes = self.volumes.record().select(*OUTCOMES, *COUNTED_COLUMNS)
        return combine_metric_records(
            volumes, self.alerts.record().select(*ALERT_COUNTS)
        )

    def read(self) -> DataFrame:
        """Return all metrics as a single row, without ``metric_id``."""
        return self.record().drop("metric_id")

    def _flagged(self, tails: DataFrame) -> DataFrame:
        projections = motion.with_projection(tails, self.params)
        risks = motion.with_risk(
            projections, sample_for_skew(projections, tails.count())
        )
        flags = array_compact(array(*(when(col(f"is_{flag}"), flag) for flag in FLAGS)))
        return risks.select(
            *motion.VEHICLE_WINDOW_KEYS, "speed", explode(flags).alias("flag")
        )


def _accumulate_volumes(previous: DataFrame, ingested: DataFrame) -> DataFrame:
    """Add a batch of messages to the previous totals, retaining the HLL sketch for each estimate."""
    batch_volumes = build_metric_record(
        ingested,
        *(count_if(col("outcome") == name).alias(name) for name in OUTCOMES),
        *(
            counts.build_distinct_sketch(COUNTED_COLUMNS[name]).alias(f"{name}_sketch")
            for name in COUNTED_COLUMNS
        ),
    )
    sketches = {name: hll_union_agg(f"{name}_sketch") for name in COUNTED_COLUMNS}
    return build_metric_record(
        batch_volumes.unionByName(previous.select(*batch_volumes.columns)),
        *(F.sum(name).alias(name) for name in OUTCOMES),
        *(
            counts.estimate_from_sketch(sketch).alias(name)
            for name, sketch in sketches.items()
        ),
        *(sketch.alias(f"{name}_sketch") for name, sketch in sketches.items()),
    )
