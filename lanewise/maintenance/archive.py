"""Long-term report archive, partitioned by event date and hour."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from lanewise.functions.clock import utc_date, utc_hour
from lanewise.functions.wire import WIRE_FIELDS
from lanewise.operators import tracks
from lanewise.sources.files import Location
from lanewise.sources.schemas import TABLE_SCHEMAS
from lanewise.sources.scratch import materialize
from lanewise.sources.sinks import AppendTable
from lanewise.sources.snapshots import SnapshotTable

HOUR_PARTITION_COLUMNS = ("event_date", "event_hour")

_HOUR_SCHEMA = "event_date date, event_hour int"
_MANIFEST_SCHEMA = (
    f"{_HOUR_SCHEMA}, archived bigint, repeats_removed bigint, vehicles bigint, "
    "first_time double, last_time double, checksum bigint"
)


class ArchiveMismatchError(RuntimeError):
    """Raised when the staged partitions do not match the expected row count or checksum."""


class PositionArchive:
    """Archive of deduplicated ``reports``, invalid rows in ``rejects``, and a ``manifest``.

    Each run stages its hourly partitions, reads them back, and validates them against the metrics
    observed during the write. Only changed partitions are then swapped in, so each report is
    stored once and a failed run never loses a previously archived partition.
    """

    def __init__(self, folder: Location) -> None:
        schema = TABLE_SCHEMAS["positions"]
        self.reports = SnapshotTable(
            folder / "reports", f"{schema}, {_HOUR_SCHEMA}", HOUR_PARTITION_COLUMNS
        )
        self.rejects = AppendTable(folder / "rejects", schema)
        self.manifest = SnapshotTable(folder / "manifest", _MANIFEST_SCHEMA)

    def update(self, positions: DataFrame) -> DataFrame:
        """Overwrite the hourly partitions covered by ``positions`` and return their manifest rows."""
        self.rejects.insert_missing(
            positions.filter(~tracks.is_valid_report()), ["object_id"]
        )

        reports = tracks.reports(positions)
        observation = Observation()
        # Observe metrics after the last shuffle, where retried tasks are not double-counted.
        deduplicated = _deduplicate_reports(reports).hint(
            "rebalance", *HOUR_PARTITION_COLUMNS
        )
        staged = self.reports.stage(
            deduplicated.observe(observation, _archived_count(), _checksum())
        )
        staged_manifest = materialize(
            _summarize_partitions(self.reports.read(staged.location), reports)
        )
        actual = staged_manifest.agg(
            zeroifnull(F.sum("archived")), bit_xor("checksum")
        ).first()
        if actual != (observation.get["archived"], observation.get["checksum"]):
            staged.remove()
            raise ArchiveMismatchError(
                f"the folders hold {actual[0]} reports, which are not {observation.get}"
            )

        current_manifest = self.manifest.read()
        changed = staged_manifest.join(
            current_manifest, staged_manifest.columns, "left_anti"
        )
        if changed_partitions := changed.select(*HOUR_PARTITION_COLUMNS).collect():
            partition_paths = [
                f"event_date={date}/event_hour={hour}"
                for date, hour in changed_partitions
            ]
            self.reports.swap_in(staged, partition_paths)
            self.manifest.replace(
                current_manifest.join(
                    changed, list(HOUR_PARTITION_COLUMNS), "left_anti"
                ).unionByName(changed)
            )
        else:
            staged.remove()
        return staged_manifest.drop("checksum")


def _with_partition_columns(reports: DataFrame) -> DataFrame:
    event_time = col("unix_time")
    return reports.withColumns(
        {"event_date": utc_date(event_time), "event_hour": utc_hour(event_time)}
    )


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    return _with_partition_columns(
        reports.groupBy("unix_time", "plate", "highway", "lane", "dist", "in_lane")
        .agg(F.min(struct("stored_at", "object_id")).alias("first"))
        .select(*WIRE_FIELDS, "first.*")
    )


def _summarize_partitions(staged_reports: DataFrame, reports: DataFrame) -> DataFrame:
    input_counts = (
        _with_partition_columns(reports).groupBy(*HOUR_PARTITION_COLUMNS).count()
    )
    return (
        staged_reports.groupBy(*HOUR_PARTITION_COLUMNS)
        .agg(
            _archived_count(),
            lit(0).alias("repeats_removed"),
            count_distinct("plate").alias("vehicles"),
            F.min("unix_time").alias("first_time"),
            F.max("unix_time").alias("last_time"),
            _checksum(),
        )
        .join(input_counts, list(HOUR_PARTITION_COLUMNS))
        .withColumn("repeats_removed", col("count") - col("archived"))
        .drop("count")
    )


def _archived_count() -> Column:
    return count("*").alias("archived")


def _checksum() -> Column:
    return bit_xor(xxhash64("object_id", "stored_at", *WIRE_FIELDS)).alias("checksum")
