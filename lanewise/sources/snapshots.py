"""Snapshot tables whose directory contains only current data, so any reader can load it directly.

New data is staged in the sibling directory ``_NAME.work`` and then renamed into place. Renaming the
staged data to ``pending`` commits the change: after a failure, the next process to open the table
completes the swap. Like Spark checkpoints, this requires atomic renames and a single writer.

Replaced data is deleted if the same run wrote it. Older data is retained in the work directory.
"""

import threading
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lanewise.functions.clock import floor_to
from lanewise.rules import HOUR_S
from lanewise.sources.files import Location, OwnFolder

_BATCH_MARKER = "_batch-"
_PARTITION_LIST = "_partitions"


class SnapshotTable:
    """A table that supports full and per-partition overwrites."""

    def __init__(
        self,
        folder: Location,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **options: str,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.partition_by = list(partition_by)
        self._file_settings = {"format": file_format, **options}
        self._work = folder.beside(f"_{folder.name}.work")
        self._own: dict[str, OwnFolder] = {}
        self._swapping = threading.RLock()
        self._complete_swap()

    def exists(self) -> bool:
        """Return whether the table has been written."""
        with self._swapping:
            return self.folder.exists()

    def last_batch(self) -> int:
        """Return the ID of the batch that wrote the current snapshot, or -1 if there is none."""
        with self._swapping:
            markers = [
                name for name in self.folder.names() if name.startswith(_BATCH_MARKER)
            ]
        return int(markers[0].removeprefix(_BATCH_MARKER)) if markers else -1

    def read(self, folder: Location | None = None) -> DataFrame:
        """Read the snapshot or a staged folder. The result is valid until the data is replaced."""
        folder = folder or self.folder
        reader = folder.spark.read.schema(self.schema)
        if folder.exists():
            return reader.load(folder.path, **self._file_settings)
        # limit(0) tells Catalyst the relation is empty, so it can eliminate joins against it.
        return reader.parquet().limit(0)

    def record(self) -> DataFrame:
        """Return an in-memory copy of a single-row table, unaffected by later writes."""
        with self._swapping:
            return self.folder.spark.createDataFrame(self.read().toArrow(), self.schema)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Overwrite the table with ``df``. Return False if this batch was already committed."""
        if batch_id == self.last_batch():
            return False
        staged = self.stage(df)
        if batch_id is not None:
            (staged.location / f"{_BATCH_MARKER}{batch_id}").write_text("")
        self.swap_in(staged)
        return True

    def stage(self, df: DataFrame) -> OwnFolder:
        """Write ``df`` to a staging directory that is not visible to readers."""
        staged = OwnFolder(self._work, "staged")
        df.write.partitionBy(self.partition_by).save(
            staged.location.path, **self._file_settings
        )
        return staged

    def swap_in(self, staged: OwnFolder, partitions: Collection[str] = ()) -> None:
        """Overwrite the given partition paths (default: the whole table) with staged data.

        Listed partitions with no staged rows become empty. Unlisted staged partitions are dropped.
        """
        for partition in partitions:
            (staged.location / partition).make_folder()
        if partitions:
            (staged.location / _PARTITION_LIST).write_text("\n".join(partitions))
        with self._swapping:
            staged.rename_to(self._work / "pending")
            self._complete_swap(staged)

    def _complete_swap(self, staged: OwnFolder | None = None) -> None:
        """Move pending data into place. ``staged`` is None when recovering from a failed run."""
        pending = self._work / "pending"
        if not pending.exists():
            return
        backup = OwnFolder(self._work, "replaced").location
        manifest = pending / _PARTITION_LIST
        for partition in (
            manifest.read_text().split("\n") if manifest.exists() else [""]
        ):
            source = pending / partition
            target = self.folder / partition
            if not source.exists():
                continue
            if partition in self._own:
                self._own.pop(partition).remove()
            elif target.exists():
                target.rename_to(backup / partition)
            if staged:
                self._own[partition] = staged.move_out(partition, target)
            else:
                source.rename_to(target)
        if staged:
            staged.remove()
        elif pending.exists():
            pending.rename_to(backup / "_unused")


class HourlyTable(SnapshotTable):
    """Windowed results partitioned by hour, so an upsert rewrites only the affected partitions."""

    def __init__(self, folder: Location, schema: str) -> None:
        super().__init__(folder, f"{schema}, hour_start_s bigint", ["hour_start_s"])

    def upsert(
        self, df: DataFrame, keys: Sequence[str], touched: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing the groups whose ``keys`` occur in ``touched`` (default: ``df``).

        The operation is idempotent. It collects one value per hour to the driver.
        """
        hour = floor_to(col("window_start_s"), HOUR_S)
        df = df.withColumn("hour_start_s", hour)
        if touched is None and not self.exists():
            self._fill(df)
            return
        touched = (touched or df).select(*keys)
        partitions = [
            f"hour_start_s={start}"
            for (start,) in touched.select(hour).distinct().collect()
        ]
        if not partitions:
            return
        if existing_paths := [
            (self.folder / name).path for name in {*partitions} & {*self.folder.names()}
        ]:
            reader = self.folder.spark.read.schema(self.schema).option(
                "basePath", self.folder.path
            )
            df = df.unionByName(
                reader.parquet(*existing_paths).join(touched, list(keys), "left_anti")
            )
        self.swap_in(self._stage_hours(df), partitions)

    def _fill(self, df: DataFrame) -> None:
        """Run the initial load in one pass. An empty table needs no partition lookup beforehand."""
        staged = self._stage_hours(df)
        if partitions := [
            name for name in staged.location.names() if name.startswith("hour_start_s=")
        ]:
            self.swap_in(staged, partitions)
        else:
            staged.remove()

    def _stage_hours(self, df: DataFrame) -> OwnFolder:
        # Rebalancing writes one file per small partition and splits skewed ones across tasks.
        return self.stage(df.hint("rebalance", "hour_start_s"))


def store_as(df: DataFrame, folder: Location) -> DataFrame:
    """Overwrite the table at ``folder`` with ``df`` and return the data read back from it."""
    table = SnapshotTable(folder, df.schema)
    table.replace(df)
    return table.read()
