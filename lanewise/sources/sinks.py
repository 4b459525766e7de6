"""Parquet table sinks with exactly-once writes, keyed by batch ID.

A batch is written to a hidden staging folder and then renamed to ``batches=FIRST-LAST``. Readers
therefore never see a partial batch, and replaying a committed batch after a failure is a no-op
because its folder already exists. Like Spark's own checkpoints, this requires a file system with
atomic renames and a single writer at a time.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from lanewise.sources.files import Location, OwnFolder

# Retain superseded folders for this many more batches so that in-flight reads can finish.
GRACE_BATCHES = 16


class TablePart(NamedTuple):
    """A table folder covering an inclusive range of batch IDs."""

    first: int
    last: int


class _BatchTable:
    def __init__(self, folder: Location, schema: StructType | str) -> None:
        self.folder = folder
        self.schema = schema
        self._written: dict[TablePart, OwnFolder] = {}

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max((part.last for part in self._parts()), default=-1)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch, which must still have its own folder."""
        return self._scan([TablePart(batch_id, batch_id)])

    def _location(self, part: TablePart) -> Location:
        return self.folder / f"batches={part.first}-{part.last}"

    def _parts(self, through: int | None = None) -> list[TablePart]:
        """List the parts not superseded by compaction as of batch ``through``, oldest first."""
        matches = (
            re.fullmatch(r"batches=(\d+)-(\d+)", name) for name in self.folder.names()
        )
        all_parts = [
            TablePart(int(match[1]), int(match[2])) for match in matches if match
        ]
        active_parts: list[TablePart] = []
        for part in sorted(all_parts, key=lambda part: (part.first, -part.last)):
            is_visible = through is None or part.last <= through
            if is_visible and (not active_parts or part.last > active_parts[-1].last):
                active_parts.append(part)
        return active_parts

    def _scan(self, parts: Sequence[TablePart]) -> DataFrame:
        paths = [self._location(part).path for part in parts]
        rows = self.folder.spark.read.schema(self.schema).parquet(*paths)
        # limit(0) tells Catalyst that the relation is empty, so it can eliminate joins with it.
        return rows if paths else rows.limit(0)

    def _stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> OwnFolder:
        staging = OwnFolder(self.folder, "_staging")
        rows.write.partitionBy(list(partition_by)).parquet(staging.location.path)
        return staging

    def _commit(
        self, rows: DataFrame, part: TablePart, partition_by: Sequence[str] = ()
    ) -> OwnFolder:
        staging = self._stage(rows, partition_by)
        staging.rename_to(self._location(part))
        return staging

    def _remove_replaced(self, batch_id: int) -> None:
        """Delete superseded parts written by this instance once their grace period has expired."""
        parts_at_cutoff = self._parts(through=batch_id - GRACE_BATCHES)
        for part in list(self._written):
            if (
                parts_at_cutoff
                and part.last <= parts_at_cutoff[-1].last
                and part not in parts_at_cutoff
            ):
                self._written.pop(part).remove()


class AppendTable(_BatchTable):
    """An append-only table whose folder can be opened by any Parquet reader."""

    def append(
        self, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> bool:
        """Append the rows. Return False if the batch was already committed."""
        part = TablePart(batch_id, batch_id)
        if self._location(part).exists():
            return False
        self._commit(rows, part, partition_by)
        return True

    def insert_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append any rows whose keys are not yet in the table as the next batch."""
        write_metrics = Observation()
        # An anti-join alone would shuffle the whole table even for a few rows.
        existing_df = self.read().join(rows, list(keys), "left_semi")
        missing_df = rows.join(existing_df, list(keys), "left_anti")
        staging = self._stage(
            missing_df.observe(write_metrics, count("*").alias("rows"))
        )
        if write_metrics.get["rows"]:
            batch_id = self.last_batch() + 1
            staging.rename_to(self._location(TablePart(batch_id, batch_id)))
        else:
            staging.remove()

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        if self.last_batch() < 0:
            return self._scan([])
        return (
            self.folder.spark.read.schema(self.schema)
            .parquet(self.folder.path)
            .drop("batches")
        )


class UpsertTable(_BatchTable):
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    Each batch is stored separately, and ``merge`` selects the rows to keep per key at read time.
    ``merge`` must give the same result however its input is split and ordered. Once there are more
    than ``max_parts`` parts, the newer ones are compacted. An older part is included only when the
    combined size of the newer parts reaches its own.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 24,
    ) -> None:
        super().__init__(folder, schema)
        self.merge = merge
        self.max_parts = max_parts

    def upsert(self, rows: DataFrame, batch_id: int) -> bool:
        """Upsert the rows. Return False if the batch was already committed."""
        return self.upsert_merged(self.merge(rows), batch_id)

    def upsert_merged(self, rows: DataFrame, batch_id: int) -> bool:
        """Upsert pre-merged rows. Return False if the batch was already committed."""
        parts = self._parts()
        if parts and batch_id <= parts[-1].last:
            return False
        if len(parts) > self.max_parts:
            self._compact(parts)
        part = TablePart(batch_id, batch_id)
        self._written[part] = self._commit(rows, part)
        self._remove_replaced(batch_id)
        return True

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current table state, or its state as of the recent batch ``through``."""
        parts = self._parts(through)
        return self.merge(self._scan(parts)) if len(parts) > 1 else self._scan(parts)

    def _compact(self, parts: list[TablePart]) -> None:
        sizes = [self._location(part).size() for part in parts]
        start_indices = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        parts_to_compact = parts[next(start_indices, -2) :]
        new_part = TablePart(parts_to_compact[0].first, parts_to_compact[-1].last)
        self._written[new_part] = self._commit(
            self.merge(self._scan(parts_to_compact)), new_part
        )
