"""Incrementally updated windows that accept arbitrarily late reports.

The required state, the last few samples per vehicle and window, grows without bound. It is
therefore stored in a table instead of the streaming state store, and each batch recomputes only
the affected groups.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lanewise.functions.clock import bucket_index
from lanewise.operators import motion
from lanewise.operators.ordering import get_max_rows
from lanewise.rules import HOUR_S, VEHICLE_KEYS
from lanewise.sources.files import Location
from lanewise.sources.sinks import UpsertTable

GROUP_SCHEMA = "plate string, highway string, window_start_s bigint"

# A batch that affects more hours than this falls back to a full scan of the stored tails.
MAX_FILTER_HOURS = 48


@dataclass(frozen=True)
class Revision:
    """Window tails of the affected groups, ``before`` and ``after`` a batch is applied."""

    before: DataFrame
    after: DataFrame


class WindowTails:
    """State table holding the last ``k`` points per vehicle and window.

    ``scope`` lists the key columns of the group whose results a new sample can affect.
    """

    def __init__(self, folder: Location, k: int, scope: Sequence[str]) -> None:
        self.k = k
        self.scope = scope
        points_schema = ", ".join(
            f"t{rank} double, d{rank} int" for rank in range(1, k + 1)
        )
        # Using the window as the first key keeps files in time order, which enables data skipping.
        self.table = UpsertTable(
            folder,
            f"{GROUP_SCHEMA}, {points_schema}, lane int, batch_id bigint",
            lambda tails: get_max_rows(
                tails, ["window_start_s", *VEHICLE_KEYS], ["batch_id"]
            ),
        )

    def add(self, samples: DataFrame, batch_id: int) -> Revision:
        """Merge a batch of samples. Retrying a failed batch returns the same revision."""
        before = self.table.read(through=batch_id - 1)
        if batch_id:
            affected_keys = samples.select(*self.scope).distinct()
            before = before.filter(_build_hour_filter(samples)).join(
                affected_keys, affected_keys.columns, "semi"
            )

        after = motion.last_points(
            samples.unionByName(motion.tails_to_samples(before, self.k)), self.k
        )
        updates = after.withColumn("batch_id", lit(batch_id).cast("long"))
        self.table.upsert_merged(
            updates.sortWithinPartitions("window_start_s"), batch_id
        )
        return Revision(before, self.table.read_batch(batch_id))


def _build_hour_filter(samples: DataFrame) -> Column:
    """Build a predicate for Parquet pushdown that matches at least the samples' windows."""
    start = col("window_start_s")
    hourly_bounds = samples.groupBy(bucket_index(start, HOUR_S)).agg(
        F.min(start), F.max(start)
    )
    ranges = hourly_bounds.take(MAX_FILTER_HOURS + 1)
    if len(ranges) > MAX_FILTER_HOURS:
        return lit(True)
    return reduce(
        operator.or_, (start.between(*bounds) for _, *bounds in ranges), lit(False)
    )
