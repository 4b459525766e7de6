"""Global row numbers and prefix sums, computed without moving all rows to a single partition."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from lanewise.llm.batches import sizes_to_offsets
from lanewise.sources.scratch import materialize


def with_offsets(df: DataFrame, order_by: Sequence[str], size: Column) -> DataFrame:
    """Add ``size``, ``rank`` (zero-based row number) and ``offset`` (sum of preceding sizes).

    Rows are range-partitioned, so a hot key in the leading columns is spread across many tasks.
    Only per-partition totals are collected to the driver. Ties are broken arbitrarily, but the
    numbering is stable across actions because the partitions are materialized.
    """
    df = materialize(
        df.withColumns({"size": size, "tie": monotonically_increasing_id()})
    )
    partitioned = (
        df.repartitionByRange(*order_by, "tie")
        .sortWithinPartitions(*order_by, "tie")
        .withColumn("range_no", spark_partition_id())
        .drop("tie")
    )
    schema = partitioned.withColumns(
        dict.fromkeys(["rank", "offset"], lit(0).cast("long"))
    ).schema
    ranked = materialize(partitioned.mapInArrow(_append_ranks_and_offsets, schema))

    totals = ranked.groupBy("range_no").agg(count("*"), F.sum("size")).toArrow()
    partition_ids, counts, sizes = (
        column.to_numpy() for column in totals.sort_by("range_no").columns
    )
    partition_offsets = pa.table(
        [partition_ids, sizes_to_offsets(counts)[:-1], sizes_to_offsets(sizes)[:-1]],
        ["range_no", "rows_before", "size_before"],
    )
    return (
        ranked.join(
            broadcast(df.sparkSession.createDataFrame(partition_offsets)), "range_no"
        )
        .withColumn("rank", col("rank") + col("rows_before"))
        .withColumn("offset", col("offset") + col("size_before"))
        .drop(*partition_offsets.column_names)
    )


def _append_ranks_and_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rank = offset = 0
    for batch in batches:
        offsets = offset + sizes_to_offsets(batch["size"].to_numpy())
        ranked = batch.append_column("rank", pa.array(rank + np.arange(len(batch))))
        yield ranked.append_column("offset", pa.array(offsets[:-1]))
        rank, offset = rank + len(batch), offsets[-1]
