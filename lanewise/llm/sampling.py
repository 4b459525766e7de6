"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame


def hash_sample(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Return up to ``limit`` distinct rows with the smallest 64-bit ``hash_col``, ordered by hash.

    A plain top-k would collect ``limit`` rows from every partition into one task. To avoid that,
    count the rows and prefilter to a hash range expected to contain about ``2 * limit`` of them.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    candidates = df.filter(hash_col / 2.0**64 + 0.5 <= fraction).distinct()
    return candidates.orderBy(hash_col, *df.columns).limit(limit)
