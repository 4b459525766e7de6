"""Tests for size-bounded hash sampling."""

from pyspark.sql.functions import col, xxhash64

from lanewise.llm.sampling import hash_sample


def test_hash_sample_matches_top_k_distinct_rows(spark):
    df = spark.range(15_000).select((col("id") % 10_000).alias("id"))
    hash_col = xxhash64("id")
    assert hash_sample(df, hash_col, 200).collect() == df.distinct().orderBy(
        hash_col
    ).take(200)
