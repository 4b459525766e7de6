"""Column expressions shared by multiple operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    sha2,
    size,
    substring,
    transform,
    unhex,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def text_digest(text: Column | str) -> Column:
    """Return a 16-byte hash of the text for comparisons and shuffles. Null is treated as empty."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside array lambdas.
    """
    return transform(array(value), lambda x: func(x))[0]


def prefix_sums(array_col: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Doubling the stride on each pass takes O(n log n), whereas appending would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
        return aggregate(exponents, values, scan_step)

    return bind_once(array_col.cast("array<int>"), scan)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate the struct once and append its fields, replacing columns with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return (
        struct_df.drop(*field_names).select("*", inline(array(temp_col))).drop(temp_col)
    )
