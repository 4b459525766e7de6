"""Strict parsing of JSON documents whose field types are subject to schema drift.

Documents are parsed into a map of variants, which preserves each value's JSON type. Parsing into a
typed struct would instead coerce a numeric plate to a string and a quoted lane to null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    schema_of_variant,
    try_parse_json,
    when,
    xxhash64,
)

from lanewise.functions.outlines import outlines
from lanewise.functions.parsing import computed_once

_JSON_OBJECT_TYPE = "map<string,variant>"
_JSON_OBJECT_END = r"\}\s*\z"
_JSON_INTEGER = r"\A-?(0|[1-9][0-9]*)\z"
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def with_json_object(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add a map of the top-level fields in ``text``, or null unless it is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its hash as a sentinel, which comes second only if there is none.

    The parser also rejects duplicate keys, very long numbers and very deep nesting. The few
    rejected inputs that look complete are revalidated without those limits and simplified so that
    Spark can parse them. The original or simplified text is added as ``NAME_text``.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"'), sentinel, lit('":0}]'))
    fields = when(map_contains_key(get(name, 1), sentinel), get(name, 0))
    rejected_text = when(col(name).isNull() & text.rlike(_JSON_OBJECT_END), text)
    simplified_text = col(f"{name}_text")
    return (
        computed_once(
            df, name, try_parse_json(wrapped).try_cast(f"array<{_JSON_OBJECT_TYPE}>")
        )
        .transform(
            computed_once, f"{name}_text", arrow_udf(outlines, "string")(rejected_text)
        )
        .withColumn(
            name,
            coalesce(
                fields, try_parse_json(simplified_text).try_cast(_JSON_OBJECT_TYPE)
            ),
        )
        .withColumn(f"{name}_text", coalesce(simplified_text, text))
    )


def json_kind(value: Column) -> Column:
    """Return the JSON type: null, string, boolean, object, array, integer (64-bit) or number."""
    spark_type = schema_of_variant(value)
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "BIGINT", "integer")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.isNotNull(), "number")
    )


def is_integer_literal(document: Column, field_name: Column) -> Column:
    """Check that a numeric field has no fraction or exponent, regardless of its length."""
    return from_json(document, "map<string,string>")[field_name].rlike(_JSON_INTEGER)


def as_string(value: Column) -> Column:
    """Return the unescaped JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_int(value: Column) -> Column:
    """Cast a quoted or unquoted 32-bit JSON integer to int; return null for anything else."""
    is_integer = (schema_of_variant(value) == "BIGINT") | as_string(value).rlike(
        _JSON_INTEGER
    )
    return when(is_integer, value.try_cast("int"))


def as_double(value: Column) -> Column:
    """Cast a quoted or unquoted JSON number to double; return null for anything else."""
    is_number = as_string(value).rlike(_JSON_NUMBER) | json_kind(value).isin(
        "integer", "number"
    )
    return when(is_number, value.try_cast("double"))
