"""Decoding of queue messages and document store change events, for both batch and streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    format_string,
    get,
    left,
    lit,
    map_keys,
    size,
    sort_array,
    split,
    timestamp_seconds,
    try_variant_get,
    when,
)

from lanewise.functions import documents, wire
from lanewise.functions.parsing import computed_once

_OBJECT_ID = r"\A[0-9a-f]{24}\z"

DELIVERY_COLUMNS = ("message_id", "received_at")
DOCUMENT_FIELDS = {
    "plate": documents.as_string,
    "highway": documents.as_string,
    "dist": documents.as_int,
    "lane": documents.as_int,
    "unix_time": documents.as_double,
}


def decode(messages: DataFrame) -> DataFrame:
    """Parse and validate payloads, returning one row per message with its ``outcome``.

    A 'stored' message has its six typed fields. A 'quarantined' one instead keeps its ``payload``
    and has the first validation failure as its ``reason``.
    """
    raw_fields = {
        name: get("fields", index) for index, name in enumerate(wire.WIRE_FIELDS)
    }
    parsed = messages.withColumn("fields", split("payload", ",")).withColumns(
        {
            "highway": raw_fields["highway"],
            "plate": raw_fields["plate"],
            "unix_time": wire.parse_time(raw_fields["unix_time"]),
            "lane": wire.parse_integer(raw_fields["lane"]),
            "dist": wire.parse_integer(raw_fields["dist"]),
            "in_lane": wire.parse_flag(raw_fields["in_lane"]),
        }
    )
    reason = (
        when(~array_size("fields").eqNullSafe(len(wire.WIRE_FIELDS)), "field_count")
        .when(col("lane").isNull() | col("dist").isNull(), "bad_number")
        .when(col("unix_time").isNull(), "bad_time")
        .when(col("in_lane").isNull(), "bad_flag")
    )
    is_valid = col("reason").isNull()
    return computed_once(parsed, "reason", reason).select(
        *DELIVERY_COLUMNS,
        *(when(is_valid, col(name)).alias(name) for name in wire.WIRE_FIELDS),
        when(~is_valid, col("payload")).alias("payload"),
        "reason",
        when(is_valid, "stored").otherwise("quarantined").alias("outcome"),
    )


def encode(reports: DataFrame) -> DataFrame:
    """Serialize each report to a wire-format ``payload`` with microsecond time precision.

    The format supports neither quoting nor nulls. A report with a comma in its highway or plate, or
    with an invalid flag, therefore gets a null payload and the reason in ``refusal``.
    """
    fields = {name: col(name) for name in wire.WIRE_FIELDS}
    fields["unix_time"] = wire.format_time(col("unix_time"))
    rejection_reason = when(
        concat("highway", "plate").contains(","), "comma_in_name"
    ).when(wire.parse_flag(col("in_lane")).isNull(), "bad_flag")
    payload = when(rejection_reason.isNull(), concat_ws(",", *fields.values()))
    return reports.select(
        "object_id",
        "stored_at",
        payload.alias("payload"),
        rejection_reason.alias("refusal"),
    )


def get_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the valid messages with their typed fields."""
    return decoded.filter(col("outcome") == "stored").select(
        *DELIVERY_COLUMNS, *wire.WIRE_FIELDS
    )


def get_quarantined_messages(decoded: DataFrame) -> DataFrame:
    """Return the quarantined messages with their raw payload and failure reason."""
    quarantined = decoded.filter(col("outcome") == "quarantined")
    return quarantined.select("message_id", "payload", "reason")


def messages_to_positions(valid_messages: DataFrame) -> DataFrame:
    """Convert valid messages to the position table schema, so that any analysis can read them."""
    return valid_messages.select(
        format_string("%024x", "message_id").alias("object_id"),
        "highway",
        "plate",
        wire.format_flag(col("in_lane")).alias("in_lane"),
        "unix_time",
        "lane",
        "dist",
        col("received_at").alias("stored_at"),
    )


def with_document_fields(changes: DataFrame) -> DataFrame:
    """Add ``has_document`` and the document's declared fields, each null on a type mismatch."""
    document = col("document")
    return (
        _with_document(changes)
        .withColumn("has_document", document.isNotNull())
        .withColumns(
            {name: coerce(document[name]) for name, coerce in DOCUMENT_FIELDS.items()}
        )
        .drop("document", "document_text")
    )


def documents_to_positions(changes: DataFrame) -> DataFrame:
    """Convert each parseable ``full_document`` to the position table schema.

    Documents have no storage timestamp, so ``stored_at`` is derived from ``_id``, whose first eight
    hex digits encode its creation time in epoch seconds.
    """
    document = col("document")
    extended_id = try_variant_get(document["_id"], "$['$oid']", "variant")
    object_id = documents.as_string(coalesce(extended_id, document["_id"]))
    created_s = when(object_id.rlike(_OBJECT_ID), conv(left(object_id, lit(8)), 16, 10))
    return (
        _with_document(changes)
        .filter(document.isNotNull())
        .select(
            object_id.alias("object_id"),
            *(
                coerce(document[name]).alias(name)
                for name, coerce in DOCUMENT_FIELDS.items()
            ),
            documents.as_string(document["in_lane"]).alias("in_lane"),
            timestamp_seconds(created_s.cast("long")).alias("stored_at"),
        )
    )


def infer_document_schema(changes: DataFrame) -> DataFrame:
    """Infer each top-level document field's type and drift counts from deduplicated events."""
    events = changes.select("change_id", "full_document").dropna().distinct()
    name, kind = col("field_name"), col("kind")
    fields = (
        _with_document(events)
        .withColumn("field_name", explode(array_distinct(map_keys("document"))))
        .withColumn("kind", documents.json_kind(col("document")[name]))
    )
    is_big_integer = (kind == "number") & documents.is_integer_literal(
        col("document_text"), name
    )
    by_kind = fields.groupBy(
        name, when(is_big_integer, "integer").otherwise(kind).alias("kind")
    )

    observed_kinds = array_remove(sort_array(collect_set("kind")), "null")
    inferred_type = (
        when(size(observed_kinds) == 0, "null")
        .when(size(observed_kinds) == 1, get(observed_kinds, 0))
        .when(observed_kinds == lit(["integer", "number"]), "number")
        .otherwise("string")
    )
    return (
        by_kind.count()
        .groupBy(name)
        .agg(
            inferred_type.alias("inferred_type"),
            F.sum("count").alias("documents"),
            F.sum(when(kind == "null", col("count")).otherwise(0)).alias("null_values"),
            F.sum(when(kind == "string", col("count")).otherwise(0)).alias(
                "string_values"
            ),
        )
    )


def _with_document(changes: DataFrame) -> DataFrame:
    return documents.with_json_object(changes, "document", col("full_document"))
