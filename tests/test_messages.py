"""Tests for message and document decoding. The malformed payloads are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lanewise.functions.outlines import simplify_json
from lanewise.functions.wire import WIRE_FIELDS, parse_flag
from lanewise.operators import messages
from lanewise.plans import inputs
from lanewise.sources.feeds import kafka_records_to_messages
from tests.comparison import assert_same_rows, collect_rows
from tests.tables import T0, make_change_event, epoch_to_datetime, make_message


def test_valid_message_preserves_string_fields_verbatim(frame):
    messages_df = frame([make_message(" A1,,12.50, +2 ,-7,False")], "position_messages")
    (row,) = (
        messages.get_valid_messages(messages.decode(messages_df))
        .drop(*messages.DELIVERY_COLUMNS)
        .collect()
    )
    assert tuple(row) == (" A1", "", 12.5, 2, -7, False)


def test_invalid_message_is_quarantined_with_first_failure_reason(frame):
    expected_reasons = {
        None: "field_count",
        "A1,car,1,2,3": "field_count",
        '"A,1",car,1,2,3,True': "field_count",
        "A1,car,soon,2.0,3,maybe": "bad_number",
        "A1,car,1,2,2147483648,True": "bad_number",
        "A1,car,soon,2,3,maybe": "bad_time",
        "A1,car,4000000000,2,3,True": "bad_time",
        "A1,car,1,2,3,True\n": "bad_flag",
    }
    decoded_df = messages.decode(
        frame(
            [make_message(payload) for payload in expected_reasons], "position_messages"
        )
    )
    assert {
        row.payload: row.reason
        for row in messages.get_quarantined_messages(decoded_df).collect()
    } == expected_reasons
    assert messages.get_valid_messages(decoded_df).isEmpty()


def test_encode_decode_round_trip(spark, recorded):
    reports_df = inputs.reports(spark, recorded)
    encoded_df = messages.encode(reports_df)
    assert (
        encoded_df.filter("(payload IS NULL) = (refusal IS NOT NULL)").count()
        == reports_df.count()
    )
    encoded_df = encoded_df.filter("refusal IS NULL").drop("refusal")
    decoded_df = messages.decode(
        encoded_df.toDF("message_id", "received_at", "payload")
    )
    encodable_df = reports_df.join(encoded_df, "object_id", "left_semi")
    assert_same_rows(
        decoded_df.select(*WIRE_FIELDS),
        encodable_df.withColumn("in_lane", parse_flag(col("in_lane"))).select(
            *WIRE_FIELDS
        ),
    )


def test_type_mismatch_nulls_only_affected_field(frame):
    documents = [
        {"plate": "car", "highway": "São", "dist": 3, "lane": "2", "unix_time": "1.5"},
        {"plate": 1234567, "highway": "A1", "dist": 3.5, "lane": True, "unix_time": 2},
    ]
    changes_df = frame(
        [make_change_event("insert", "id", 0, doc) for doc in documents],
        "position_changes",
    )
    fields_df = messages.with_document_fields(changes_df).select(
        *messages.DOCUMENT_FIELDS
    )
    assert [tuple(row) for row in fields_df.collect()] == [
        ("car", "São", 3, 2, 1.5),
        (None, "A1", None, None, 2.0),
    ]


def test_document_must_be_single_complete_json_object(frame):
    valid_docs = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    invalid_docs = [None, "", "[{}]", "null", '{"a": 1', "{'a': 1}", '{"a": NaN}']
    trailing_data_docs = ["{} x", "{},{}", "{}]"]
    events = [
        make_change_event("insert", "id", 0, text)
        for text in valid_docs + invalid_docs + trailing_data_docs
    ]
    changes_df = frame(events, "position_changes")
    parsed_df = messages.with_document_fields(changes_df).filter("has_document")
    assert [row.full_document for row in parsed_df.collect()] == valid_docs


def test_parser_limits_do_not_drop_valid_documents(frame):
    edge_cases = {
        "repeated": ('{"k": 1, "k": 2}', "object"),
        "long": ("9" * 1200, "integer"),
        "precise": ("1." + "0" * 1200, "number"),
        "deep": ("[" * 20_000 + "]" * 20_000, "array"),
    }
    valid_docs = [
        f'{{"{name}": {value}, "plate": "a"}}'
        for name, (value, _) in edge_cases.items()
    ]
    invalid_docs = [text.replace(': "a"', ': "a",') for text in valid_docs] + [
        valid_docs[3].replace("]", "", 1)
    ]
    events = [
        make_change_event("insert", "id", 0, text) for text in valid_docs + invalid_docs
    ]
    changes_df = frame(events, "position_changes")

    parsed_df = messages.with_document_fields(changes_df).filter("has_document")
    assert parsed_df.select("full_document", "plate").collect() == [
        (text, "a") for text in valid_docs
    ]
    expected_types = {
        name: json_type for name, (_, json_type) in edge_cases.items()
    } | {"plate": "string"}
    assert {
        row[0]: row[1] for row in messages.infer_document_schema(changes_df).collect()
    } == expected_types


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"[]{}:, 0-.", '"k":', '"a"', "[1]", "{}", "null", '"\\x"'])
    )
)
def test_simplify_json_accepts_same_inputs_as_json_loads(tokens):
    text = '{"k":' + "".join(tokens) + "}"
    try:
        expected = list(json.loads(text))
    except ValueError:
        expected = None
    assert (simplify_json(text) and list(json.loads(simplify_json(text)))) == expected


def test_schema_inference_picks_narrowest_compatible_type(frame):
    documents = [
        {"whole": 1, "mixed": 1, "quoted": 1, "flag": True, "void": None},
        {"whole": 10**30, "mixed": 1.0, "quoted": "1", "flag": None},
    ]
    changes_df = frame(
        [make_change_event("insert", "id", 0, doc) for doc in documents] * 2,
        "position_changes",
    )
    assert {
        row[0]: row[1:] for row in messages.infer_document_schema(changes_df).collect()
    } == {
        "whole": ("integer", 2, 0, 0),
        "mixed": ("number", 2, 0, 0),
        "quoted": ("string", 2, 0, 1),
        "flag": ("boolean", 2, 1, 0),
        "void": ("null", 1, 1, 0),
    }


def test_kafka_message_ids_are_unique_across_partitions(spark):
    kafka_df = spark.createDataFrame(
        [(partition, 7, epoch_to_datetime(T0), "São".encode()) for partition in (0, 1)],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    first, second = collect_rows(kafka_records_to_messages(kafka_df))
    assert first == {
        "message_id": 7,
        "received_at": epoch_to_datetime(T0),
        "payload": "São",
    }
    assert second["message_id"] != 7
