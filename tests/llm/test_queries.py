"""Tests for the report queries. All keys and addresses are synthetic."""

import hashlib
import zlib

import pytest

from lanewise.llm import queries
from lanewise.llm.__main__ import main
from tests.llm.corpus import write_corpus

SENSITIVE_TEXT = f"é token={'0' * 32} a@10.0.0.1"


def digest(spans):
    return hashlib.sha256(spans.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), [SENSITIVE_TEXT, None], [0, 1], {}, []
    )


def test_secret_report_counts_and_lists_spans(spark, corpus):
    spans = "assign:2:40,hex:8:40"
    assert sorted(queries.secret_report(spark, corpus).collect()) == [
        (0, 1, 0, 1, digest(spans), spans),
        (1, 0, 0, 0, digest(""), ""),
    ]


def test_personal_data_report_hashes_pattern_spans(spark, corpus):
    pii_row, null_text_row = sorted(
        queries.personal_data_report(spark, corpus).collect()
    )
    assert pii_row[:6] == (0, 1, 1, 0, 0, digest("email:41:51,ip:43:51"))
    assert {"email:41:51", "ip:43:51"} <= set(pii_row.spans.split(","))
    assert null_text_row == (1, 0, 0, 0, 0, digest(""), "")


def test_assigns_one_shard_per_document_when_fewer_documents_than_shards(spark, corpus):
    rows = sorted(queries.shard_assignments(spark, corpus).collect())
    assert {row.shard for row in rows} == {0, 1}
    assert [row[:4] + row[5:] for row in rows] == [
        (0, 52 + 16, zlib.crc32(SENSITIVE_TEXT.encode()), "bytes", 0, None),
        (1, 16, 0, "bytes", 0, None),
    ]


def test_cli_writes_result_to_parquet(spark, recorded, folder):
    main(["page_articles", "--data", recorded, "--output", folder.path])
    articles = spark.read.parquet(f"{folder.path}/page_articles").collect()
    assert articles and all(0 < row.n_chars == len(row.text) for row in articles)
    assert not any("©" in row.text for row in articles)
