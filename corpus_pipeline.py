"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` is the data directory containing the labels and the benchmark. Every stage except the
last returns the columns of ``documents`` and drops any others.

In every stage, empty input produces empty output, text is never truncated, null text is treated as
empty, and other nulls pass through. Duplicate rows are kept or dropped together, except in
deduplication, which keeps one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lanewise.llm.decontamination import drop_contaminated
from lanewise.llm.near_duplicates import drop_near_duplicates
from lanewise.llm.piece_model import load_piece_model
from lanewise.llm.quality_classifier import drop_low_quality_documents
from lanewise.llm.queries import load_benchmark_items, train_quality_model
from lanewise.llm.secret_scan import redact_secrets
from lanewise.llm.sentence_pieces import encode
from lanewise.llm.tables import read_corpus
from lanewise.sources.scratch import keeps_only_result

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``sf_dir``; keep all if it has no labels."""
    return drop_low_quality_documents(
        docs.select(*DOCUMENT_COLUMNS), train_quality_model(spark, sf_dir)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), load_benchmark_items(spark, sf_dir)
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact_secrets(docs.select(*DOCUMENT_COLUMNS))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row as ``(doc_id, text_hash, ids, n_tokens)``."""
    return encode(docs, load_piece_model())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    only reruns its in-flight tasks. Each intermediate result is deleted once the next one is
    written.
    """
    return _apply_stages(spark, sf_dir, STAGES)


@keeps_only_result
def _apply_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    *upstream_stages, (_, final_stage) = stages
    docs = (
        _apply_stages(spark, sf_dir, upstream_stages)
        if upstream_stages
        else read_corpus(spark, sf_dir)
    )
    return final_stage(spark, docs, sf_dir)
