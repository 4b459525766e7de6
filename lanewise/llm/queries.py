"""Queries that run each operator on its full table in a data directory with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from lanewise.llm import (
    chat,
    decontamination,
    main_text,
    near_duplicates,
    personal_data,
    quality_classifier,
    repetition,
    secret_scan,
    sentence_pieces,
    sharding,
)
from lanewise.llm.piece_model import load_piece_model
from lanewise.llm.tables import read_corpus

NUM_FOLDS = 5
NUM_SHARDS = 40


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the fold held out to evaluate the classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Train the quality classifier on the labels outside the held-out fold."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return quality_classifier.train_classifier(
        read_corpus(spark, data_dir), labels.withColumnRenamed("quality", "label")
    )


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items, split into questions and answers."""
    return decontamination.split_answers(read_corpus(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its probability of being labelled high quality."""
    docs = read_corpus(spark, data_dir)
    scored = quality_classifier.with_quality(docs, train_quality_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and flag whether it passes the filters."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    metrics = repetition.with_repetition(docs).drop("text")
    leading_cols = ["doc_id", *repetition.COUNT_COLUMNS, "base_failed", "kept"]
    return metrics.select(*leading_cols, *metrics.drop(*leading_cols).columns)


def token_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document and flag whether its ids round-trip to the original text."""
    model = load_piece_model(model_path)
    encoded = sentence_pieces.encode(read_corpus(spark, data_dir), model, verify=True)
    return encoded.drop("text_hash")


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the logged conversations, dropping duplicates and prefixes of other conversations."""
    return chat.format_chats(read_corpus(spark, data_dir, "conversations"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = main_text.with_main_text(read_corpus(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.assign_duplicate_clusters(read_corpus(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that appear in each document."""
    docs = read_corpus(spark, data_dir)
    checked = decontamination.with_leaks(docs, load_benchmark_items(spark, data_dir))
    return checked.select("doc_id", "contaminated", "leaks")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of ``NUM_SHARDS`` shards of nearly equal size in bytes.

    ``law`` names the quantity being balanced. ``grown_shard`` is always null: assignments depend on
    the whole corpus, so a document has no independent target shard for when a shard is added.
    """
    return sharding.assign_shards(read_corpus(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values."""
    scanned = secret_scan.with_secrets(read_corpus(spark, data_dir))
    pattern_spans = F.filter("secrets", lambda span: span["kind"] != "random")
    return _build_span_report(
        scanned, col("secrets"), pattern_spans, secret_scan.SECRET_KINDS[:-1]
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of PII in each document without exposing its values."""
    docs = read_corpus(spark, data_dir)
    scanned = personal_data.with_personal_data(
        docs, personal_data.train_on_synthetic_data(docs)
    )
    pattern_spans = F.filter("personal_data", lambda span: span["by_pattern"])
    return _build_span_report(
        scanned, col("personal_data"), pattern_spans, list(personal_data.PII_PATTERNS)
    )


def _build_span_report(
    docs: DataFrame, spans: Column, pattern_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of the pattern matches, plus all spans as one string."""

    def format_spans(items: Column) -> Column:
        fields = transform(
            items, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(fields, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return docs.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
