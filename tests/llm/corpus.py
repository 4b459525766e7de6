"""Helpers for building small corpora. All texts, keys and addresses in these tests are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings

property_test_settings = settings(deadline=None, database=None, derandomize=True)

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ñá ßö".split()
)
_COMMON_WORDS = "the of and to in a is that".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return "".join(
        generate_word() + rng.choice([" "] * 20 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    ).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"other{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\U0001f697 a\0b\u00a0c\r\n",
    "z" * 5000,
    generate_text(999, 40_000),
]


def create_documents_df(spark, texts, ids=None, **constant_columns):
    """Create a ``(doc_id, text)`` DataFrame plus constant columns. IDs start at 0 by default."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.repeat(value, len(texts))
            for name, value in constant_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def collect_column_by_doc_id(df, column):
    """Collect the column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def write_corpus(folder, texts, ids, quality_by_id, benchmark_texts):
    """Write the documents, quality labels and benchmark tables to a data folder."""
    num_docs = len(texts)
    tables = {
        "documents": {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(num_docs, pa.string()),
            "source": pa.nulls(num_docs, pa.string()),
            "n_chars": pa.nulls(num_docs, pa.int64()),
        },
        "labels": {
            "doc_id": pa.array(quality_by_id.keys(), pa.int64()),
            "quality": pa.array(quality_by_id.values(), pa.int32()),
        },
        "benchmark": {
            "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
            "text": pa.array(benchmark_texts, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)
