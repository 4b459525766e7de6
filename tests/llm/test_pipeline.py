"""End-to-end pipeline tests on a corpus with each type of defect injected. The key is synthetic."""

import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lanewise.llm.piece_model import DEFAULT_MODEL_FILE
from lanewise.llm.tables import read_corpus
from tests.llm.corpus import replace_random_words, generate_text, write_corpus


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean = [generate_text(seed, 150) for seed in range(100)] + [
        generate_text(100, 20_000)
    ]
    benchmark_item = generate_text(500, 30)
    low_quality = [
        "### ".join(generate_text(seed, 80).split()) for seed in range(200, 240)
    ]
    text_with_secret = f'{generate_text(600, 150)} token = "{"3fa9" * 10}"'
    defective = [
        clean[0],
        replace_random_words(clean[1], 0, 1),
        f"{generate_text(700, 150)} {benchmark_item}",
        text_with_secret,
        None,
        "",
    ]
    texts = [*clean, *low_quality, *defective]
    quality_labels = {
        doc_id: int(doc_id < len(clean))
        for doc_id in range(len(clean) + len(low_quality))
    }
    data_dir = write_corpus(
        tmp_path,
        texts + texts[:3],
        [*range(len(texts)), 0, 1, 2],
        quality_labels,
        [benchmark_item],
    )

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    rows = sorted(corpus_pipeline.run(spark, data_dir).collect())
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE))
    )
    redacted = f'{generate_text(600, 150)} token = "<SECRET>"'
    assert [reference_tokenizer.decode(row.ids) for row in rows] == [
        *clean,
        redacted,
        "",
    ]
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1


def test_stages_return_only_corpus_columns_for_empty_input(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], [], {}, [])
    docs_df = read_corpus(spark, data_dir)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(
            spark, docs_df.selectExpr("*", "1 AS score", "1 AS digest"), data_dir
        )
        assert result_df.dtypes == docs_df.dtypes and result_df.isEmpty()
