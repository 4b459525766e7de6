"""Tests that the Spark encoder matches SentencePiece token IDs and that decoding round-trips."""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from lanewise.llm.piece_lattice import with_piece_ids
from lanewise.llm.piece_model import DEFAULT_MODEL_FILE, load_piece_model
from lanewise.llm.sentence_pieces import decode, encode
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_file):
    return load_piece_model(model_file)


def generate_words_from_pieces(model, count):
    """Generate words from a few vocabulary pieces each to exercise competing BPE merges."""
    rng = random.Random(4)
    pieces = model.pieces["piece"].to_pylist()
    pools = [pieces, pieces[:1500], [*"aeinst -=."]]
    return sorted(
        {
            "".join(rng.choices(rng.choice(pools), k=rng.randint(1, 6)))
            for _ in range(count)
        }
    )


def collect_piece_ids(spark, words, model):
    words_df = create_documents_df(spark, words).selectExpr("text AS word")
    return dict(with_piece_ids(words_df, model).collect())


def test_token_ids_match_sentencepiece_and_round_trip(spark, model, model_file):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 200) for seed in range(20)),
        *(char * count for char in " =a" for count in range(1, 40)),
        " ".join(generate_words_from_pieces(model, 3000)),
        "<s> 梦见 Ａ ﬁ 12345\t\tif (x) {\r\n}",
        "梦" * 300,
        "x",
        "x",
    ]
    doc_ids = [None, None, *range(len(texts) - 4), 1, 1]
    encoded_df = encode(
        create_documents_df(spark, texts, doc_ids, row=1, word="w", shorthand=0),
        model,
        True,
        max_common=400,
    )
    rows = encoded_df.withColumn("text", decode("ids", model)).collect()

    reference_tokenizer = SentencePieceProcessor(model_file=str(model_file))
    expected = Counter(
        (doc_id, text or "", *reference_tokenizer.encode(text or ""))
        for doc_id, text in zip(doc_ids, texts)
    )
    assert Counter((row.doc_id, row.text, *row.ids) for row in rows) == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)


def test_unigram_model_selects_highest_scoring_segmentation(
    spark, model, model_file, tmp_path
):
    # Reuse the vocabulary with synthetic scores that are coarse enough to produce frequent ties.
    proto = ModelProto.FromString(model_file.read_bytes())
    rng = random.Random(1)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.randint(4, 40) / 4
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    unigram_model = load_piece_model(tmp_path / "unigram.model")

    words = [*generate_words_from_pieces(model, 2000), "aＡb\n"]
    reference_tokenizer = SentencePieceProcessor(model_proto=unigram_model.word_model)
    assert collect_piece_ids(spark, words, unigram_model) == dict(
        zip(words, reference_tokenizer.encode(words))
    )


def test_rejects_model_without_byte_fallback(model_file, tmp_path):
    proto = ModelProto.FromString(model_file.read_bytes())
    proto.trainer_spec.byte_fallback = False
    (tmp_path / "lossy.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="no byte fallback"):
        load_piece_model(tmp_path / "lossy.model")


def test_decode_handles_null_control_and_invalid_ids(spark, model):
    id_lists = [
        None,
        [],
        [1, 2],
        [model.byte_ids[0xFF]],
        [model.byte_ids[65], None, -1, 10**6],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    texts = [text for (text,) in ids_df.select(decode("ids", model)).collect()]
    assert texts == ["", "", "", "\ufffd", "A" + " \u2047 " * 3]


def test_empty_input_returns_no_rows(spark, model):
    assert encode(create_documents_df(spark, []), model).collect() == []
