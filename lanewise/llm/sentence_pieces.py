"""SentencePiece encoding and decoding of a corpus.

Texts are pre-tokenized into words at boundaries that no piece can span, and each distinct word in
the corpus is encoded through the lattice once. The most frequent words are then resolved from a
bounded lookup table sent to every task. Only rare words use a shuffle join, which avoids key skew.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    concat,
    floor,
    length,
    lit,
    log2,
    posexplode,
    replace,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from lanewise.llm.batches import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    slice_by_bytes,
    map_texts,
    slice_by_size,
    utf8_bytes,
)
from lanewise.llm.columns import null_to_empty
from lanewise.llm.piece_lattice import with_piece_ids
from lanewise.llm.piece_model import SPACE_MARK, PieceModel
from lanewise.session import temporary_settings
from lanewise.sources.scratch import keeps_only_result, materialize

MAX_COMMON_WORDS = 2**19
MAX_LATTICE_CHARS = 128
LATTICE_CHARS_PER_TASK = 400_000

# Without this, Spark keeps completed shuffle files on disk until its next garbage collection.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Each lookup rehashes the common words, so batch this much text to amortize the cost.
LOOKUP_BYTES = 32 * 2**20
IDS_PER_SLICE = 2**17

# Sentinel for a rare word in a varint-encoded text. Common word codes start at 1.
RARE_WORD_CODE = 0


class PreTokenizer:
    """Splits texts between any two bytes that are never adjacent within a piece."""

    def __init__(self, model: PieceModel) -> None:
        self.may_join = model.may_join

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts losslessly, returning a flat array of words and each text's offsets into it."""
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = ~self.may_join.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
        return pa.StringArray.from_buffers(
            len(offsets) - 1, *buffers
        ), offsets.searchsorted(text_offsets)


class Decoder:
    """Decodes piece ids by concatenating their surface bytes."""

    def __init__(self, model: PieceModel) -> None:
        self.surfaces = model.surfaces
        self.prefix = " " * model.adds_space

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text."""
        chunks = slice_by_size(id_lists.value_lengths().to_numpy(), IDS_PER_SLICE)
        return pa.concat_arrays(
            [pa.array(self._texts(id_lists[chunk]), pa.string()) for chunk in chunks]
        )

    def _texts(self, id_lists: pa.Array) -> Iterator[str]:
        invalid_id = len(self.surfaces) - 1
        ids = id_lists.flatten().fill_null(invalid_id).to_numpy().astype(np.uint32)
        data, offsets = utf8_bytes(self.surfaces.take(np.minimum(ids, invalid_id)))
        for start, end in pairwise(
            offsets[sizes_to_offsets(id_lists.value_lengths().to_numpy())]
        ):
            yield data[start:end].tobytes().decode(errors="replace").removeprefix(
                self.prefix
            )


def encode(
    docs: DataFrame,
    model: PieceModel,
    verify: bool = False,
    max_common: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Encode each full text in ``docs (doc_id, text)`` to the model's piece ids.

    Returns ``(doc_id, text_hash, ids, n_tokens)``, one row per input row, even if ``doc_id`` is null
    or duplicated. ``text_hash`` is the ``xxhash64`` of the text, for validating decoded output. A
    null text is treated as empty and produces no ids. Other columns are ignored.

    With ``verify``, the ids are decoded in the same pass, and ``round_trip`` indicates whether the
    result matches the text. ``max_common`` caps the number of words sent to every task and affects
    only performance.
    """
    text = replace(null_to_empty("text"), lit(SPACE_MARK), lit(" "))
    if model.adds_space:
        text = when(col("text") != "", concat(lit(" "), text)).otherwise("")
    row_key = struct("doc_id", xxhash64(null_to_empty("text")).alias("text_hash"))
    texts = docs.select(row_key.alias("row"), text.alias("text"))

    with temporary_settings(docs.sparkSession, {SHUFFLE_CLEANUP_CONF: True}):
        lexicon = word_lexicon(texts, model)
    is_common = _is_common(lexicon, max_common)
    common_table = (
        lexicon.filter(is_common).toArrow().sort_by([("count", "descending")])
    )
    common_words, common_ids = (
        common_table[name].combine_chunks() for name in ("word", "ids")
    )
    tokenizer = PreTokenizer(model)

    rare_words = map_texts(
        "text",
        lambda batch: _extract_rare_words(batch, tokenizer, common_words),
        "array<string>",
        LOOKUP_BYTES,
    )
    rare_ids = (
        texts.select("row", posexplode(rare_words).alias("place", "word"))
        .join(lexicon.filter(~is_common), "word")
        .groupBy("row")
        .agg(sort_array(collect_set(struct("place", "ids")))["ids"].alias("rare_ids"))
    )
    encoded_text = map_texts(
        "text",
        lambda batch: _varint_encode_texts(batch, tokenizer, common_words),
        "binary",
        LOOKUP_BYTES,
    )

    decoder = Decoder(model)

    @arrow_udf("ids ARRAY<INT>, decoded STRING")
    def to_piece_ids(encoded_texts: pa.Array, batch_rare_ids: pa.Array) -> pa.Array:
        ids = _varints_to_piece_ids(encoded_texts, batch_rare_ids, common_ids)
        decoded = decoder(ids) if verify else pa.nulls(len(ids), pa.string())
        return to_struct_array(ids=ids, decoded=decoded)

    result = to_piece_ids("shorthand", "rare_ids")
    round_trip = xxhash64(result["decoded"]) == col("row.text_hash")
    return (
        texts.select("row", encoded_text.alias("shorthand"))
        .join(rare_ids, "row", "left")
        .select(
            "row.*",
            result["ids"].alias("ids"),
            size(result["ids"]).cast("long").alias("n_tokens"),
            *([round_trip.alias("round_trip")] if verify else []),
        )
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text.

    This inverts ``encode``, except that the model treats U+2581 as a space. A null array decodes to
    an empty string. Control ids are skipped, null and invalid ids decode to the model's unknown
    symbol, and invalid UTF-8 bytes decode to U+FFFD.
    """
    decoder = Decoder(model)

    @arrow_udf("string")
    def to_text(id_lists: pa.Array) -> pa.Array:
        return decoder(id_lists.fill_null([]))

    return to_text(ids)


@keeps_only_result
def word_lexicon(texts: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``(word, count, ids)`` for every distinct word in the ``text`` column.

    Lattice cost is quadratic in word length. The rare words longer than ``MAX_LATTICE_CHARS``
    characters, such as encoded blobs, therefore fall back to the SentencePiece library, which
    produces the same ids.
    """
    tokenizer = PreTokenizer(model)
    # Tasks pre-aggregate their word counts, so Spark can skip partial aggregation before the shuffle.
    counts = materialize(
        texts.select("text")
        .mapInArrow(
            lambda batches: _count_words(batches, tokenizer),
            "word STRING, count BIGINT",
        )
        .repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    fits_lattice = length("word") <= MAX_LATTICE_CHARS
    total_chars = counts.filter(fits_lattice).agg(F.sum(length("word"))).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(total_chars / LATTICE_CHARS_PER_TASK), parallelism)
    # Sort the words so that their lattice edges are already ordered when grouped.
    words = (
        counts.filter(fits_lattice)
        .repartition(num_partitions, "word")
        .sortWithinPartitions("word")
    )
    long_words = counts.filter(~fits_lattice).withColumn(
        "ids", _encode_with_sentencepiece("word", model.word_model)
    )
    return with_piece_ids(words, model).unionByName(long_words)


def _count_words(
    batches: Iterator[pa.RecordBatch], tokenizer: PreTokenizer
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        words = pa.chunked_array(
            [tokenizer(texts[chunk])[0] for chunk in slice_by_bytes(texts)]
        )
        yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])
    pa.default_memory_pool().release_unused()


def _encode_with_sentencepiece(word_col: str, word_model: bytes) -> Column:
    def encode_words(words: pa.Array) -> pa.Array:
        processor = SentencePieceProcessor(model_proto=word_model)
        return pa.array(
            processor.encode(words.to_pylist(), num_threads=1), pa.list_(pa.int32())
        )

    return map_texts(word_col, encode_words, "array<int>")


def _is_common(lexicon: DataFrame, max_common: int) -> Column:
    """Build a predicate that selects at most ``max_common`` of the most frequent short words."""
    fits_lattice = length("word") <= MAX_LATTICE_CHARS
    frequency_bucket = floor(8 * log2("count"))
    histogram = lexicon.filter(fits_lattice).groupBy(frequency_bucket).count().collect()
    for bucket, num_words in sorted(histogram, reverse=True):
        max_common -= num_words
        if max_common < 0:
            return fits_lattice & (frequency_bucket > bucket)
    return fits_lattice


def _iter_word_codes(
    texts: pa.Array, tokenizer: PreTokenizer, common_words: pa.Array
) -> Iterator[tuple[pa.DictionaryArray, np.ndarray, np.ndarray]]:
    """Yield the words, their codes and the per-text offsets for each slice of ``texts``."""
    slices = (tokenizer(texts[chunk]) for chunk in slice_by_bytes(texts))
    slices = [(words.dictionary_encode(), offsets) for words, offsets in slices]
    distinct_words = pa.chunked_array([words.dictionary for words, _ in slices])
    codes = (
        pc.index_in(distinct_words, common_words)
        .fill_null(RARE_WORD_CODE - 1)
        .to_numpy()
        + 1
    )
    pa.default_memory_pool().release_unused()
    for words, offsets in slices:
        yield words, codes.take(words.indices.to_numpy()), offsets
        codes = codes[len(words.dictionary) :]


def _extract_rare_words(
    texts: pa.Array, tokenizer: PreTokenizer, common_words: pa.Array
) -> pa.Array:
    word_lists = []
    for words, codes, offsets in _iter_word_codes(texts, tokenizer, common_words):
        indices = np.flatnonzero(codes == RARE_WORD_CODE)
        word_lists.append(
            to_list_array(
                words.take(indices).dictionary_decode(), indices.searchsorted(offsets)
            )
        )
    return pa.concat_arrays(word_lists)


def _varint_encode_texts(
    texts: pa.Array, tokenizer: PreTokenizer, common_words: pa.Array
) -> pa.Array:
    """Encode each text as varint word codes, reducing it to about a third of its size for the shuffle.

    Each byte holds seven bits, least significant first, with the high bit as a continuation flag.
    """
    encoded_texts = []
    for _, codes, offsets in _iter_word_codes(texts, tokenizer, common_words):
        widths = 1 + sum((codes >= 128**power).view(np.int8) for power in (1, 2, 3))
        positions = sizes_to_offsets(widths)
        data, byte_offsets = np.empty(positions[-1], np.uint8), positions[offsets]
        while len(codes):
            data[positions[: len(codes)]] = codes & 127
            remaining = np.flatnonzero(codes > 127)
            codes, positions = codes[remaining] >> 7, positions[remaining] + 1
            data[positions - 1] |= 128
        encoded_texts += [
            data[start:end].tobytes() for start, end in pairwise(byte_offsets)
        ]
    return pa.array(encoded_texts, pa.binary())


def _varints_to_piece_ids(
    encoded_texts: pa.Array, rare_ids: pa.Array, common_ids: pa.Array
) -> pa.Array:
    """Build each text's piece ids from its varint word codes and the ordered ids of its rare words."""
    word_ids = pa.concat_arrays([common_ids, rare_ids.flatten().cast(common_ids.type)])
    next_rare_index, id_lists = len(common_ids), []
    for chunk in slice_by_bytes(encoded_texts, IDS_PER_SLICE):
        data, byte_offsets = utf8_bytes(encoded_texts[chunk])
        starts = np.append(0, np.flatnonzero(data < 128) + 1)
        shifts = 7 * (np.arange(len(data)) - np.repeat(starts[:-1], np.diff(starts)))
        codes = np.diff(sizes_to_offsets((data & 127) << shifts)[starts])

        indices = codes - 1
        rare_positions = np.flatnonzero(codes == RARE_WORD_CODE)
        indices[rare_positions] = next_rare_index + np.arange(len(rare_positions))
        next_rare_index += len(rare_positions)
        piece_ids = word_ids.take(indices)
        offsets = piece_ids.offsets.to_numpy()[starts.searchsorted(byte_offsets)]
        id_lists.append(to_list_array(piece_ids.values, offsets))
    return pa.concat_arrays(id_lists)
