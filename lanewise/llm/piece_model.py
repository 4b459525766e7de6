"""Load a SentencePiece model file into the lookup table used to build word lattices.

For a unigram model, the best path has the highest total score. BPE scores are merge priorities, so
their sum is meaningless, but the same left-to-right pass can still find the BPE segmentation. A
piece is always merged from the same left and right halves. It forms at the end of a prefix if and
only if its right half is the current last piece, and its left half is still at the end of the
shorter prefix when the merge is applied. The second condition holds if that prefix's last piece is
the left half, or is derived from it by later merges only. Pieces are numbered here so that those
which qualify form a contiguous range of ``state`` values.
"""

import os
from bisect import bisect_left
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Cap the size of the piece table because it is broadcast.
MAX_PIECES = 2**19

PieceType = ModelProto.SentencePiece.Type


@dataclass(frozen=True)
class PieceModel:
    """Model data for encoding and decoding. Pieces use plain spaces instead of ``SPACE_MARK``.

    Attributes:
        word_model: The serialized SentencePiece model, with the dummy prefix disabled.
        is_bpe: Whether pieces are chosen by merges rather than by total score.
        adds_space: Whether a space is prepended to each text.
        pieces: Table of ``piece`` and ``id``, plus ``score`` for a unigram model, or ``state``,
            ``right_length`` and the state range ``after_from``, ``after_to`` for BPE.
        unknown_score: The score of an out-of-vocabulary character.
        byte_ids: The id of each byte value, used for byte fallback.
        surfaces: The bytes that each id decodes to, with a final entry for invalid ids.
        may_join: Whether two adjacent bytes can belong to the same piece, indexed by
            ``256 * first + second``.
    """

    word_model: bytes
    is_bpe: bool
    adds_space: bool
    pieces: pa.Table
    unknown_score: float
    byte_ids: list[int]
    surfaces: pa.Array
    may_join: np.ndarray


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the model at ``path``, or the default model in the ``TOKENIZER_DIR`` directory.

    The model must be lossless: BPE or unigram, with byte fallback, and without normalisation rules
    or user-defined symbols. Unsupported models raise ``ValueError``.
    """
    serialized = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    ).read_bytes()
    proto = ModelProto.FromString(serialized)
    _check_supported(proto)

    surfaces = [
        _surface_bytes(entry, proto.trainer_spec.unk_surface) for entry in proto.pieces
    ]
    entries = list(enumerate(proto.pieces))
    ids = {
        surfaces[idx].decode(): idx
        for idx, entry in entries
        if entry.type == PieceType.NORMAL
    }
    byte_ids = {
        surfaces[idx][0]: idx for idx, entry in entries if entry.type == PieceType.BYTE
    }
    scores = {piece: proto.pieces[idx].score for piece, idx in ids.items()}
    is_bpe = proto.trainer_spec.model_type == TrainerSpec.BPE
    columns = _build_bpe_columns(scores) if is_bpe else {"score": list(scores.values())}
    adds_space = proto.normalizer_spec.add_dummy_prefix
    proto.normalizer_spec.add_dummy_prefix = False
    return PieceModel(
        word_model=proto.SerializeToString(),
        is_bpe=is_bpe,
        adds_space=adds_space,
        pieces=pa.table(
            {"piece": list(ids), "id": pa.array(ids.values(), pa.int32()), **columns}
        ),
        unknown_score=min(scores.values()) - 10,
        byte_ids=[byte_ids[value] for value in range(256)],
        surfaces=pa.array([*surfaces, proto.trainer_spec.unk_surface.encode()]),
        may_join=_build_joinable_byte_mask(list(ids)),
    )


def _check_supported(proto: ModelProto) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    types = {entry.type for entry in proto.pieces}
    checks = {
        "is neither BPE nor unigram": trainer.model_type > TrainerSpec.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "normalises text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "ends words with their space": trainer.treat_whitespace_as_suffix,
        "has user-defined or unused pieces": types
        & {PieceType.USER_DEFINED, PieceType.UNUSED},
        f"has more than {MAX_PIECES} pieces": len(proto.pieces) > MAX_PIECES,
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"the model {' and '.join(errors)}")


def _surface_bytes(entry: ModelProto.SentencePiece, unk_surface: str) -> bytes:
    if entry.type == PieceType.BYTE:
        return bytes([int(entry.piece[1:-1], 16)])
    surface = {PieceType.CONTROL: "", PieceType.UNKNOWN: unk_surface}.get(
        entry.type, entry.piece
    )
    return surface.replace(SPACE_MARK, " ").encode()


def _build_joinable_byte_mask(pieces: list[str]) -> np.ndarray:
    may_join = np.zeros((256, 256), dtype=bool)
    # A UTF-8 continuation byte always stays with the preceding byte.
    may_join[:, 0x80:0xC0] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        may_join[pair] = True
    return may_join.ravel()


def _build_bpe_columns(scores: dict[str, float]) -> dict[str, pa.Array]:
    """Build the piece table's BPE columns. ``right_length`` is 0 if no merge produces the piece."""
    merge_pairs = {
        piece: pair for piece in scores if (pair := _find_last_merge(piece, scores))
    }

    # A piece's history is the sequence of merges that extend it leftwards from its last character.
    # Sorting by history places each piece just before its descendants, with later merges first.
    history: dict[str, tuple] = {}
    for piece in sorted(scores, key=len):
        right_history = history[merge_pairs[piece][1]] if piece in merge_pairs else ()
        history[piece] = (*right_history, (scores[piece], piece))
    sorted_histories = sorted(history.values())
    state = {steps[-1][1]: idx for idx, steps in enumerate(sorted_histories)}

    def build_row(piece: str) -> tuple[int, int, int, int]:
        if piece not in merge_pairs:
            return state[piece], 0, 0, 0
        left, right = merge_pairs[piece]
        range_stop = bisect_left(
            sorted_histories, (*history[left], (scores[piece], ""))
        )
        return state[piece], len(right), state[left], range_stop - 1

    names = ("state", "right_length", "after_from", "after_to")
    columns = zip(*map(build_row, scores))
    return {name: pa.array(values, pa.int32()) for name, values in zip(names, columns)}


def _find_last_merge(piece: str, scores: dict[str, float]) -> tuple[str, str] | None:
    """Run BPE on the piece's characters and return the pair joined by the final merge, if any."""
    parts = list(piece)
    while len(parts) > 2:
        pairs = enumerate(left + right for left, right in pairwise(parts))
        merges = [(-scores[pair], idx) for idx, pair in pairs if pair in scores]
        if not merges:
            return None
        _, idx = min(merges)
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    if len(parts) < 2:
        return None
    if any(
        part not in scores or len(part) > 1 and scores[part] < scores[piece]
        for part in parts
    ):
        raise ValueError(f"the model merges {piece!r} before it has made its halves")
    return parts[0], parts[1]
