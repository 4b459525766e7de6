"""Training and inference for a character-level span tagger.

Texts are processed in overlapping windows, so any length fits the same matrix shapes. Each
character is scored by the window in which it has context on both sides, and a single CRF path is
decoded over the full text. Spans that cross window boundaries are therefore not split.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    length,
    lit,
    sequence,
    struct,
    substr,
    transform,
    xxhash64,
)

from lanewise.llm.batches import sizes_to_offsets, code_points
from lanewise.llm.lstm_crf import OUTSIDE_TAG, VOCAB_SIZE, Network, viterbi_decode, fit
from lanewise.llm.sampling import hash_sample

# (start, end, kind). Offsets are zero-based code points with an exclusive end.
Span = tuple[int, int, str]

WINDOWS_PER_BATCH = 768


@dataclass(frozen=True)
class TaggerParams:
    """Model, training and inference parameters for the tagger.

    Attributes:
        width: Character embedding dimension.
        hidden: LSTM hidden units per direction.
        snippet_chars: Length of the training snippets that labelled texts are split into.
        max_snippets: Maximum number of training snippets, sampled by hash.
        steps: Number of weight updates.
        seed: Random seed for weight initialization and snippet order.
        window_chars: Number of characters scored by each window.
        context_chars: Number of additional context characters on each side of a window.
    """

    width: int = 6
    hidden: int = 12
    snippet_chars: int = 96
    max_snippets: int = 20_000
    steps: int = 700
    seed: int = 0
    window_chars: int = 448
    context_chars: int = 40


@dataclass(frozen=True)
class SpanTagger:
    """A trained network whose tags, starting at 1, correspond to ``kinds``."""

    network: Network
    kinds: tuple[str, ...]
    params: TaggerParams

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans of each text, independently of the other texts in the batch."""
        size = self.params.window_chars
        context = self.params.context_chars
        # Align each text to a window start, with enough padding that no window covers two texts.
        starts = size * sizes_to_offsets(
            [(len(text) + context) // size + 1 for text in texts]
        )
        char_ids = np.zeros(starts[-1] + 2 * context, np.uint8)
        is_padding = np.ones(starts[-1], dtype=bool)
        for text, start in zip(texts, starts):
            char_ids[context + start :][: len(text)] = _encode_chars(text)
            is_padding[start : start + len(text)] = False
        windows = char_ids[
            np.arange(size + 2 * context)[:, None] + np.arange(0, starts[-1], size)
        ]
        windows[context + size :, starts[1:] // size - 1] = 0

        scores = np.empty((len(self.kinds) + 1, windows.shape[1], size), np.float32)
        for batch_start in range(0, windows.shape[1], WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            emissions = self.network.emissions(windows[:, batch])
            scores[:, batch] = emissions[context : context + size].transpose(1, 2, 0)
        scores = scores.reshape(len(scores), -1)
        scores[OUTSIDE_TAG, is_padding] = np.inf
        tags = viterbi_decode(scores.T, self.network.transitions)

        spans = [[] for _ in texts]
        boundaries = np.flatnonzero(np.diff(tags, prepend=OUTSIDE_TAG)).tolist()
        for start, end in zip(boundaries, boundaries[1:]):
            if tags[start] != OUTSIDE_TAG:
                text_index = starts.searchsorted(start, side="right") - 1
                offset = int(starts[text_index])
                spans[text_index].append(
                    (start - offset, end - offset, self.kinds[tags[start] - 1])
                )
        return spans


def train_tagger(
    examples: DataFrame, kinds: Sequence[str], params: TaggerParams = TaggerParams()
) -> SpanTagger:
    """Train a tagger on ``examples (text, spans)``, where spans are ``(kind, start, end)`` structs.

    Spark splits the texts into snippets and draws the bounded sample used to fit the network.
    Null texts, null spans and spans of other kinds are ignored, and snippets are deduplicated.
    Without labelled spans, the tagger predicts none. Training is deterministic for a given input.
    """
    size = params.snippet_chars
    offset = col("shift")
    relative_spans = transform(
        F.filter(
            "spans", lambda span: span["kind"].isin(*kinds) & (span["end"] > offset)
        ),
        lambda span: struct(
            (greatest(span["start"], offset) - offset).alias("start"),
            (span["end"] - offset).alias("end"),
            span["kind"].alias("kind"),
        ),
    )
    all_snippets = (
        examples.filter(col("text") != "")
        .select("text", "spans")
        .withColumn("shift", explode(sequence(lit(0), length("text") - 1, lit(size))))
        .select(
            substr("text", offset + 1, lit(size)).alias("text"),
            F.filter(relative_spans, lambda span: span["start"] < size).alias("spans"),
        )
    )
    snippets = hash_sample(
        all_snippets, xxhash64("text", "spans"), params.max_snippets
    ).collect()

    char_ids, tags = np.zeros((2, size, len(snippets)), np.uint8)
    for index, (text, spans) in enumerate(snippets):
        # Left-pad every other short snippet to mimic the first window of a text.
        left_pad = (size - len(text)) * (index % 2)
        char_ids[left_pad : left_pad + len(text), index] = _encode_chars(text)
        for start, end, kind in spans or ():
            tags[left_pad + start : left_pad + min(end, len(text)), index] = (
                kinds.index(kind) + 1
            )

    rng = np.random.default_rng(params.seed)
    network = Network.untrained(len(kinds) + 1, params.width, params.hidden, rng)
    if tags.any():
        fit(network, char_ids, tags, params.steps, rng)
    else:
        network.readout[:] = 0
        network.readout[:, OUTSIDE_TAG, -1] = 1
    return SpanTagger(network, tuple(kinds), params)


def _encode_chars(text: str) -> np.ndarray:
    return np.minimum(code_points(text), VOCAB_SIZE - 1)
