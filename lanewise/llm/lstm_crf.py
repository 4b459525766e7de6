"""A character-level bidirectional LSTM with a CRF output layer, implemented in NumPy.

The architecture follows Lample et al., "Neural architectures for named entity recognition"
(2016). Inference runs on every character of a corpus, so the model is small and uses piecewise
linear activations, which cost a tenth as much as ``tanh``.

Arrays are time-major with the batch axis last. Both directions are computed together along an axis
of length two.
"""

from dataclasses import dataclass, fields

import numpy as np

# Character ID 0 is padding, and 128 represents all non-ASCII characters.
VOCAB_SIZE = 129

# Tag for characters outside any span.
OUTSIDE_TAG = 0

# Bounding the transition scores lets most characters be decoded independently of their neighbours.
MAX_TRANSITION = 1.0


@dataclass
class Network:
    """BiLSTM-CRF weights, also used to hold their gradients.

    Attributes:
        embedding: Shape (embed_dim, VOCAB_SIZE).
        gates: Shape (direction, 4 x hidden_dim, embed_dim + hidden_dim + 1), in the order input,
            forget, output and candidate. The last column is the bias.
        readout: Output projection of shape (direction, tag, hidden_dim + 1).
        transitions: CRF transition scores of shape (tag, next tag).
    """

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, num_tags: int, embed_dim: int, hidden_dim: int, rng: np.random.Generator
    ) -> "Network":
        """Initialize small random weights, with gate biases of 0.5 and a higher forget bias."""
        gates = rng.normal(
            0,
            0.25 / np.sqrt(embed_dim + hidden_dim),
            (2, 4, hidden_dim, embed_dim + hidden_dim + 1),
        )
        gates[:, 3] *= 3
        gates[..., -1] = np.array([0.5, 0.75, 0.5, 0.0])[:, None]
        weights = (
            rng.normal(0, 0.5, (embed_dim, VOCAB_SIZE)),
            gates.reshape(2, 4 * hidden_dim, -1),
            rng.normal(0, 0.5, (2, num_tags, hidden_dim + 1)),
            np.zeros((num_tags, num_tags)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def emissions(self, char_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores (time, tag, batch) for character IDs (time, batch).

        If ``cache`` is given, each step's activations are appended to it for backpropagation.
        """
        seq_len, batch_size = char_ids.shape
        embed_dim = len(self.embedding)
        hidden_dim = self.readout.shape[2] - 1
        dtype = self.gates.dtype
        scores = np.zeros((seq_len, len(self.transitions), batch_size), dtype)
        state = np.zeros((2, embed_dim + hidden_dim + 1, batch_size), dtype)
        state[:, -1] = 1
        cell = np.zeros((2, hidden_dim, batch_size), dtype)
        gates = np.empty((2, 4 * hidden_dim, batch_size), dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        sigmoid_gates = gates[:, : 3 * hidden_dim]

        for step in range(seq_len):
            for direction, t in enumerate((step, -1 - step)):
                self.embedding.take(
                    char_ids[t], axis=1, out=state[direction, :embed_dim], mode="clip"
                )
            np.matmul(self.gates, state, out=gates)
            sigmoid_gates.clip(0, 1, out=sigmoid_gates)
            candidate.clip(-1, 1, out=candidate)
            if cache is not None:
                cache.append((state.copy(), gates.copy(), cell.copy()))
            cell *= forget_gate
            candidate *= input_gate
            cell += candidate
            cell.clip(-1, 1, out=cell)
            np.multiply(output_gate, cell, out=state[:, embed_dim:-1])
            forward, backward = self.readout @ state[:, embed_dim:]
            scores[step] += forward
            scores[-1 - step] += backward
        return scores

    def gradients(
        self, char_ids: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Network"]:
        """Compute the negative log-likelihood and its gradients by backpropagation through time."""
        cache = []
        loss, grad_scores, grad_transitions = compute_crf_gradients(
            self.emissions(char_ids, cache), self.transitions, tags
        )
        states, gates, prev_cells = map(np.stack, zip(*cache))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        cells = (forget_gate * prev_cells + input_gate * candidate).clip(-1, 1)
        outputs = np.concatenate([output_gate * cells, states[:, :, -1:]], axis=2)
        grad_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1)
        grad_outputs = self.readout[:, :, :-1].mT @ grad_scores

        # A gate's local gradient is the value it multiplies, or zero where it is saturated.
        embed_dim = len(self.embedding)
        hidden_dim = cells.shape[2]
        lower_bounds = np.repeat([0, 0, 0, -1], hidden_dim)[:, None].astype(gates.dtype)
        local_grads = np.concatenate([candidate, prev_cells, cells, input_gate], axis=2)
        grad_gates = local_grads * ((lower_bounds < gates) & (gates < 1))
        is_unsaturated = np.abs(cells) < 1

        grad_states = np.zeros((len(states) + 1, *states.shape[1:]), states.dtype)
        grad_cell = np.zeros_like(cells[0])
        for step in reversed(range(len(states))):
            grad_output = grad_outputs[step] + grad_states[step + 1, :, embed_dim:-1]
            grad_cell = (grad_cell + grad_output * output_gate[step]) * is_unsaturated[
                step
            ]
            grad_gates[step] *= np.concatenate(
                [grad_cell, grad_cell, grad_output, grad_cell], axis=1
            )
            np.matmul(self.gates.mT, grad_gates[step], out=grad_states[step])
            grad_cell *= forget_gate[step]

        grad_inputs = (
            grad_states[:-1, 0, :embed_dim] + grad_states[-2::-1, 1, :embed_dim]
        )
        grad_embedding = [
            np.bincount(char_ids.ravel(), grad_inputs[:, dim].ravel(), VOCAB_SIZE)
            for dim in range(embed_dim)
        ]
        return loss, Network(
            np.array(grad_embedding),
            (grad_gates @ states.mT).sum(axis=0),
            (grad_scores @ outputs.mT).sum(axis=0),
            grad_transitions,
        )


def compute_crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its emission and transition gradients.

    Uses the scaled forward-backward algorithm.
    """
    exp_scores = np.exp(scores.astype(np.float64))
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scales = np.empty((len(exp_scores), 1, exp_scores.shape[2]))
    for t in range(len(exp_scores)):
        unscaled = exp_scores[t] * (exp_transitions.T @ forward[t - 1] if t else 1)
        scales[t] = unscaled.sum(axis=0)
        forward[t] = unscaled / scales[t]
    exp_scores /= scales
    for t in reversed(range(1, len(exp_scores))):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (one_hot * scores).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        loss,
        (forward * backward - one_hot).astype(scores.dtype),
        expected_counts - observed_counts,
    )


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best tag sequence for scores (time, tag), assuming outside tags beyond both ends.

    Where the outside tag leads by more than any two transitions can offset, it is guaranteed to be
    on the best path. The Viterbi recursion only runs on the segments between those positions.
    """
    max_span_scores = np.maximum.reduce(
        [scores[:, tag] for tag in range(OUTSIDE_TAG + 1, scores.shape[1])]
    )
    is_ambiguous = scores[:, OUTSIDE_TAG] - max_span_scores <= 2 * np.ptp(transitions)
    starts, stops = (
        np.flatnonzero(np.diff(is_ambiguous, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    longest_first = np.argsort(starts - stops)
    starts, lengths = starts[longest_first], (stops - starts)[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    # Decode all segments as one batch. Finished segments keep their path scores.
    path_scores = np.full((len(starts), len(transitions)), -np.inf)
    path_scores[:, OUTSIDE_TAG] = 0
    backpointers = []
    for step, count in enumerate(active_counts):
        candidate_scores = path_scores[:count, :, None] + transitions
        backpointers.append(candidate_scores.argmax(axis=1).astype(np.int8))
        path_scores[:count] = (
            candidate_scores.max(axis=1) + scores[starts[:count] + step]
        )

    tags = np.full(len(scores), OUTSIDE_TAG, np.int8)
    current_tags = (path_scores + transitions[:, OUTSIDE_TAG]).argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        tags[starts[:count] + step] = current_tags[:count]
        current_tags[:count] = backpointers[step][
            np.arange(count), current_tags[:count]
        ]
    return tags


def fit(
    network: Network,
    char_ids: np.ndarray,
    tags: np.ndarray,
    num_steps: int,
    rng: np.random.Generator,
    batch_size: int = 32,
    learning_rate: float = 0.02,
) -> None:
    """Train in place on examples (time, example) using Adam with warmup and linear decay."""
    moments = [
        (np.zeros_like(array), np.zeros_like(array)) for array in network.arrays()
    ]
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(char_ids.shape[1], size=batch_size)
        _, gradients = network.gradients(
            char_ids[:, batch_indices], tags[:, batch_indices]
        )
        grad_norm = np.sqrt(sum(np.square(array).sum() for array in gradients.arrays()))
        step_lr = learning_rate * min(step / 20, 1, 2 * (1 - step / (num_steps + 1)))
        # Per-layer learning rates: gates saturate at 1, but tag scores must get ten times as large.
        for weights, gradient, (first_moment, second_moment), lr_scale in zip(
            network.arrays(), gradients.arrays(), moments, (1, 0.5, 3, 1)
        ):
            gradient = gradient / max(grad_norm, 1e-9)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.02 * (gradient**2 - second_moment)
            rms = np.sqrt(second_moment / (1 - 0.98**step)) + 1e-8
            weights -= step_lr * lr_scale * first_moment / (1 - 0.9**step) / rms
        network.transitions.clip(
            -MAX_TRANSITION, MAX_TRANSITION, out=network.transitions
        )
