"""Bidirectional gated recurrent unit (GRU) network that labels every byte of a segment (Cho et al., 2014).

The input is a token matrix with one column per segment. Both directions are computed in the same
array operations: the first axis of every weight and state array is the direction.
"""

from dataclasses import dataclass

import numpy as np

from viewlake.llm.support.training import Adam

# Token that pads a text's last segment. It takes the first id after the 256 byte values.
PADDING = 256

_MAX_GRADIENT_NORM = 1.0


@dataclass(frozen=True)
class ByteGru:
    """GRU weights. The second axis of ``inputs`` and ``recurrent`` indexes update gate, reset gate and candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        hidden_size: int,
        num_labels: int,
        rng: np.random.Generator,
        dtype=np.float32,
    ) -> "ByteGru":
        inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, hidden_size))
        # Bias the update gates so that initial memory timescales range from two to twenty bytes.
        inputs[:, 0] += np.linspace(0, 3, hidden_size)
        recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size))
        return cls(
            *[
                weights.astype(dtype)
                for weights in (
                    inputs,
                    recurrent,
                    outputs,
                    np.zeros((num_labels, 1, 1)),
                )
            ]
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by (label, position, segment)."""
        return self._classify(self._run(tokens))

    def gradients(
        self, tokens: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean per-byte cross-entropy loss and its gradients, using backpropagation through time."""
        activations = []
        states = self._run(tokens, activations)
        probabilities = self._classify(states)
        one_hot = np.arange(len(self.bias))[:, None, None] == labels
        loss_weights = (
            (tokens != PADDING) / np.count_nonzero(tokens != PADDING)
        ).astype(states.dtype)
        loss = -float((np.log(probabilities + 1e-30) * one_hot * loss_weights).sum())

        d_logits = (probabilities - one_hot) * loss_weights
        d_logits_by_direction = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, len(self.bias), -1
        )
        d_outputs = d_logits_by_direction @ states.reshape(2, tokens.size, -1)
        d_states = (d_logits_by_direction.mT @ self.outputs).reshape(states.shape)

        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        d_input_projs = []
        for step, (prev_state, update, reset, candidate_proj, candidate) in reversed(
            list(enumerate(activations))
        ):
            d_state = d_state + d_states[:, step]
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_input_projs.append(np.stack([d_update, d_reset, d_candidate], axis=1))
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)
            d_recurrent += prev_state.mT[:, None] @ d_hidden_proj
            d_state = d_state * update + (d_hidden_proj @ self.recurrent.mT).sum(axis=1)

        row_idx = self._input_rows(tokens)[::-1].ravel()
        unit_grads = np.stack(d_input_projs).reshape(len(row_idx), -1).T
        d_inputs = np.stack(
            [
                np.bincount(row_idx, grad, self.inputs.size // len(unit_grads))
                for grad in unit_grads
            ],
            axis=1,
        )
        d_bias = d_logits.sum(axis=(1, 2), keepdims=True)
        return loss, [
            d_inputs.reshape(self.inputs.shape),
            d_recurrent,
            d_outputs,
            d_bias,
        ]

    def _input_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Return row indices into the flattened ``inputs`` table, indexed by (step, direction, gate, segment)."""
        table_offsets = np.arange(6).reshape(2, 3, 1) * (PADDING + 1)
        return np.stack([tokens, tokens[::-1]], axis=1)[:, :, None] + table_offsets

    def _run(self, tokens: np.ndarray, activations: list | None = None) -> np.ndarray:
        """Run the forward pass and return hidden states indexed by (direction, step, segment, unit).

        If ``activations`` is given, each step's intermediate values are appended to it for backpropagation.
        """
        hidden_size = self.inputs.shape[-1]
        embeddings = self.inputs.reshape(-1, hidden_size)
        states = np.empty((2, *tokens.shape, hidden_size), dtype=embeddings.dtype)
        state = np.zeros_like(states[:, 0])
        for step, row_idx in enumerate(self._input_rows(tokens)):
            input_proj = embeddings.take(row_idx, axis=0)
            hidden_proj = state[:, None] @ self.recurrent
            gates = _sigmoid_in_place(input_proj[:, :2] + hidden_proj[:, :2])
            update = gates[:, 0]
            reset = gates[:, 1]
            candidate_proj = hidden_proj[:, 2]
            candidate = np.tanh(reset * candidate_proj + input_proj[:, 2])
            if activations is not None:
                activations.append((state, update, reset, candidate_proj, candidate))
            state = np.add((state - candidate) * update, candidate, out=states[:, step])
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        _, seq_len, num_segments, hidden_size = states.shape
        forward, backward = (
            self.outputs @ states.reshape(2, -1, hidden_size).mT
        ).reshape(2, -1, seq_len, num_segments)
        logits = forward + backward[:, ::-1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)


def train(
    tokens: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    seed: int,
    batch_size: int = 64,
    learning_rate: float = 0.03,
) -> ByteGru:
    """Train a network on segments that each have one zero-based label.

    About a quarter of the examples in each batch are spliced with a second segment at a random byte.
    This augmentation trains the network to label individual positions rather than whole segments.
    """
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(hidden_size, int(labels.max()) + 1, rng)
    optimizer = Adam(network.parameters)
    seq_len = len(tokens)
    for step in range(steps):
        prefix_idx, suffix_idx = rng.integers(len(labels), size=(2, batch_size))
        splice_points = np.where(
            rng.random(batch_size) < 0.25, rng.integers(1, seq_len, batch_size), seq_len
        )
        positions = np.arange(seq_len)[:, None]
        segment_idx = np.where(positions < splice_points, prefix_idx, suffix_idx)
        _, gradients = network.gradients(
            tokens[positions, segment_idx], labels[segment_idx]
        )
        grad_norm = np.sqrt(
            sum(float((gradient * gradient).sum()) for gradient in gradients)
        )
        clip_scale = _MAX_GRADIENT_NORM / max(grad_norm, _MAX_GRADIENT_NORM)
        optimizer.step(
            [gradient * clip_scale for gradient in gradients],
            learning_rate * min(1, 2 * (1 - step / steps)),
        )
    return network


def _sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values
