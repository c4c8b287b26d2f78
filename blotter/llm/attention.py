"""A gated-attention network for multiple instance learning (Ilse, Tomczak and Welling, 2018).

Each instance's feature vector is encoded and given a gated attention weight within its bag. The
bag is scored from the attention-weighted mean of its encodings. Only bags have labels.
"""

from typing import NamedTuple

import numpy as np

from blotter.llm.arrays import lengths_to_offsets, concat_ranges, offsets_to_row_indices

# Floor on the standard deviation, so standardization doesn't over-amplify near-constant features.
_MIN_SCALE = 0.1


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class ForwardPass(NamedTuple):
    """Forward pass activations. ``pooled`` and ``scores`` are per bag, the rest per instance."""

    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """Trained weights, with the mean and scale used to standardize the inputs."""

    weights: Weights
    mean: np.ndarray
    spread: np.ndarray

    def run(self, features: np.ndarray, offsets: np.ndarray) -> ForwardPass:
        """Standardize features and run a forward pass. ``offsets`` must delimit non-empty bags."""
        return forward(self.weights, (features - self.mean) / self.spread, offsets)


def forward(weights: Weights, inputs: np.ndarray, offsets: np.ndarray) -> ForwardPass:
    bag_indices = offsets_to_row_indices(offsets)
    starts = offsets[:-1]
    encodings = np.tanh(inputs @ weights.encoder + weights.encoder_bias)
    content = np.tanh(encodings @ weights.content)
    gate = _sigmoid(encodings @ weights.gate)
    logits = (content * gate) @ weights.attention
    attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_indices])
    attention /= np.add.reduceat(attention, starts)[bag_indices]
    pooled = np.add.reduceat(attention[:, None] * encodings, starts)
    scores = _sigmoid(pooled @ weights.output + weights.output_bias)
    return ForwardPass(encodings, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean bag-level cross-entropy loss."""
    encodings, content, gate, attention, pooled, scores = forward(
        weights, inputs, offsets
    )
    bag_indices = offsets_to_row_indices(offsets)
    error = (scores - labels) / len(labels)
    weighted_error = error[bag_indices] * attention
    grad_logits = weighted_error * ((encodings - pooled[bag_indices]) @ weights.output)
    grad_gated = grad_logits[:, None] * weights.attention
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encodings = weighted_error[:, None] * weights.output
    grad_encodings += grad_content @ weights.content.T + grad_gate @ weights.gate.T
    grad_encoder = grad_encodings * (1 - encodings**2)
    return Weights(
        encoder=inputs.T @ grad_encoder,
        encoder_bias=grad_encoder.sum(axis=0),
        content=encodings.T @ grad_content,
        gate=encodings.T @ grad_gate,
        attention=grad_logits @ (content * gate),
        output=error @ pooled,
        output_bias=error.sum(keepdims=True),
    )


def init_weights(
    num_features: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize hidden layers randomly and the output layer to zero, so every bag scores 0.5."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    hidden = (
        init_layer(num_features, hidden_size),
        np.zeros(hidden_size),
        init_layer(hidden_size, hidden_size),
        init_layer(hidden_size, hidden_size),
    )
    return Weights(*hidden, init_layer(hidden_size), np.zeros(hidden_size), np.zeros(1))


def train(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    hidden_size: int = 16,
    steps: int = 600,
    batch_size: int = 64,
    learning_rate: float = 0.01,
    weight_decay: float = 0.001,
    seed: int = 0,
) -> AttentionNetwork:
    """Train all layers jointly with Adam on random mini-batches of whole bags."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    weights = init_weights(num_features, hidden_size, rng)
    if not len(labels):
        return AttentionNetwork(weights, np.zeros(num_features), np.ones(num_features))
    mean = features.mean(axis=0, dtype=float)
    scale = np.maximum([column.std(dtype=float) for column in features.T], _MIN_SCALE)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        bag_indices = rng.integers(len(labels), size=min(batch_size, len(labels)))
        bag_sizes = offsets[bag_indices + 1] - offsets[bag_indices]
        inputs = (
            features[concat_ranges(offsets[bag_indices], bag_sizes)] - mean
        ) / scale
        grads = compute_gradients(
            weights, inputs, lengths_to_offsets(bag_sizes), labels[bag_indices]
        )
        step_size = (
            learning_rate
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            grad += weight_decay * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return AttentionNetwork(weights, mean, scale)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
