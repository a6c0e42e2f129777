"""A linear-chain conditional random field (Lafferty et al., 2001), vectorised across sequences."""

from dataclasses import dataclass

import numpy as np

from feedlens.llm import arrays

_CHAINS_PER_STEP = 128
_LEARNING_RATE = 0.15
# Prevents Adagrad from taking a full step on rarely seen features.
_ADAGRAD_INITIAL_ACCUMULATOR = 0.5


@dataclass(frozen=True)
class Features:
    """Sparse features: the weight indices (`slots`) active for each item, such as a word."""

    slots: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Features":
        counts = self.offsets[indices + 1] - self.offsets[indices]
        positions = arrays.spans(self.offsets[indices], counts)
        return Features(self.slots[positions], arrays.lengths_to_offsets(counts))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the active feature weights for each item and label."""
        return arrays.segment_sums(weights.take(self.slots, axis=0), self.offsets)


def potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate scores, subtracting each row's maximum to avoid overflow."""
    return np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal label probabilities and the expected transition counts.

    `emissions` holds the concatenated `potentials` of all sequences. Items are reordered by time
    step, longest sequence first, so that one matrix product advances all sequences.
    """
    by_length = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(
        -lengths[by_length], -np.arange(lengths.max(initial=0))
    )
    order = arrays.lengths_to_offsets(lengths)[by_length][
        arrays.spans(0, active_counts)
    ] + arrays.parent_indices(active_counts)
    step_offsets = arrays.lengths_to_offsets(active_counts)
    step_slices = [
        (slice(prev, prev + count), slice(curr, curr + count))
        for prev, curr, count in zip(step_offsets, step_offsets[1:], active_counts[1:])
    ]
    exp_transitions = np.exp(transitions).astype(emissions.dtype)
    emissions = emissions.take(order, axis=0)
    ones = np.ones_like(exp_transitions)

    forward = emissions.copy()
    backward = np.ones_like(emissions)
    expected = np.zeros_like(exp_transitions)
    for prev, curr in step_slices:
        message = (forward[prev] @ exp_transitions) * emissions[curr]
        forward[curr] = message / (message @ ones)
    for prev, curr in reversed(step_slices):
        weighted_backward = emissions[curr] * backward[curr]
        message = weighted_backward @ exp_transitions.T
        backward[prev] = message / (message @ ones)
        expected += (
            forward[prev] / ((forward[prev] * message) @ ones)
        ).T @ weighted_backward
    joint = forward * backward
    marginals = np.empty_like(emissions)
    marginals[order] = joint / (joint @ ones)
    return marginals, expected * exp_transitions


def fit(
    features: Features,
    labels: np.ndarray,
    lengths: np.ndarray,
    shape: tuple[int, int],
    epochs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature and transition weights by maximising the likelihood with Adagrad.

    `shape` is the (slots, labels) shape of the feature weights.
    """
    weights = np.zeros(shape, np.float32)
    transitions = np.zeros((shape[1], shape[1]), np.float32)
    weight_accum = weights + _ADAGRAD_INITIAL_ACCUMULATOR
    transition_accum = transitions + _ADAGRAD_INITIAL_ACCUMULATOR
    offsets = arrays.lengths_to_offsets(lengths)
    for batch_start in [*range(0, len(lengths), _CHAINS_PER_STEP)] * epochs:
        batch_lengths = lengths[batch_start : batch_start + _CHAINS_PER_STEP]
        indices = offsets[batch_start] + np.arange(batch_lengths.sum())
        batch = features.take(indices)
        targets = labels[indices]
        errors, transition_grad = forward_backward(
            potentials(batch.scores(weights)), batch_lengths, transitions
        )
        errors[np.arange(len(indices)), targets] -= 1
        non_initial = np.flatnonzero(arrays.spans(0, batch_lengths))
        np.subtract.at(
            transition_grad, (targets[non_initial - 1], targets[non_initial]), 1
        )

        active_slots, inverse = np.unique(batch.slots, return_inverse=True)
        slot_errors = np.repeat(errors, np.diff(batch.offsets), axis=0)
        weight_grad = np.stack(
            [np.bincount(inverse, column) for column in slot_errors.T], axis=1
        )
        weight_accum[active_slots] += weight_grad**2
        weights[active_slots] -= (
            _LEARNING_RATE * weight_grad / np.sqrt(weight_accum[active_slots])
        )
        transition_accum += transition_grad**2
        transitions -= 4 * _LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
    return weights, transitions
