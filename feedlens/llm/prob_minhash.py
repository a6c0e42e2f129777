"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures.

Probability Jaccard (Moulton and Jiang, 2018) compares weighted sets as distributions. With equal
weights it reduces to standard Jaccard similarity. It is exactly the per-register collision
probability of two ProbMinHash signatures (Ertl, 2020).
"""

from dataclasses import dataclass

import numpy as np

from feedlens.llm import arrays
from feedlens.llm.words import Words, hash_windows

# Number of hash bits kept per shingle; the remaining bits hold the text's index in the batch.
_SHINGLE_BITS = 50


@dataclass(frozen=True)
class WeightedSets:
    """A batch of weighted sets: distinct `elements`, sorted within each set, and their `weights`."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __getitem__(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        set_slice = slice(self.offsets[number], self.offsets[number + 1])
        return self.elements[set_slice], self.weights[set_slice]


def weighted_shingles(words: Words, width: int) -> WeightedSets:
    """Build the weighted set of `width`-word shingles for each text.

    A shorter text yields one shingle, or none if it has no words. A shingle that occurs n times
    has weight 1 + ln n, so repetition counts but cannot dominate the rest of the text.
    """
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0
    )
    lengths = words.counts + pad_counts
    counts = np.maximum(lengths - width + 1, 0)
    shingles = hash_windows(padded_hashes, width)[
        arrays.spans(arrays.lengths_to_offsets(lengths)[:-1], counts)
    ]
    keys = arrays.parent_indices(counts) << _SHINGLE_BITS | arrays.slots(
        shingles, _SHINGLE_BITS
    )
    keys, frequencies = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(keys >> _SHINGLE_BITS, np.arange(len(counts) + 1))
    return WeightedSets(keys & (2**_SHINGLE_BITS - 1), 1 + np.log(frequencies), offsets)


def compute_signatures(sets: WeightedSets, register_count: int) -> np.ndarray:
    """Compute the ProbMinHash signature of each set.

    Each register holds the element with the earliest arrival time, or -1 for an empty set. An
    element's arrivals follow a Poisson process whose rate is its weight, each at a random register.
    Its hash alone seeds the inter-arrival times and registers. An element is dropped once its
    arrival time exceeds the maximum over its set's registers, so a set of n elements needs only
    about n + register_count * ln(register_count) arrivals.
    """
    set_count = len(sets.offsets) - 1
    min_times = np.full(set_count * register_count, np.inf)
    signatures = np.full(set_count * register_count, -1, np.int64)
    set_idx = arrays.parent_indices(np.diff(sets.offsets))
    seeds = arrays.mix64(sets.elements)
    active = np.arange(len(set_idx))
    last_times = np.zeros(len(set_idx))
    arrival_count = 0
    while len(active):
        steps = np.arange(
            arrival_count, arrival_count + arrival_count // 2 + 1, dtype=np.uint64
        )
        random_bits = arrays.mix64(steps[:, None] * arrays.GOLDEN_GAMMA + seeds[active])
        intervals = (
            -np.log((arrays.slots(random_bits, 40) + 0.5) / 2**40)
            / sets.weights[active]
        )
        times = last_times + np.cumsum(intervals, axis=0)
        register_idx = set_idx[active] * register_count + (
            (random_bits.view(np.int64) & 2**24 - 1) * register_count >> 24
        )
        np.minimum.at(min_times, register_idx.ravel(), times.ravel())
        step_idx, active_idx = np.nonzero(min_times[register_idx] == times)
        signatures[register_idx[step_idx, active_idx]] = sets.elements[
            active[active_idx]
        ]
        stop_times = min_times.reshape(set_count, register_count).max(axis=1)
        is_active = times[-1] < stop_times[set_idx[active]]
        active = active[is_active]
        last_times = times[-1][is_active]
        arrival_count = arrival_count + len(steps)
    return signatures.reshape(set_count, register_count)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the probability Jaccard similarity of two weighted sets.

    This is the sum over shared elements i of 1 / (sum over all j of max(x_j / x_i, y_j / y_i)).
    After sorting by x / y, the maximum is the y term for elements before i and the x term otherwise.
    """
    (left_elements, left_weights), (right_elements, right_weights) = left, right
    _, left_idx, right_idx = np.intersect1d(
        left_elements, right_elements, True, return_indices=True
    )
    x = left_weights[left_idx]
    y = right_weights[right_idx]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = left_weights.sum() - np.cumsum(x)
    y_prefix_sum = right_weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))
