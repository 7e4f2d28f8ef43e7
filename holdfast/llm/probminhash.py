"""ProbMinHash signatures (Ertl, 2020) and the probability Jaccard similarity that they estimate."""

import numpy as np

from holdfast.llm.arrays import GOLDEN_RATIO_64, mix64, offsets_to_run_ids
from holdfast.llm.terms import Terms

# Batch sizes: arrivals sampled per step when few elements remain, and columns per dense block of a tile's matrix.
_ARRIVALS_AT_ONCE = 1 << 15
_COLUMNS_AT_ONCE = 2048


def compute_signatures(term_counts: Terms, num_registers: int) -> np.ndarray:
    """Compute each text's signature: the element with the earliest arrival in each register. The probability
    that two texts match in a register equals their probability Jaccard similarity.

    Each element is a Poisson process with its weight as the rate and its hash as the seed, and each arrival
    is assigned to a random register. Sampling stops for an element once its time exceeds that of every
    register of its text, so a long text costs little more than one arrival per element.
    """
    num_texts = len(term_counts.offsets) - 1
    min_times = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    elements = term_counts.hashes
    rates = term_counts.weights
    text_ids = offsets_to_run_ids(term_counts.offsets)
    last_times = np.zeros(len(elements))
    num_sampled = 0
    while len(elements):
        batch_size = max(1, min(num_sampled, _ARRIVALS_AT_ONCE // len(elements)))
        bits = mix64(
            elements
            + (
                np.arange(num_sampled, num_sampled + batch_size, dtype=np.uint64)
                * GOLDEN_RATIO_64
            )[:, None]
        )
        uniform = ((bits >> 24).view(np.int64) + 0.5) / (1 << 40)
        times = last_times - np.log(uniform).cumsum(axis=0) / rates
        slots = text_ids * num_registers + (
            (bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
        )
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        is_earliest = times == min_times[slots]
        signatures[slots[is_earliest]] = np.broadcast_to(elements, is_earliest.shape)[
            is_earliest
        ]
        (active,) = (
            times[-1]
            < min_times.reshape(num_texts, num_registers).max(axis=1)[text_ids]
        ).nonzero()
        elements = elements[active]
        rates = rates[active]
        text_ids = text_ids[active]
        last_times = times[-1][active]
        num_sampled += batch_size
    return signatures.reshape(num_texts, num_registers)


def probability_jaccard(term_counts: Terms, left: int, right: int) -> float:
    """Return the exact similarity of two texts: the sum over shared elements i of 1 / sum_j max(x_j / x_i, y_j / y_i).

    It equals the Jaccard similarity of the sets if all weights are equal.
    """
    left_weights = term_counts.weights[term_counts.of(left)]
    right_weights = term_counts.weights[term_counts.of(right)]
    _, left_indices, right_indices = np.intersect1d(
        term_counts.hashes[term_counts.of(left)],
        term_counts.hashes[term_counts.of(right)],
        assume_unique=True,
        return_indices=True,
    )
    # In ascending order of x / y, the maximum is y_j / y_i up to element i and x_j / x_i after it.
    order = np.argsort(left_weights[left_indices] / right_weights[right_indices])
    x = left_weights[left_indices[order]]
    y = right_weights[right_indices[order]]
    suffix_sums = left_weights.sum() - x.cumsum()
    prefix_sums = right_weights.sum() - y.sum() + y.cumsum()
    return float((1 / (suffix_sums / x + prefix_sums / y)).sum())


def similarity_upper_bounds(term_counts: Terms, text_range: slice) -> np.ndarray:
    """Return pairwise similarity upper bounds for a contiguous range of texts, subject to rounding error.

    The bound is 1 / (1 / a + 1 / b - 1), where a and b are the fractions of each text's weight on shared elements.
    """
    offsets = term_counts.offsets[text_range.start : text_range.stop + 1]
    element_range = slice(offsets[0], offsets[-1])
    num_texts = len(offsets) - 1
    text_ids = offsets_to_run_ids(offsets)
    weights = term_counts.weights[element_range]
    normalized_weights = weights / np.bincount(text_ids, weights, num_texts)[text_ids]
    order = np.argsort(term_counts.hashes[element_range], kind="stable")
    hashes = term_counts.hashes[element_range][order]
    is_repeat = np.zeros(len(order) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    (shared,) = (is_repeat[:-1] | is_repeat[1:]).nonzero()
    element_indices = order[shared]
    columns = np.cumsum(~is_repeat[shared]) - 1
    overlap = np.zeros((num_texts, num_texts), np.float32)
    for block_start in range(
        0, columns[-1] + 1 if len(columns) else 0, _COLUMNS_AT_ONCE
    ):
        chunk = slice(
            *np.searchsorted(columns, [block_start, block_start + _COLUMNS_AT_ONCE])
        )
        block = np.zeros((num_texts, columns[chunk][-1] - block_start + 1), np.float32)
        block[text_ids[element_indices[chunk]], columns[chunk] - block_start] = (
            normalized_weights[element_indices[chunk]]
        )
        overlap += block @ np.sign(block).T
    with np.errstate(divide="ignore"):
        return 1 / (1 / overlap + 1 / overlap.T - 1)
