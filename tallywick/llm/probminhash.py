"""ProbMinHash signatures (Ertl, 2020) and the probability Jaccard similarity that they estimate."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np

from tallywick.llm.ragged import RaggedArray
from tallywick.llm.words import GOLDEN_GAMMA, mix64

_MAX_MATRIX_CELLS = 1 << 22


def compute_signatures(
    elements: RaggedArray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a signature of ``num_hashes`` values for each row.

    The probability that two rows match at a given position equals their probability Jaccard similarity.

    Each element generates arrivals from a Poisson process whose rate is its weight. Each arrival is assigned a random
    position, and each position keeps its earliest arrival. An element is pruned once its arrival time passes the
    largest of its row's minimum times, so a long row costs about one arrival per element instead of ``num_hashes``.
    """
    min_times = np.full((len(elements), num_hashes), np.inf)
    signatures = np.zeros(min_times.size, dtype=np.uint64)
    seeds = elements.values
    row_indices = elements.owners()
    elapsed = np.zeros(len(weights))
    num_arrivals = 0
    while len(seeds):
        batch_size = max(1, num_arrivals // 4)
        draws = mix64(
            seeds
            + GOLDEN_GAMMA
            * np.arange(
                num_arrivals + 1, num_arrivals + batch_size + 1, dtype=np.uint64
            )[:, None]
        )
        interarrival_times = -np.log(((draws >> 24).view(np.int64) + 0.5) / 2**40)
        cumulative_times = elapsed + (
            interarrival_times.cumsum(axis=0) if batch_size > 1 else interarrival_times
        )
        flat_indices = (
            row_indices * num_hashes
            + ((draws & 0xFFFFFF).view(np.int64) * num_hashes >> 24)
        ).ravel()
        arrival_times = cumulative_times / weights
        np.minimum.at(min_times.ravel(), flat_indices, arrival_times.ravel())
        min_indices = np.flatnonzero(
            min_times.ravel()[flat_indices] == arrival_times.ravel()
        )
        signatures[flat_indices[min_indices]] = draws.ravel()[min_indices]
        active = np.flatnonzero(arrival_times[-1] < min_times.max(axis=1)[row_indices])
        seeds = seeds[active]
        row_indices = row_indices[active]
        weights = weights[active]
        elapsed = cumulative_times[-1][active]
        num_arrivals += batch_size
    return mix64(signatures).reshape(min_times.shape)


def min_signature_matches(
    num_hashes: int, similarity: float, false_negative_rate: float
) -> int:
    """Return the match count threshold that rejects at most ``false_negative_rate`` of pairs at ``similarity``."""
    probabilities = (
        math.comb(num_hashes, k) * similarity**k * (1 - similarity) ** (num_hashes - k)
        for k in range(num_hashes)
    )
    return sum(cdf <= false_negative_rate for cdf in accumulate(probabilities))


def probability_jaccard(
    a: np.ndarray, a_weights: np.ndarray, b: np.ndarray, b_weights: np.ndarray
) -> float:
    """Compute the probability Jaccard similarity of two weighted sets (Moulton and Jiang, 2018).

    This is the sum over shared elements i of 1 / sum over j of max(a_j / a_i, b_j / b_i). With equal weights it
    reduces to the ordinary Jaccard similarity. ``a`` and ``b`` must be sorted and non-empty.
    """
    b_indices = np.minimum(np.searchsorted(b, a), len(b) - 1)
    is_shared = b[b_indices] == a
    x = a_weights[is_shared]
    y = b_weights[b_indices[is_shared]]
    # After sorting by x / y, the maximum is the y term up to index i and the x term after it.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        (
            1
            / (
                (a_weights.sum() - x.cumsum()) / x
                + (b_weights.sum() - y.sum() + y.cumsum()) / y
            )
        ).sum()
    )


def pairwise_weight_overlap(elements: RaggedArray, weights: np.ndarray) -> np.ndarray:
    """Return a matrix where ``[i, j]`` is the fraction of row i's weight on elements shared with another row j.

    If ``p`` and ``q`` are these fractions for two rows, their similarity is at most ``1 / (1 / p + 1 / q - 1)``.
    """
    rows = elements.owners()
    normalized_weights = weights / np.bincount(rows, weights)[rows]
    _, columns, frequencies = np.unique(
        elements.values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[columns] > 1
    rows = rows[is_shared]
    normalized_weights = normalized_weights[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[columns[is_shared]]
    overlaps = np.zeros((len(elements), len(elements)), dtype=np.float32)
    num_shared = int((frequencies > 1).sum())
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(elements))
    for start in range(0, num_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        matrix = np.zeros(
            (len(elements), min(chunk_size, num_shared - start)), dtype=np.float32
        )
        matrix[rows[in_chunk], columns[in_chunk] - start] = normalized_weights[in_chunk]
        overlaps += matrix @ np.sign(matrix).T
    return overlaps
