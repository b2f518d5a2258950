"""Plan packing patterns (combinations of piece lengths) and their counts from the length histogram alone.

Based on non-negative least squares histogram packing (Krell et al., 2021). Time and memory
scale with the sequence capacity, not with the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from operator import attrgetter
from typing import NamedTuple

import numpy as np

# Lengths are weighted by their fraction of the capacity; below this one they weigh less, as padding can replace them.
_PADDING_SHARE = 1 / 64
_STEPS_PER_ROUND = 200
_LEAST_PROGRESS = 1e-3

_BY_FREE_TOKENS = attrgetter("free")


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences: ordered ``runs`` of (length, repeats) and ``free`` unused tokens."""

    count: int
    runs: tuple[tuple[int, int], ...]
    free: int


def plan_patterns(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns with a slot for every piece counted in ``histogram[length]``; the last index is the capacity."""
    capacity = len(histogram) - 1
    residuals = histogram.copy()
    triples, counts = fit_counts(histogram)
    patterns = []
    for index in np.argsort(-counts, kind="stable"):
        # Defer the shortest pieces to residual packing, which fits them into the remaining gaps.
        runs = Counter(
            length
            for length in triples[index].tolist()
            if length > capacity * _PADDING_SHARE
        )
        count = min(
            round(counts[index]),
            *(int(residuals[length]) // repeats for length, repeats in runs.items())
        )
        if count:
            patterns.append(
                Pattern(count, tuple(runs.items()), capacity - sum(runs.elements()))
            )
            for length, repeats in runs.items():
                residuals[length] -= count * repeats
    return pack_residuals(patterns, residuals)


def fit_counts(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return length triples that sum to the capacity, and the counts that best fit the histogram.

    Length 0 marks an empty slot. Uses column generation: each round enumerates all triples, adds the one
    per length that reduces the squared error fastest, and re-solves over the active set. This keeps the
    solution sparse, so rounding the counts introduces little error.
    """
    capacity = len(histogram) - 1
    fractions = np.arange(capacity + 1) / capacity
    weights = fractions * np.minimum(1, fractions / _PADDING_SHARE) ** 2
    triples = np.empty((0, 3), int)
    counts = np.empty(0)
    error = np.inf
    while True:
        residuals = histogram - _count_length_usage(triples, counts, capacity)
        error, prev_error = weights @ residuals**2, error
        if error < 1 or error > prev_error * (1 - _LEAST_PROGRESS):
            return triples, counts
        candidates = np.concatenate(
            [triples, _find_steepest_triples(weights * residuals)]
        )
        triples, indices = np.unique(candidates, axis=0, return_index=True)
        counts = _solve_least_squares(
            triples, np.pad(counts, (0, len(candidates)))[indices], histogram, weights
        )
        triples = triples[counts > 0]
        counts = counts[counts > 0]


def pack_residuals(patterns: list[Pattern], residuals: np.ndarray) -> list[Pattern]:
    """Pack the remaining ``residuals[length]`` pieces of each length using best-fit decreasing."""
    capacity = len(residuals) - 1
    patterns = sorted(patterns, key=_BY_FREE_TOKENS)
    for length in range(capacity, 0, -1):
        remaining = int(residuals[length])
        while remaining:
            index = bisect_left(patterns, length, key=_BY_FREE_TOKENS)
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else Pattern(remaining, (), capacity)
            )
            repeats = min(best_fit.free // length, remaining)
            count = min(best_fit.count, remaining // repeats)
            insort(
                patterns,
                Pattern(
                    count,
                    (*best_fit.runs, (length, repeats)),
                    best_fit.free - repeats * length,
                ),
                key=_BY_FREE_TOKENS,
            )
            if best_fit.runs and count < best_fit.count:
                insort(
                    patterns,
                    best_fit._replace(count=best_fit.count - count),
                    key=_BY_FREE_TOKENS,
                )
            remaining -= count * repeats
    return patterns


def _count_length_usage(
    triples: np.ndarray, counts: np.ndarray, capacity: int
) -> np.ndarray:
    return np.bincount(triples.ravel(), np.repeat(counts, 3), capacity + 1)


def _find_steepest_triples(gains: np.ndarray) -> np.ndarray:
    triples = []
    for length in np.flatnonzero(gains > 0):
        free_tokens = len(gains) - 1 - length
        second_length = np.argmax(gains[: free_tokens + 1] + gains[free_tokens::-1])
        triples.append(
            sorted((length, second_length, free_tokens - second_length), reverse=True)
        )
    return np.array(triples, int).reshape(-1, 3)


def _solve_least_squares(
    triples: np.ndarray, counts: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the counts by accelerated projected gradient descent, with step sizes from the Hessian's row sums."""
    capacity = len(histogram) - 1
    step_sizes = 1 / (
        weights * _count_length_usage(triples, np.ones(len(triples)), capacity)
    )[triples.T].sum(axis=0)
    lookahead = counts
    for step in range(_STEPS_PER_ROUND):
        gains = weights * (
            histogram - _count_length_usage(triples, lookahead, capacity)
        )
        counts, prev_counts = (
            np.maximum(0, lookahead + step_sizes * gains[triples.T].sum(axis=0)),
            counts,
        )
        lookahead = counts + step / (step + 3) * (counts - prev_counts)
    return counts
