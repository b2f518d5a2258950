"""A vantage-point tree (Yianilos, 1993) for batched maximum inner product search.

Inner products do not satisfy the triangle inequality, so the points are projected onto a sphere by adding
one coordinate. On the sphere, the Euclidean distance from a query decreases as the inner product increases.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_VANTAGE_CANDIDATES = 8
# Floating-point error is well below this for a cosine, and below its square root for a distance.
_TOLERANCE = 1e-12


class TreeLayout(NamedTuple):
    """A tree encoded as three columns, so it can be stored alongside its points once they are permuted by ``order``.

    A subtree is an index range, split just before its ``_midpoint``, ``mid``. Points before ``mid`` are within
    ``radii[mid]`` of the point at index ``vantages[mid]``; the rest are at least that far away. ``vantages``
    is -1 at indices where no range is split.
    """

    order: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray


class SearchResult(NamedTuple):
    """Per-query top-k ``ids`` and ``scores`` (``-inf`` for unfilled slots), and the number of points ``compared``."""

    ids: np.ndarray
    scores: np.ndarray
    compared: np.ndarray


def build_tree_layout(points: np.ndarray, leaf_size: int) -> TreeLayout:
    """Split ``points`` at the median distance from a vantage point until each leaf has at most ``leaf_size`` rows."""
    projected = _project_to_sphere(points)
    order = np.arange(len(points))
    vantages = np.full(len(points), -1)
    radii = np.zeros(len(points))
    ranges = [(0, len(points))]
    while ranges:
        start, end = ranges.pop()
        if end - start > max(leaf_size, 1):
            rows = order[start:end]
            mid = _midpoint(start, end)
            candidates = rows[:: -(-len(rows) // _VANTAGE_CANDIDATES)]
            distances = _chord_distance(projected[candidates] @ projected[rows].T)
            best = distances.var(axis=1).argmax()
            distance_order = np.argsort(distances[best], kind="stable")
            vantages[mid], radii[mid] = (
                candidates[best],
                distances[best, distance_order[mid - start]],
            )
            order[start:end] = rows[distance_order]
            ranges += [(start, mid), (mid, end)]
    return TreeLayout(
        order, np.where(vantages < 0, -1, np.argsort(order)[vantages]), radii
    )


class VantageTree:
    """A search index over ``ids`` and ``points`` in ``TreeLayout`` order, using its ``vantages`` and ``radii``."""

    def __init__(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        vantages: np.ndarray,
        radii: np.ndarray,
    ):
        self._ids = ids
        self._points = points
        self._vantages = vantages
        self._radii = radii
        norms = np.linalg.norm(points, axis=1)
        self._shortest = norms.min()
        self._longest = norms.max()
        self._lifted = _project_to_sphere(points)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> SearchResult:
        """Return the top ``k`` points for each query, excluding its own id and breaking ties by smaller id.

        A subtree is pruned if the triangle inequality shows that none of its points would beat the current k-th
        result with a direction ``relaxation`` times as far from the query's. A value of 1 gives an exact search.
        """
        norms = np.linalg.norm(queries, axis=1)
        directions = np.pad(queries / norms[:, None], [(0, 0), (0, 1)])
        scales = norms * self._longest
        top_k = SearchResult(
            np.zeros((len(ids), k), np.int64),
            np.full((len(ids), k), -np.inf),
            np.zeros(len(ids), np.int64),
        )

        def traverse(
            start: int,
            end: int,
            rows: np.ndarray,
            lower_bounds: np.ndarray,
            backtrack: bool,
        ) -> Iterator[tuple]:
            search_radius = (
                self._reach(top_k.scores[rows, -1] / scales[rows], relaxation)
                if backtrack
                else 0
            )
            in_range = lower_bounds <= search_radius
            rows = rows[in_range]
            lower_bounds = lower_bounds[in_range]
            mid = _midpoint(start, end)
            if mid == end or self._vantages[mid] < 0:
                yield np.arange(start, end), (
                    rows[lower_bounds > 0] if backtrack else rows
                )
            elif len(rows):
                margins = (
                    _chord_distance(
                        directions[rows] @ self._lifted[self._vantages[mid]]
                    )
                    - self._radii[mid]
                )
                yield from traverse(
                    start,
                    mid,
                    rows,
                    np.maximum(lower_bounds, margins - _TOLERANCE**0.5),
                    backtrack,
                )
                yield from traverse(
                    mid,
                    end,
                    rows,
                    np.maximum(lower_bounds, -margins - _TOLERANCE**0.5),
                    backtrack,
                )

        # Visit each query's own leaf first to get an initial search radius for the backtracking pass.
        for backtrack in (False, True):
            for leaf, rows in traverse(
                0, len(self._ids), np.arange(len(ids)), np.zeros(len(ids)), backtrack
            ):
                top_k.compared[rows] += len(leaf)
                thresholds = top_k.scores[rows, -1] - _TOLERANCE * scales[rows]
                pairs = np.nonzero(
                    queries[rows] @ self._points[leaf].T >= thresholds[:, None]
                )
                rows, hits = rows[pairs[0]], leaf[pairs[1]]
                # Matrix product rounding varies by position. Sum in a fixed order so identical points score equally.
                scores = sum(
                    queries[rows, axis] * self._points[hits, axis]
                    for axis in range(queries.shape[1])
                )
                _merge_top_k(
                    top_k,
                    rows,
                    self._ids[hits],
                    np.where(ids[rows] == self._ids[hits], -np.inf, scores),
                )
        return top_k

    def _reach(self, cosines: np.ndarray, relaxation: float) -> np.ndarray:
        """Return the search radius on the sphere for queries whose current k-th results have the given ``cosines``.

        A point with a small norm is far from every query, regardless of direction. That component of the distance
        is never relaxed; otherwise a single point with a large norm would cause all the others to be pruned.
        """
        aligned = np.maximum(cosines, self._shortest / self._longest)
        return _chord_distance(
            aligned - (aligned - cosines) / relaxation**2 - _TOLERANCE
        )


def _midpoint(start: int, end: int) -> int:
    return (start + end + 1) // 2


def _project_to_sphere(points: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=1)
    return np.column_stack(
        [
            points / np.sqrt(squared_norms.max()),
            np.sqrt(1 - squared_norms / squared_norms.max()),
        ]
    )


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between points on the unit sphere."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _merge_top_k(
    top_k: SearchResult, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> None:
    """Merge scored candidates into each query's top-k results in place."""
    affected_rows = np.unique(rows)
    k = top_k.ids.shape[1]
    rows = np.concatenate([np.repeat(affected_rows, k), rows])
    ids = np.append(top_k.ids[affected_rows], ids)
    scores = np.append(top_k.scores[affected_rows], scores)
    order = np.lexsort([ids, -scores, rows])
    best = order[np.searchsorted(rows[order], affected_rows)[:, None] + np.arange(k)]
    top_k.ids[affected_rows], top_k.scores[affected_rows] = ids[best], scores[best]
