"""Nearest-centroid assignment for integer vectors using the Shallot algorithm (Borgelt, 2020).

Each vector tracks its nearest and second-nearest centroids, an upper bound on the distance to the
nearest, and a lower bound on the distance to all others. It is skipped while the bounds do not
overlap. Otherwise the search starts at the closer of the two centroids and scans its neighbours by
increasing distance, within a radius that shrinks whenever a closer second-nearest is found.

Bounds are conservatively rounded floats, used only for pruning. The remaining candidates are
compared by exact integer distance, so the result matches a brute-force search.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

BOUNDS_DTYPE = np.dtype(
    [("nearest", "<i4"), ("second", "<i4"), ("upper", "<f8"), ("lower", "<f8")]
)

# Safety margins, well above the relative rounding error of a square root or a sum.
_UP, _DOWN = 1 + 1e-12, 1 - 1e-12


def to_exact_ints(vectors: np.ndarray) -> np.ndarray:
    """Cast the vectors to int64, or to Python integers if a squared distance could overflow."""
    max_abs = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)))
    return vectors.astype(
        np.int64 if vectors.shape[1] * (2 * max_abs) ** 2 < 2**63 else object
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise squared distances between two arrays from `to_exact_ints`."""
    differences = left - right
    return (differences * differences).sum(axis=1)


def _float_sqrt(sq_dists: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_dists.astype(np.float64))


def init_bounds(n_vectors: int) -> np.ndarray:
    """Return initial bounds for vectors that have not been assigned yet."""
    return np.full(n_vectors, np.array((0, 1, np.inf, 0), BOUNDS_DTYPE))


class _NearestTwo:
    """Tracks the two nearest centroids seen for each vector, breaking ties by lowest id."""

    def __init__(self, centroid_ids: list[np.ndarray], sq_dists: list[np.ndarray]):
        self.numbers = np.stack(centroid_ids)
        self.squares = np.stack(sq_dists)
        self._sort(np.arange(len(centroid_ids[0])))

    def _beats(
        self,
        rank: int,
        rows: np.ndarray,
        centroid_ids: np.ndarray,
        sq_dists: np.ndarray,
    ):
        current = self.squares[rank, rows]
        return (sq_dists < current) | (sq_dists == current) & (
            centroid_ids < self.numbers[rank, rows]
        )

    def _sort(self, rows: np.ndarray) -> None:
        rows = rows[self._beats(0, rows, self.numbers[1, rows], self.squares[1, rows])]
        for values in (self.numbers, self.squares):
            values[:, rows] = values[::-1, rows]

    def offer(
        self, rows: np.ndarray, centroid_ids: np.ndarray, sq_dists: np.ndarray
    ) -> None:
        is_closer = self._beats(1, rows, centroid_ids, sq_dists)
        rows = rows[is_closer]
        self.numbers[1, rows], self.squares[1, rows] = (
            centroid_ids[is_closer],
            sq_dists[is_closer],
        )
        self._sort(rows)


@dataclass(frozen=True)
class Centroids:
    """Current centroids (`points`) and their positions at the last bounds update (`before`).

    Both must be arrays from `to_exact_ints`.
    """

    points: np.ndarray
    before: np.ndarray

    @cached_property
    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Each centroid's neighbours by increasing distance, and those distances rounded down."""
        pairwise_dists = np.stack(
            [
                _float_sqrt(squared_distances(self.points, point))
                for point in self.points
            ]
        )
        np.fill_diagonal(pairwise_dists, np.inf)
        order = np.argsort(pairwise_dists, axis=1, kind="stable")[:, :-1]
        return order, np.take_along_axis(pairwise_dists, order, axis=1) * _DOWN

    def _loosened(self, bounds: np.ndarray) -> np.ndarray:
        """Relax the bounds by the assigned centroid's shift and the largest shift of any other."""
        shifts = _float_sqrt(squared_distances(self.points, self.before)) * _UP
        bounds = bounds.copy()
        second_largest, largest = np.sort(shifts)[-2:]
        nearest_shift = shifts[bounds["nearest"]]
        bounds["upper"] = (bounds["upper"] + nearest_shift) * _UP
        bounds["lower"] = bounds["lower"] * _DOWN - np.where(
            nearest_shift < largest, largest, second_largest
        )
        return bounds

    def distances(self, vectors: np.ndarray, centroid_ids: np.ndarray) -> np.ndarray:
        """Return the squared distance from each vector to its centroid in `centroid_ids`."""
        return squared_distances(vectors, self.points[centroid_ids])

    def _search(self, vectors: np.ndarray, best: _NearestTwo) -> None:
        """Scan the neighbours of each vector's starting centroid, updating `best` in place.

        By the triangle inequality, the search radius is the vector's distance to the starting
        centroid plus its distance to the current second-nearest.
        """
        (order, neighbour_dists), (start, initial_second) = (
            self._neighbours,
            best.numbers.copy(),
        )
        start_dists = _float_sqrt(best.squares[0])
        rows = np.arange(len(vectors))
        for rank in range(order.shape[1]):
            radius = (start_dists[rows] + _float_sqrt(best.squares[1, rows])) * _UP
            rows = rows[neighbour_dists[start[rows], rank] <= radius]
            if not len(rows):
                break
            rows_to_check = rows[order[start[rows], rank] != initial_second[rows]]
            centroid_ids = order[start[rows_to_check], rank]
            best.offer(
                rows_to_check,
                centroid_ids,
                self.distances(vectors[rows_to_check], centroid_ids),
            )

    def assign(self, vectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Assign each vector to its nearest centroid and return the updated bounds.

        `vectors` must come from `to_exact_ints`. Ties for ``nearest`` resolve to the lowest id.
        """
        if len(self.points) < 2:
            return bounds
        bounds = self._loosened(bounds)
        nearest, second, upper, lower = (bounds[name] for name in BOUNDS_DTYPE.names)
        prune_threshold = np.maximum(lower, self._neighbours[1][nearest, 0] / 2)
        rows = np.flatnonzero(upper >= prune_threshold)
        sq_dists = self.distances(vectors[rows], nearest[rows])
        upper[rows] = _float_sqrt(sq_dists) * _UP

        needs_search = upper[rows] >= prune_threshold[rows]
        rows = rows[needs_search]
        initial_sq_dists = [
            sq_dists[needs_search],
            self.distances(vectors[rows], second[rows]),
        ]
        best = _NearestTwo([nearest[rows], second[rows]], initial_sq_dists)
        self._search(vectors[rows], best)
        nearest[rows], second[rows] = best.numbers
        upper[rows], lower[rows] = _float_sqrt(best.squares) * [[_UP], [_DOWN]]
        return bounds
