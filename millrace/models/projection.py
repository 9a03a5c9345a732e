"""Linear projections (PCA and LDA) computed from shared sufficient statistics.

One pass yields each class's count and sum, and the sum of all outer products. The rest is linear
algebra on matrices sized by the vector dimension, independent of the row count.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from millrace.operators.tensors import sum_tensors


def _normalise_signs(axes: np.ndarray) -> np.ndarray:
    """Flip the sign of each column as needed so that its largest-magnitude entry is positive."""
    return axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])


def leading_eigenvectors(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return `k` unit eigenvectors of a symmetric matrix as columns, largest eigenvalue first."""
    return _normalise_signs(np.linalg.eigh(matrix)[1][:, ::-1][:, :k])


class Projection(NamedTuple):
    """A linear projection of mean-centred vectors onto a set of axes."""

    mean: np.ndarray
    axes: np.ndarray

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.axes

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct vectors from codes; least-squares optimal if the axes are orthonormal."""
        return self.mean + codes @ self.axes.T


@dataclass(frozen=True)
class ClassMoments:
    """Per-class vector counts and sums, and the sum of outer products across all classes."""

    counts: np.ndarray
    sums: np.ndarray
    products: np.ndarray

    def __add__(self, other: "ClassMoments") -> "ClassMoments":
        return ClassMoments(
            self.counts + other.counts,
            self.sums + other.sums,
            self.products + other.products,
        )

    @property
    def shares(self) -> np.ndarray:
        return self.counts / self.counts.sum()

    @property
    def class_means(self) -> np.ndarray:
        """The mean vector of each class, one per row; zeros for an empty class."""
        return self.sums / np.maximum(self.counts, 1)[:, None]

    @property
    def mean(self) -> np.ndarray:
        return self.shares @ self.class_means

    def _covariance(self) -> np.ndarray:
        return self.products / self.counts.sum() - np.outer(self.mean, self.mean)

    def _between_classes(self) -> np.ndarray:
        centred_means = self.class_means - self.mean
        return (centred_means.T * self.shares) @ centred_means

    @cached_property
    def _within_classes(self) -> tuple[np.ndarray, np.ndarray]:
        """The eigenvalues and eigenvectors of the within-class covariance."""
        variances, axes = np.linalg.eigh(self._covariance() - self._between_classes())
        return np.maximum(variances, 0), axes

    def _whitening(self, ridge: float) -> np.ndarray:
        """Return the whitening matrix for the within-class covariance, regularised by `ridge`."""
        variances, axes = self._within_classes
        return axes / np.sqrt(variances + ridge)

    def principal(self, num_components: int) -> Projection:
        """Return the projection onto the top principal components."""
        return Projection(
            self.mean, leading_eigenvectors(self._covariance(), num_components)
        )

    def discriminant(self, num_components: int, ridge: float) -> Projection:
        """Return Fisher's linear discriminant projection, scaled to unit within-class variance."""
        whitening = self._whitening(ridge)
        whitened_means = (
            (self.class_means - self.mean) @ whitening * np.sqrt(self.shares)[:, None]
        )
        directions = (
            np.linalg.svd(whitened_means, full_matrices=False).Vh[:num_components].T
        )
        return Projection(self.mean, _normalise_signs(whitening @ directions))

    def within_principal(self, num_components: int, ridge: float = 1e-3) -> Projection:
        """Return the within-class PCA projection, scaled to unit within-class variance."""
        return Projection(
            self.mean,
            _normalise_signs(self._whitening(ridge)[:, ::-1][:, :num_components]),
        )


def compute_class_moments(
    df: DataFrame, vector_col: str, num_classes: int, scale: float = 1.0
) -> ClassMoments:
    """Compute the moments of `vector_col` / `scale` by `label`, in one pass over all rows."""

    def compute_batch_moments(values: np.ndarray, labels: np.ndarray) -> dict:
        scaled = values / scale
        one_hot = np.eye(num_classes)[labels]
        return {
            "all": ClassMoments(
                one_hot.sum(axis=0), one_hot.T @ scaled, scaled.T @ scaled
            )
        }

    moments = sum_tensors(df.select(vector_col, "label"), compute_batch_moments)
    if not moments:
        raise ValueError("there are no rows to fit on")
    return moments["all"]
