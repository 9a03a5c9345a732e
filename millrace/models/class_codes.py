"""A supervised autoencoder whose 2-D latent codes separate classes and reconstruct the input.

Each class has an anchor on the unit circle. A vector's code is the mean of the anchors, weighted by
an MLlib softmax regression, plus a small offset along the top two within-class principal
components. The decoder is locally linear around each anchor, and fitted by least squares.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.models.classifiers import ClassProblem
from millrace.models.layers import softmax
from millrace.models.projection import Projection, compute_class_moments
from millrace.operators.tensors import map_tensors, sum_tensors

# Inverse softmax temperature, set so that only ambiguous vectors fall between the anchors.
_SHARPNESS = 4
# Standard deviation of the offsets, as a fraction of the distance between adjacent anchors.
_SPREAD = 0.08

_ENCODER_PENALTY = 0.01
_HEAD_PENALTY = 1e-4
_DECODER_RIDGE = 2.0
_ITERATIONS = 20


def _compute_logits(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return inputs @ weights[:-1] + weights[-1]


def _extract_weights(model: LogisticRegressionModel) -> np.ndarray:
    """Return a weight matrix with a column per class, a row per feature and a final intercept row.

    The intercept is infinite if all rows have the same class, so it is clipped to a finite value
    that still saturates the softmax.
    """
    intercepts = model.interceptVector.toArray().clip(max=1e6)
    return np.vstack([model.coefficientMatrix.toArray().T, intercepts])


@dataclass(frozen=True)
class SupervisedAutoencoder:
    """An encoder, decoder and classification head. `losses` is the encoder's loss per iteration."""

    scorer: np.ndarray
    within_classes: Projection
    losses: list[float]
    decoder: np.ndarray | None = None
    head: np.ndarray | None = None

    @property
    def _anchors(self) -> np.ndarray:
        angles = np.linspace(0, 2 * np.pi, self.scorer.shape[1], endpoint=False)
        return np.column_stack([np.cos(angles), np.sin(angles)])

    @property
    def _offset_size(self) -> float:
        return _SPREAD * np.linalg.norm(self._anchors[0] - self._anchors[1])

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        weights = softmax(_SHARPNESS * _compute_logits(vectors, self.scorer))
        return weights @ self._anchors + self._offset_size * self.within_classes.encode(
            vectors
        )

    def local_terms(self, codes: np.ndarray) -> np.ndarray:
        """Return decoder features: 1 and the offset for the nearest anchor, zeros for the rest."""
        offsets = (codes[:, None] - self._anchors) / self._offset_size
        nearest_mask = np.eye(len(self._anchors))[
            (offsets**2).sum(axis=2).argmin(axis=1)
        ]
        terms = np.dstack([np.ones(nearest_mask.shape), offsets.clip(-3, 3)])
        return (terms * nearest_mask[:, :, None]).reshape(len(codes), -1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return self.within_classes.mean + self.local_terms(codes) @ self.decoder

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return softmax(_compute_logits(codes, self.head))


def _fit_softmax_regression(
    df: DataFrame, num_classes: int, reg_param: float
) -> LogisticRegressionModel:
    regression = LogisticRegression(
        family="multinomial",
        regParam=reg_param,
        standardization=False,
        maxIter=_ITERATIONS,
    )
    return ClassProblem(F.col("vector"), F.col("label"), num_classes).fit(
        regression, df
    )


def fit_supervised_autoencoder(
    df: DataFrame, num_classes: int
) -> SupervisedAutoencoder:
    """Fit the autoencoder on the ``vector`` and ``label`` columns of a materialized DataFrame."""
    within_classes = compute_class_moments(df, "vector", num_classes).within_principal(
        2
    )
    classifier = _fit_softmax_regression(df, num_classes, _ENCODER_PENALTY)
    model = SupervisedAutoencoder(
        _extract_weights(classifier),
        within_classes,
        classifier.summary.objectiveHistory,
    )

    def compute_normal_equations(vectors: np.ndarray) -> dict:
        terms = model.local_terms(model.encode(vectors))
        return {
            "terms": terms.T @ terms,
            "targets": terms.T @ (vectors - within_classes.mean),
        }

    sums = sum_tensors(df.select("vector"), compute_normal_equations)
    regularised_gram = sums["terms"] + _DECODER_RIDGE * np.eye(len(sums["terms"]))
    codes_df = map_tensors(
        df, lambda batch: [model.encode(batch)], ["vector"], "vector array<double>"
    )
    head = _extract_weights(
        _fit_softmax_regression(codes_df, num_classes, _HEAD_PENALTY)
    )
    return replace(
        model, decoder=np.linalg.solve(regularised_gram, sums["targets"]), head=head
    )
