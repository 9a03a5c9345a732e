"""Hand-crafted colour image features for training a small classifier."""

import numpy as np

from millrace.functions.images import MAX_PIXEL

_COLOUR_LEVELS = 4
_ORIENTATION_BINS = 8
# Centres of the Gaussian regions used to pool gradients, as fractions of height and width.
_REGION_CENTRES = ((0.5, 0.5), (0.3, 0.3), (0.3, 0.7), (0.7, 0.3), (0.7, 0.7))
_REGION_SPREAD = 0.17


def _region_weights(height: int, width: int) -> np.ndarray:
    """Return the Gaussian weight of each pixel, with one row per region."""
    y, x = np.ogrid[0 : 1 : height * 1j, 0 : 1 : width * 1j]
    sq_distances = np.array(
        [(y - cy) ** 2 + (x - cx) ** 2 for cy, cx in _REGION_CENTRES]
    )
    return np.exp(-sq_distances / (2 * _REGION_SPREAD**2)).reshape(
        len(_REGION_CENTRES), -1
    )


def _compute_histograms(
    bin_ids: np.ndarray, weights: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the square root of each image's L1-normalised weighted histogram."""
    flat_ids = bin_ids + num_bins * np.arange(len(bin_ids))[:, None]
    weights = np.broadcast_to(weights, bin_ids.shape)
    sums = np.bincount(
        flat_ids.ravel(), weights.ravel(), num_bins * len(bin_ids)
    ).reshape(-1, num_bins)
    return np.sqrt(sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9))


def describe(images: np.ndarray) -> np.ndarray:
    """Extract a centre-weighted colour histogram and gradient orientation histograms.

    Orientations are pooled over five overlapping regions. `images` has shape (n, height, width, 3).
    """
    num_images, height, width, _ = images.shape
    images = images.astype(np.float32)
    regions = _region_weights(height, width)

    levels = (
        (images * (_COLOUR_LEVELS / (MAX_PIXEL + 1)))
        .astype(np.intp)
        .reshape(num_images, -1, 3)
    )
    colour_hist = _compute_histograms(
        levels @ _COLOUR_LEVELS ** np.arange(3), regions[0], _COLOUR_LEVELS**3
    )

    # Squaring doubles a gradient's angle, so opposite gradients across channels do not cancel.
    grad_y, grad_x = np.gradient(images, axis=(1, 2))
    edges = (((grad_x + 1j * grad_y) ** 2) @ np.ones(3, np.float32)).reshape(
        num_images, -1
    )
    orientations = (
        np.rint(np.angle(edges) / (2 * np.pi) * _ORIENTATION_BINS).astype(np.intp)
        % _ORIENTATION_BINS
    )
    magnitudes = np.sqrt(np.abs(edges))
    edge_hists = [
        _compute_histograms(orientations, magnitudes * region, _ORIENTATION_BINS)
        for region in regions
    ]
    return np.hstack([colour_hist, *edge_hists])
