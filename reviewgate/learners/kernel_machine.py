"""A support vector machine on the features of an approximated RBF kernel.

The hinge loss is smoothed around the margin, and Newton steps find the least loss while the smoothed part
narrows. A step takes two passes: one for the gradient and curvature of the loss, one to choose how far
to go. Tasks work out the kernel of their rows anew each time. So memory does not grow with rows times landmarks, and a few
dozen passes are enough for any number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import RDD

#: Half the width of the smoothed part of the loss, step by step. The last one changes the mean loss by at most a quarter of it.
WIDTHS = (2.0, 0.5, 0.15, 0.05)
#: Training ends once another step would lower the mean loss by less than about half of this.
LEAST_GAIN = 1e-6
MOST_STEPS = 50
#: Shares of a step that are tried.
LENGTHS = np.array([1.5, 1.2, 1.0, 0.85, 0.7, 0.55, 0.4, 0.3, 0.2, 0.12, 0.06, 0.03, 0.01, 0.001])


@dataclass
class KernelMap:
    """Rows of ``kernel`` times ``projection`` are features whose products approximate the kernel."""
    landmarks: np.ndarray
    projection: np.ndarray
    gamma: float


def rbf_kernel(x: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """The kernel of each row with each landmark."""
    k = x @ (2 * gamma * landmarks.T)
    k -= gamma * (x * x).sum(axis=1)[:, None]
    k -= gamma * (landmarks * landmarks).sum(axis=1)
    return np.exp(np.minimum(k, 0, out=k), out=k)


def _margin(k: np.ndarray, label: np.ndarray, weights: np.ndarray, kernel: KernelMap) -> np.ndarray:
    return np.where(label == 1, 1.0, -1.0) * (k @ (kernel.projection @ weights[:-1]) + weights[-1])


def smoothed_hinge(margin: np.ndarray, width: float) -> np.ndarray:
    gap = np.maximum(1 + width - margin, 0)
    return np.where(gap < 2 * width, gap * gap / (4 * width), gap - width)


def slope_sums(x: np.ndarray, label: np.ndarray, weights: np.ndarray, kernel: KernelMap, width: float) -> np.ndarray:
    """The gradient of the loss, summed over rows, by ``weights`` (the last is the intercept), then its curvature."""
    k = rbf_kernel(x, kernel.landmarks, kernel.gamma)
    gap = np.maximum(1 + width - _margin(k, label, weights, kernel), 0)
    near = (gap > 0) & (gap < 2 * width)
    slope = np.where(label == 1, -1.0, 1.0) * np.minimum(gap / (2 * width), 1)
    phi = np.column_stack([k[near] @ kernel.projection, np.ones(near.sum())])
    return np.concatenate([kernel.projection.T @ (slope @ k), [slope.sum()], (phi.T @ phi).ravel() / (2 * width)])


def losses_along(x: np.ndarray, label: np.ndarray, weights: np.ndarray, step: np.ndarray, kernel: KernelMap, width: float) -> np.ndarray:
    """The loss, summed over rows, at ``weights`` and after each of ``LENGTHS`` of the step."""
    k = rbf_kernel(x, kernel.landmarks, kernel.gamma)
    here, change = (_margin(k, label, w, kernel) for w in (weights, step))
    return np.array([smoothed_hinge(here - t * change, width).sum() for t in (0.0, *LENGTHS)])


def fit_machine(blocks: RDD, rows: int, kernel: KernelMap, start: np.ndarray | None = None) -> np.ndarray:
    """The weights with the least mean hinge loss plus |w|^2 / (2 rows); the intercept, which comes last, is free.

    ``blocks`` holds features and labels. From a ``start`` near the end, only the narrowest smoothing is needed.
    """
    size = len(kernel.landmarks) + 1
    decay = np.append(np.full(size - 1, 1 / rows), 0.0)
    shared = blocks.context.broadcast(kernel)

    def mean(measure: Callable[..., np.ndarray], *args) -> np.ndarray:
        def sums(part: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
            total = 0
            for x, label in part:
                total = total + measure(x, label, *args[:-1], shared.value, args[-1])
            yield total

        return blocks.mapPartitions(sums).treeReduce(np.add) / rows

    weights = np.zeros(size) if start is None else start
    for width in WIDTHS if start is None else WIDTHS[-1:]:
        enough = LEAST_GAIN if width == WIDTHS[-1] else 1e-3 * width
        for _ in range(MOST_STEPS):
            slopes = mean(slope_sums, weights, width)
            gradient = slopes[:size] + decay * weights
            step = np.linalg.solve(slopes[size:].reshape(size, size) + np.eye(size) / rows, gradient)
            if gradient @ step <= enough:
                break
            moved = weights - np.append(0.0, LENGTHS)[:, None] * step
            losses = mean(losses_along, weights, step, width) + moved ** 2 @ decay / 2
            best = int(losses.argmin())
            if not best:
                break
            weights = moved[best]
    shared.unpersist()
    return weights
