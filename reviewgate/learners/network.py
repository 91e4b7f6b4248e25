"""A network with a weight penalty, trained until no step gains anything.

Hidden units give ``max(0, weighted sum + bias)``, the output unit the log-odds of label 1. The
loss is the mean log loss of the training rows plus half the ``penalty`` times the sum of
squared weights, biases left out.

Each step needs the loss and its gradient over all rows. Tasks add them up for their
own rows, and the sums of all tasks are added up in a tree. The driver keeps the weights and
the last few steps, from which it works out the next one (L-BFGS); nothing that it
receives grows with the rows. Sums are kept as whole numbers over blocks of fixed size, so the
order in which tasks end changes nothing.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

#: Layers, units and inputs count from 1; input 0 is the bias.
WEIGHT_SCHEMA = "layer int, unit int, input int, value double"
#: Rows whose sums are rounded together.
BLOCK_ROWS = 4096

#: Per layer one row for each unit: its bias, then its weights.
Layers = list[np.ndarray]


@dataclass
class NetworkSettings:
    """Training ends once no step against the gradient, whatever its length, lowers the loss by
    more than ``least_gain``, or after ``max_steps``. The default penalty suits scoring: with much
    less, the network learns its training rows by heart and ranks others worse."""
    hidden: Sequence[int] = (64, 32)
    penalty: float = 0.05
    least_gain: float = 1e-5
    max_steps: int = 2000
    steps_between_tests: int = 20
    remembered_steps: int = 20
    seed: int = 2024


def _shapes(features: int, hidden: Sequence[int]) -> list[tuple[int, int]]:
    sizes = [features, *hidden, 1]
    return [(units, inputs + 1) for inputs, units in zip(sizes, sizes[1:])]


def _layers(weights: np.ndarray, shapes: Sequence[tuple[int, int]]) -> Layers:
    ends = np.cumsum([a * b for a, b in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(weights, ends[:-1]), shapes)]


def _outputs(layers: Layers, x: np.ndarray) -> list[np.ndarray]:
    """The inputs, then what each layer gives."""
    out = [x]
    for number, w in enumerate(layers, 1):
        x = x @ w[:, 1:].T + w[:, 0]
        if number < len(layers):
            x = np.maximum(x, 0)
        out.append(x)
    return out


def log_odds(layers: Layers, x: np.ndarray) -> np.ndarray:
    return _outputs(layers, x)[-1][:, 0]


def _log_loss(margin: np.ndarray, label: np.ndarray) -> float:
    return float((np.logaddexp(0, margin) - label * margin).sum())


def loss_and_gradient(layers: Layers, x: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The log loss summed over rows, followed by its gradient, weight by weight."""
    *below, margin = _outputs(layers, x)
    parts = []
    delta = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - label[:, None]
    for w, inputs in zip(reversed(layers), reversed(below)):
        parts.append(np.column_stack([delta.sum(axis=0), delta.T @ inputs]).ravel())
        delta = (delta @ w[:, 1:]) * (inputs > 0)
    return np.concatenate([[_log_loss(margin[:, 0], label)], *reversed(parts)])


def row_blocks(table: DataFrame, features: Sequence[str]) -> RDD:
    """The rows as a persisted collection of (features, labels).

    Training takes hundreds of passes, each over in a moment, so passes skip the
    planning that a query needs. A partition is held whole while it is packed.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in ("label", *features)])
                 for batch in batches]
        rows = np.concatenate(parts) if parts else np.empty((0, 1))
        for at in range(0, len(rows), BLOCK_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array([rows[at:at + BLOCK_ROWS].tobytes()], pa.binary())], names=["rows"])

    def unpacked(row: Row) -> tuple[np.ndarray, np.ndarray]:
        rows = np.frombuffer(row.rows).reshape(-1, len(features) + 1)
        return np.ascontiguousarray(rows[:, 1:]), rows[:, 0].copy()

    return table.select("label", *features).mapInArrow(packed, "rows binary").rdd.map(unpacked).persist(StorageLevel.MEMORY_AND_DISK)


def _mean(blocks: RDD, rows: int, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The mean over all rows of what ``measure`` sums over a block. Means beyond 2^14 count as that."""
    scale = 2.0**48 / rows

    def sums(part: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        total = None
        for x, label in part:
            limit = len(label) * 2.0**14
            value = np.rint(np.clip(np.nan_to_num(measure(x, label), nan=limit), -limit, limit) * scale).astype(np.int64)
            total = value if total is None else total + value
        if total is not None:
            yield total

    return blocks.mapPartitions(sums).treeReduce(np.add) / 2.0**48


def _direction(gradient: np.ndarray, steps: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Against the gradient, corrected by how it changed over the last steps."""
    d, shares = -gradient, []
    for move, change in reversed(steps):
        shares.append((move @ d) / (move @ change))
        d = d - shares[-1] * change
    if steps:
        move, change = steps[-1]
        d = d * (move @ change) / (change @ change)
    for (move, change), share in zip(steps, reversed(shares)):
        d = d + (share - (change @ d) / (move @ change)) * move
    return d


def fit_network(table: DataFrame, features: Sequence[str], rows: int, settings: NetworkSettings) -> tuple[Layers, float]:
    """The layers and the final loss. ``table`` holds label and standardised features; for
    equal results, its rows must be spread and sorted in the same way."""
    shapes = _shapes(len(features), settings.hidden)
    rng = np.random.default_rng(settings.seed)
    start = [np.column_stack([np.zeros(a), rng.normal(0, np.sqrt(2 / (b - 1)), (a, b - 1))]) for a, b in shapes]
    weights = np.concatenate([w.ravel() for w in start])
    decay = np.concatenate([np.column_stack([np.zeros(a), np.ones((a, b - 1))]).ravel() for a, b in shapes]) * settings.penalty
    lengths = np.geomspace(1e-5, 1e4, 73)
    blocks = row_blocks(table, features)

    def at(w: np.ndarray) -> tuple[float, np.ndarray]:
        layers = _layers(w, shapes)
        value = _mean(blocks, rows, lambda x, label: loss_and_gradient(layers, x, label))
        return value[0] + decay @ (w * w) / 2, value[1:] + decay * w

    def gain_left(w: np.ndarray, loss: float, gradient: np.ndarray) -> float:
        tried = [w - t * gradient for t in lengths]
        nets = [_layers(v, shapes) for v in tried]
        losses = _mean(blocks, rows, lambda x, label: np.array([_log_loss(log_odds(n, x), label) for n in nets]))
        return loss - min(value + decay @ (v * v) / 2 for value, v in zip(losses, tried))

    steps: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=settings.remembered_steps)
    loss, gradient = at(weights)
    for number in range(1, settings.max_steps + 1):
        direction = _direction(gradient, steps)
        if direction @ gradient >= 0:
            steps.clear()
            direction = -gradient
        length = 1.0 if steps else min(1.0, 1 / (np.linalg.norm(gradient) + 1e-300))
        while length > 1e-12:
            moved = weights + length * direction
            new_loss, new_gradient = at(moved)
            if new_loss <= loss + 1e-4 * length * (direction @ gradient):
                break
            length /= 4
        else:
            if not steps:
                break
            steps.clear()
            continue
        move, change = moved - weights, new_gradient - gradient
        if move @ change > 1e-10 * (change @ change):
            steps.append((move, change))
        weights, loss, gradient = moved, new_loss, new_gradient
        if number % settings.steps_between_tests == 0 and gain_left(weights, loss, gradient) <= settings.least_gain:
            break
    blocks.unpersist()
    return _layers(weights, shapes), float(loss)


def weight_rows(layers: Layers) -> list[tuple[int, int, int, float]]:
    """The weights in the layout of ``WEIGHT_SCHEMA``."""
    return [(number, unit + 1, i, float(w[unit, i]))
            for number, w in enumerate(layers, 1) for unit in range(w.shape[0]) for i in range(w.shape[1])]


def layers_of(rows: Sequence[Row]) -> Layers:
    """The layers that ``weight_rows`` listed, from rows in any order."""
    layers = []
    for number in range(1, max(r.layer for r in rows) + 1):
        own = [r for r in rows if r.layer == number]
        w = np.zeros((max(r.unit for r in own), max(r.input for r in own) + 1))
        for r in own:
            w[r.unit - 1, r.input] = r.value
        layers.append(w)
    return layers
