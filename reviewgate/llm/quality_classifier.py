"""Quality classifier: a generalised additive model with pairwise interactions.

The score is a sum of table look-ups: one table for each feature of the text
and one for each of a few pairs of features. The tables are learnt together
by boosting in turns: again and again, each feature adds a small step of a
shallow tree over its bins, fitted to what the sum still gets wrong; then the
pairs that explain most of the rest do the same on a coarser grid. Each table can
be read as the effect of its feature on the log-odds of good quality.

Features are shares and means of counts of the whole text. Null and empty
texts have the features of a text without words, and a score like any other.
Without labels of both kinds every score is 0.5. Rows are kept as they come,
repeated ones too; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewgate.llm import text_statistics as ts
from reviewgate.llm.labelled import labelled_sample
from reviewgate.llm.tables import read
from reviewgate.llm.text_arrays import Texts, blocks, from_arrow

FEATURES = ("words", "word_length", "words_a_line", "distinct_words", "repeated_words", "repeated_lines", "symbols",
            "capitals", "digits", "stops", "signs", "beyond_ascii")
SAMPLE_ROWS = 20_000
PREDICT_AT = 0.3
BINS, COARSE_BINS, PAIRS = 32, 8, 6


@dataclass(frozen=True)
class Boosting:
    turns: int = 150
    rate: float = 0.1
    leaves: int = 3
    #: Added to the curvature of each leaf, so that small leaves take small steps.
    ridge: float = 1.0


def features(texts: Texts) -> np.ndarray:
    """A row of FEATURES for each text."""
    found = ts.statistics(texts)
    words, lines = np.maximum(found["n_words"], 1), np.maximum(found["n_lines"], 1)
    chars, kinds = np.maximum(found["word_chars"], 1), found["kinds"]
    return np.stack([
        np.log1p(found["n_words"]), chars / words, words / lines, found["n_distinct_words"] / words,
        found["n_repeat_words"] / words, found["n_dup_lines"] / lines, found["n_symbols"] / chars,
        *(kinds[:, k] / chars for k in (ts.CAPITAL, ts.DIGIT, ts.STOP, ts.SIGN, ts.WIDE)),
    ], axis=1)


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


@dataclass
class AdditiveModel:
    """The bins of each feature and the tables that are added up."""

    cuts: list[np.ndarray]
    coarse: list[np.ndarray]
    start: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality of each row of features."""
        total = np.full(len(rows), self.start)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.cuts[k], rows[:, k])]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[a], rows[:, a]), np.searchsorted(self.coarse[b], rows[:, b])]
        return 1 / (1 + np.exp(-total))


def _gain(slope: np.ndarray, curve: np.ndarray, ridge: float) -> np.ndarray:
    return slope**2 / (curve + ridge)


def _tree_step(slope: np.ndarray, curve: np.ndarray, how: Boosting) -> np.ndarray:
    """A shallow tree over the bins of one feature: the value of each bin's leaf."""
    leaves = [(0, len(slope))]
    while len(leaves) < how.leaves:
        best = (1e-9, None, 0)
        for leaf in leaves:
            g, h = (np.cumsum(x[leaf[0]:leaf[1]]) for x in (slope, curve))
            gains = (_gain(g, h, how.ridge) + _gain(g[-1] - g, h[-1] - h, how.ridge) - _gain(g[-1], h[-1], how.ridge))[:-1]
            if len(gains) and gains.max() > best[0]:
                best = (gains.max(), leaf, leaf[0] + int(gains.argmax()) + 1)
        if best[1] is None:
            break
        leaves.remove(best[1])
        leaves += [(best[1][0], best[2]), (best[2], best[1][1])]
    step = np.zeros(len(slope))
    for a, b in leaves:
        step[a:b] = slope[a:b].sum() / (curve[a:b].sum() + how.ridge)
    return step


def _quarter_step(slope: np.ndarray, curve: np.ndarray, how: Boosting) -> tuple[float, np.ndarray]:
    """The best cut of a grid into four quarters: its gain, and each cell's value."""
    g, h = (x.cumsum(0).cumsum(1) for x in (slope, curve))

    def quarters(x: np.ndarray) -> list[np.ndarray]:
        corner, right, below = x[:-1, :-1], x[:-1, -1:], x[-1:, :-1]
        return [corner, right - corner, below - corner, x[-1, -1] - right - below + corner]

    gains = sum(_gain(a, b, how.ridge) for a, b in zip(quarters(g), quarters(h)))
    step = np.zeros(slope.shape)
    if not gains.size:
        return 0.0, step
    i, j = (int(k) + 1 for k in np.unravel_index(gains.argmax(), gains.shape))
    for rows in (slice(0, i), slice(i, None)):
        for columns in (slice(0, j), slice(j, None)):
            step[rows, columns] = slope[rows, columns].sum() / (curve[rows, columns].sum() + how.ridge)
    return float(gains.max() - _gain(g[-1, -1], h[-1, -1], how.ridge)), step


def fit_rows(rows: np.ndarray, labels: np.ndarray, how: Boosting = Boosting()) -> AdditiveModel:
    """The model of labelled rows of features."""
    model = AdditiveModel([_cuts(x, BINS) for x in rows.T], [_cuts(x, COARSE_BINS) for x in rows.T])
    if len(np.unique(labels)) < 2:
        return model
    model.start = float(np.log(labels.mean() / (1 - labels.mean())))
    total = np.full(len(rows), model.start)
    fine = [np.searchsorted(c, x) for c, x in zip(model.cuts, rows.T)]
    coarse = [np.searchsorted(c, x) for c, x in zip(model.coarse, rows.T)]
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]

    def left(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - p, minlength=size), np.bincount(cells, p * (1 - p), minlength=size)

    for _ in range(how.turns):
        for table, cells in zip(model.tables, fine):
            step = how.rate * _tree_step(*left(cells, len(table)), how)
            table += step
            total += step[cells]

    def grid(a: int, b: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = len(model.coarse[a]) + 1, len(model.coarse[b]) + 1
        return coarse[a] * shape[1] + coarse[b], shape

    def quarter(a: int, b: int) -> tuple[float, np.ndarray]:
        cells, shape = grid(a, b)
        return _quarter_step(*(x.reshape(shape) for x in left(cells, shape[0] * shape[1])), how)

    best = sorted(combinations(range(rows.shape[1]), 2), key=lambda pair: -quarter(*pair)[0])[:PAIRS]
    model.pairs = {pair: np.zeros(grid(*pair)[1]) for pair in best}
    for _ in range(how.turns // 3):
        for pair, table in model.pairs.items():
            step = how.rate * quarter(*pair)[1]
            table += step
            total += step.ravel()[grid(*pair)[0]]
    return model


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(block) for block in blocks(from_arrow(batch.column(1)))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), *map(pa.array, np.concatenate(rows or [np.zeros((0, len(FEATURES)))]).T)],
            names=["doc_id", "label", *FEATURES])


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, how: Boosting = Boosting()) -> AdditiveModel:
    """The model fitted on up to ``rows`` of the labelled documents."""
    schema = "doc_id bigint, label int, " + ", ".join(f"{f} double" for f in FEATURES)
    sample = labelled_sample(docs, labels, "quality", rows).mapInArrow(_measured, schema).toArrow().sort_by("doc_id")
    if not sample.num_rows:
        return AdditiveModel([], [])
    return fit_rows(np.stack([sample[f].to_numpy() for f in FEATURES], axis=1), sample["label"].to_numpy(), how)


def score(text: Column | str, model: AdditiveModel) -> Column:
    """The probability of good quality of each text."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        found = [model.scores(features(block)) for block in blocks(from_arrow(texts))]
        return pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

    return scored(text)


def held_out(doc_id: Column | str, folds: int = 5) -> Column:
    """Whether a document is kept apart from learning: a fixed fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every whole document scored by a model that has not seen the labels of the held-out fifth."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = fit(docs, labels.where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PREDICT_AT).cast("int"))
