"""Quality rules: fixed limits on simple counts, then a calibrated n-gram classifier.

A document fails at once if it has too few words or repeats itself too much.
The others are scored by logistic regression over hashed n-grams (words,
pairs of words, and runs of four characters, taken as UTF-8 bytes): the score
is the mean weight of each kind of n-gram, so it needs one pass over the
bytes of an Arrow batch. The weights are fitted on a bounded sample of rows
labelled for quality; a fifth of the sample is kept apart to turn scores into
probabilities, and documents below a fixed probability are rejected.

Null and empty texts have no words and are rejected. Without labels of both
kinds there is nothing to learn, and only the fixed limits decide. Rows are
kept as they come, repeated ones too; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewgate.llm.labelled import labelled_sample
from reviewgate.llm.tables import read
from reviewgate.llm.text_arrays import Texts, blocks, from_arrow, mix, word_hashes
from reviewgate.llm.text_statistics import statistics

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
KEEP_AT = 0.5
SAMPLE_ROWS = 4_000
#: N-grams are hashed to so many bits, for each kind on its own.
BITS = 14
_PLACES = 1 << BITS


def _ngrams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of n-gram: the places they hash to, and each text's first and last one (exclusive)."""
    hashes, first = word_hashes(texts)
    down = np.uint64(64 - BITS)
    yield (hashes >> down).astype(np.int32), first[:-1], first[1:]
    pairs = mix(hashes[:-1] + (hashes[1:] << np.uint64(1)))
    yield (pairs >> down).astype(np.int32), first[:-1], np.maximum(first[1:] - 1, first[:-1])
    runs = np.zeros(max(len(texts.data) - 3, 0), np.uint32)
    for k in range(4):
        runs |= texts.data[k:k + len(runs)].astype(np.uint32) << np.uint32(8 * k)
    runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    yield runs.astype(np.int32), texts.offsets[:-1], np.maximum(texts.offsets[1:] - 3, texts.offsets[:-1])


@dataclass
class NgramModel:
    """Weights by kind of n-gram and place, and the line from scores to log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def probabilities(self, texts: Texts) -> np.ndarray:
        score = np.zeros(len(texts))
        for weights, (places, starts, ends) in zip(self.weights, _ngrams(texts)):
            sums = np.concatenate(([0.0], np.cumsum(weights[places], dtype=np.float64)))
            last = np.minimum(ends, len(places))
            score += (sums[last] - sums[np.minimum(starts, last)]) / np.maximum(ends - starts, 1)
        return 1 / (1 + np.exp(-(self.slope * score + self.shift)))


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For batches of (id, text, label): the places of each text's n-grams and their shares of its n-grams."""
    for batch in batches:
        done = 0
        for block in blocks(from_arrow(batch.column(1))):
            kinds = [*_ngrams(block)]
            places, shares = [], []
            for i in range(len(block)):
                found = [np.unique(p[a[i]:b[i]], return_counts=True) for p, a, b in kinds]
                places.append(np.concatenate([p + k * _PLACES for k, (p, _) in enumerate(found)]))
                shares.append(np.concatenate([n / max(n.sum(), 1) for _, n in found]).astype(np.float32))
            labels = batch.column(2).slice(done, len(block))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(done, len(block)), labels, pa.array(places, pa.list_(pa.int32())),
                 pa.array(shares, pa.list_(pa.float32()))], names=["doc_id", "label", "places", "shares"])
            done += len(block)


#: So many n-grams of the sample are worked on at once, which bounds the driver's memory.
PART_NGRAMS = 500_000


@dataclass
class _Sample:
    """The n-grams of labelled texts, one text after the other; ``sizes`` tells how many each text has."""

    places: np.ndarray
    shares: np.ndarray
    sizes: np.ndarray

    def parts(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """For runs of texts: which they are, and each n-gram's place, share and text (from 0)."""
        ends = np.cumsum(self.sizes)
        first = 0
        while first < len(ends):
            start = ends[first] - self.sizes[first]
            last = max(int(np.searchsorted(ends, start + PART_NGRAMS, side="right")), first + 1)
            own = np.repeat(np.arange(last - first), self.sizes[first:last])
            yield slice(first, last), self.places[start:ends[last - 1]], self.shares[start:ends[last - 1]], own
            first = last

    def scores(self, weights: np.ndarray) -> np.ndarray:
        found = [np.bincount(own, shares * weights[places], minlength=texts.stop - texts.start) for texts, places, shares, own in self.parts()]
        return np.concatenate(found) if found else np.zeros(0)


def _logistic(sample: _Sample, labels: np.ndarray, learnt: np.ndarray,
              steps: int = 150, rate: float = 1.0, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on the ``learnt`` rows, by full gradient steps scaled per weight (Adam)."""
    weights, mean, square = (np.zeros(3 * _PLACES) for _ in range(3))
    n, good = learnt.sum(), labels[learnt].mean()
    balance = learnt * np.where(labels == 1, 0.5 / good, 0.5 / (1 - good)) / n  # both kinds weigh the same
    for step in range(1, steps + 1):
        slope = decay * weights / n
        for texts, places, shares, own in sample.parts():
            score = np.bincount(own, shares * weights[places], minlength=texts.stop - texts.start)
            error = (1 / (1 + np.exp(-score)) - labels[texts]) * balance[texts]
            slope += np.bincount(places, shares * error[own], minlength=len(weights))
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


def _calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log-odds over the scores (Platt), with labels drawn in a little from 0 and 1."""
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    scale = max(float(scores.std()), 1e-9)
    x = np.stack((scores / scale, np.ones(len(scores))))
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-line @ x))
        curve = (x * (p * (1 - p))) @ x.T + 1e-6 * np.eye(2)
        line -= np.clip(np.linalg.solve(curve, x @ (p - target)), -2, 2)
    return float(line[0] / scale), float(line[1])


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> NgramModel | None:
    """The classifier fitted on up to ``rows`` labelled documents; None if they aren't of both kinds."""
    sample = labelled_sample(docs, labels, "quality", rows)
    n_grams = sample.mapInArrow(_shares, "doc_id bigint, label int, places array<int>, shares array<float>")
    table = n_grams.repartition(1).sortWithinPartitions("doc_id").toArrow()  # sorting here would need another copy
    label = table["label"].to_numpy()
    apart = np.arange(len(label)) % 5 == 0
    if any(len(np.unique(label[part])) < 2 for part in (apart, ~apart)):
        return None
    sizes = table["places"].combine_chunks().value_lengths().to_numpy()
    n_grams = _Sample(*(table[c].combine_chunks().flatten().to_numpy() for c in ("places", "shares")), sizes)
    del table
    weights = _logistic(n_grams, label, ~apart)
    scores = n_grams.scores(weights)
    return NgramModel(weights.reshape(3, -1).astype(np.float32), *_calibration(scores[apart], label[apart]))


def _verdicts(texts: Texts, model: NgramModel | None, keep_at: float):
    """Counts, whether the fixed limits fail, the probability (None without a model) and whether each text is kept."""
    found = statistics(texts)
    failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
    score = model.probabilities(texts) if model else None
    return found, failed, score, ~failed & (score >= keep_at) if model else ~failed


def keeps(text: Column | str, model: NgramModel | None, keep_at: float = KEEP_AT) -> Column:
    """Whether the rules keep each text."""
    @F.arrow_udf("boolean")
    def kept(texts: pa.Array) -> pa.Array:
        found = [_verdicts(block, model, keep_at)[3] for block in blocks(from_arrow(texts))]
        return pa.array(np.concatenate(found) if found else np.zeros(0, bool))

    return kept(text)


def judge(docs: DataFrame, model: NgramModel | None, id_column: str = "doc_id", text_column: str = "text",
          keep_at: float = KEEP_AT) -> DataFrame:
    """For each document the counts, whether it fails the fixed limits, its
    probability of good quality (null without a model) and whether it is kept."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = (f"{id_column} {docs.schema[id_column].dataType.simpleString()}, {', '.join(f'{c} bigint' for c in counts)}, "
              "base_failed boolean, kept boolean, probability double")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in blocks(from_arrow(batch.column(1))):
                found, failed, score, kept = _verdicts(block, model, keep_at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(block)), *(pa.array(found[c], pa.int64()) for c in counts), pa.array(failed),
                     pa.array(kept), pa.array(score, pa.float64()) if model else pa.nulls(len(block), pa.float64())],
                    names=[id_column, *counts, "base_failed", "kept", "probability"])
                done += len(block)

    return docs.select(id_column, text_column).mapInArrow(judged, schema)


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every whole document judged by the limits and a classifier fitted on the labels."""
    docs = read(spark, folder, "documents")
    return judge(docs, fit(docs, read(spark, folder, "labels")))
