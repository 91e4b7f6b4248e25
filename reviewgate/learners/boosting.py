"""Boosted trees that always split the leaf with the greatest gain.

Features are cut into at most 64 bins. For every leaf that may still be
split, tasks add up the gradients of their rows by feature and bin. The sums of all tasks meet in one
task for each leaf, which looks for the best split. One pass over the table
serves all leaves that are open at the time. The rows of a leaf with at most ``LEAF_ROWS`` of them move to one
task, which finds the further splits below it, as more short passes would take longer. Large leaves are
mostly split as in earlier trees. So a pass also searches the leaves below the split that is foreseen;
if another one turns out to be the best, these results are not used, and the tree is the same.
The driver receives only splits, a few numbers for each, however many rows and tasks there are.

The table keeps the current margin (log-odds) of each row. After each block of rounds
the new trees are added to it, and the AUC of every round is counted. Training
ends once the validation rows have not gained for ``patience`` rounds; more
rounds never repeat earlier ones.

Gradients are summed as whole numbers, and rows are drawn by a hash of their
id, so the same seed, rows and bins give the same trees, however the rows are spread.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reviewgate.session import materialized

TREE_SCHEMA = ("tree int, node int, left int, right int, feature string, threshold double, rows bigint, "
               "g double, h double, gain double, value double")


@dataclass
class BoostingSettings:
    """A fifth of the training rows is held out to choose the best round."""
    learning_rate: float = 0.05
    leaves: int = 31
    l1: float = 0.1
    l2: float = 0.1
    row_fraction: float = 0.8
    feature_fraction: float = 0.9
    min_rows_per_leaf: int = 10
    bins: int = 64
    max_rounds: int = 1000
    rounds_per_block: int = 25
    patience: int = 50
    validation_fraction: float = 0.2
    seed: int = 2024


@dataclass
class Node:
    rows: int
    g: float
    h: float
    gain: float = 0.0
    feature: int = -1
    bin: int = -1
    left: int = -1
    right: int = -1
    searched: bool = False


Tree = list[Node]


def strength(g, h, s: BoostingSettings):
    """How much a leaf with these sums of gradients lowers the loss."""
    return np.maximum(np.abs(g) - s.l1, 0) ** 2 / (h + s.l2)


def leaf_value(node: Node, s: BoostingSettings) -> float:
    return -s.learning_rate * math.copysign(max(abs(node.g) - s.l1, 0.0), node.g) / (node.h + s.l2)


def _arrays(tree: Tree, s: BoostingSettings) -> tuple[np.ndarray, ...]:
    values = np.array([leaf_value(n, s) for n in tree])
    return (*(np.array([getattr(n, k) for n in tree], np.int64) for k in ("feature", "bin", "left", "right")), values)


def _leaves(bins: np.ndarray, arrays: tuple[np.ndarray, ...]) -> np.ndarray:
    """The leaf that each row falls into. ``bins`` has a line for each feature."""
    feature, cut, left, right, _ = arrays
    at = np.zeros(bins.shape[1], np.int64)
    open_nodes = [(0, np.arange(len(at)))] if left[0] >= 0 else []
    while open_nodes:
        node, rows = open_nodes.pop()
        low = bins[feature[node]][rows] <= cut[node]
        for child, part in ((left[node], rows[low]), (right[node], rows[~low])):
            if left[child] >= 0:
                open_nodes.append((child, part))
            else:
                at[part] = child
    return at


def _drawn(row_id: np.ndarray, tree: int, s: BoostingSettings) -> np.ndarray:
    """Whether each row is in the sample of a tree, by a hash of its id."""
    x = row_id.astype(np.uint64) + np.uint64((s.seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x >> np.uint64(11)).astype(float) / 2.0**53 < s.row_fraction


def _bins(batch: pa.RecordBatch, features: int) -> np.ndarray:
    """The bins of a batch, a line for each feature, as features are read one by one."""
    return np.ascontiguousarray(np.frombuffer(b"".join(batch.column("bins").to_pylist()), np.uint8).reshape(-1, features).T)


#: Leaves with at most so many rows are divided further by one task.
LEAF_ROWS = 300_000
#: Fitted rows in one task: at least as many as are worth one, and at most.
FEWEST_TASK_ROWS, MOST_TASK_ROWS = 50_000, 500_000
#: Rows whose gradients are added up at once, few enough for exact sums.
TILE_ROWS = 8192


def _tasks(rows: int, cores: int) -> int:
    """Into how many parts fitted rows are spread: no more than cores, or all cores get equally many."""
    return max(1, min(-(-rows // FEWEST_TASK_ROWS), cores * -(-rows // (cores * MOST_TASK_ROWS))))


#: Row ids, labels, bins and margins of some fitted rows.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _blocks(table: DataFrame, features: int) -> RDD:
    """The fitted rows as a persisted collection of ``Block``.

    A tree takes about ten passes, each over in a moment, so passes skip the
    planning that a query needs.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in ("row_id", "label", "margin")] + [_bins(batch, features)]
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names=["row_id", "label", "margin", "bins"])

    def unpacked(row: Row) -> Block:
        return (np.frombuffer(row.row_id, np.int64), np.frombuffer(row.label), np.frombuffer(row.bins, np.uint8).reshape(features, -1),
                np.frombuffer(row.margin))

    rows = table.where("not held_out").mapInArrow(packed, "row_id binary, label binary, margin binary, bins binary")
    return rows.rdd.map(unpacked).persist(StorageLevel.MEMORY_AND_DISK)


def _with_tree(blocks: RDD, arrays: tuple[np.ndarray, ...]) -> RDD:
    """The blocks with a tree added to their margins, kept so that no pass over them applies earlier trees again."""
    def moved(block: Block) -> Block:
        row_id, label, bins, margin = block
        return row_id, label, bins, margin + arrays[4][_leaves(bins, arrays)]

    return blocks.map(moved).persist(StorageLevel.MEMORY_AND_DISK)


#: The sums of a leaf (rows, g, h), the gain of its best split, the feature and bin of that, and the sums to the left of it.
Split = tuple[np.ndarray, float, int, int, np.ndarray]


def _add(total: np.ndarray, slot: np.ndarray, bins: np.ndarray, g: np.ndarray, h: np.ndarray, s: BoostingSettings) -> None:
    """Adds rows to the gradient sums (rows, g, h) by feature, leaf and bin."""
    for start in range(0, len(g), TILE_ROWS):
        tile = slice(start, start + TILE_ROWS)
        first = slot[tile] * s.bins
        for k, line in enumerate(bins):  # one feature at a time stays in the processor's cache
            cells = first + line[tile]
            for part, weights in zip(total, (None, g[tile], h[tile])):
                part[k] += np.bincount(cells, weights, total.shape[2]).astype(np.int64)


def _by_leaf(total: np.ndarray, s: BoostingSettings) -> np.ndarray:
    return total.reshape(*total.shape[:2], -1, s.bins).transpose(2, 0, 1, 3)


#: Bins and gradients of rows in one leaf.
Rows = tuple[np.ndarray, np.ndarray, np.ndarray]
#: The gradient sums of a node and, if they are to be divided in one task, its rows.
Gathered = tuple[np.ndarray, list[Rows] | None]


def _gathered(number: int, partial: tuple, slots: np.ndarray, moved: int, below: np.ndarray, columns: np.ndarray, scale: float, s: BoostingSettings):
    """For the blocks of a task and each searched node: gradient sums (rows, g, h) by feature and bin, and the rows themselves for the first ``moved``.

    ``slots`` numbers the leaves of the ``partial`` tree; ``below`` has a line for each searched node and tells which of these leaves lie below it."""
    def gathered(blocks: Iterator[Block]) -> Iterator[tuple[int, Gathered]]:
        total = np.zeros((3, len(columns), below.shape[1] * s.bins), np.int64)
        parts: list[list[Rows]] = [[] for _ in range(moved)]
        for row_id, label, bins, margin in blocks:
            slot = slots[_leaves(bins, partial)]
            rows = np.flatnonzero(_drawn(row_id, number, s) & (slot >= 0))
            slot, bins, p = slot[rows], bins[columns][:, rows], 1 / (1 + np.exp(-margin[rows]))
            g, h = np.rint((p - label[rows]) * scale), np.rint(p * (1 - p) * scale)
            _add(total, slot, bins, g, h, s)
            for leaf in range(moved):
                own = np.flatnonzero(slot == leaf)
                parts[leaf].append((bins[:, own], g[own], h[own]))
        sums = _by_leaf(total, s)
        yield from ((k, (sums[leaves].sum(axis=0), parts[k] if k < moved else None)) for k, leaves in enumerate(below))

    return gathered


def _merged(a: Gathered, b: Gathered) -> Gathered:
    """What two tasks have of a node. If it has far more rows than foreseen, only their sums are kept."""
    sums = a[0] + b[0]
    keep = a[1] is not None and b[1] is not None and sums[0, 0].sum() <= 2 * LEAF_ROWS
    return sums, a[1] + b[1] if keep else None


def _search(sums: np.ndarray, columns: np.ndarray, scale: float, s: BoostingSettings) -> Split:
    """The best split of a leaf from its sums (3, features, bins)."""
    sums = sums.astype(float)
    sums[1:] /= scale
    left = np.cumsum(sums, axis=2)
    whole = left[:, :, -1:]
    right = whole - left
    n, g, h = sums[:, 0].sum(axis=1)
    gain = strength(left[1], left[2], s) + strength(right[1], right[2], s) - strength(g, h, s)
    gain[(left[0] < s.min_rows_per_leaf) | (right[0] < s.min_rows_per_leaf)] = 0
    column, cut = np.unravel_index(gain.argmax(), gain.shape)
    return np.array([n, g, h]), float(gain[column, cut]), int(columns[column]), int(cut), left[:, column, cut]


def _divide(node: Node, split: Split) -> tuple[Node, Node] | None:
    """Notes the best split of a leaf, if it gains anything; returns what its two sides would be."""
    node.searched = True
    _, gain, feature, cut, (n, g, h) = split
    if gain <= 1e-9:
        return None
    node.gain, node.feature, node.bin = gain, feature, cut
    return Node(int(n), float(g), float(h)), Node(node.rows - int(n), node.g - float(g), node.h - float(h))


def _best_first(nodes: Tree, s: BoostingSettings) -> list[int]:
    """The nodes to split, greatest gain first, as far as gains are known."""
    split, heap = [], [(-nodes[0].gain, 0)] if nodes[0].left >= 0 else []
    while heap and len(split) < s.leaves - 1:
        _, at = heapq.heappop(heap)
        split.append(at)
        for child in (nodes[at].left, nodes[at].right):
            if nodes[child].left >= 0:
                heapq.heappush(heap, (-nodes[child].gain, child))
    return split


def _divided(root: Node, search: Callable[[Tree, list[int]], list[Split | Tree | None]], s: BoostingSettings, least: float = 0.0) -> Tree:
    """A leaf with all splits below it that might be among the best; below a split that gains less than ``least``,
    none is looked for. ``search`` finds the best split of each wanted leaf, or returns the leaf already divided, or None to be asked again."""
    nodes, wanted = [root], [0]
    while wanted:
        for at, found in zip(wanted, search(nodes, wanted)):
            if found is None:
                continue
            if isinstance(found, list):
                shift = len(nodes) - 1
                for n in found:
                    if n.left >= 0:
                        n.left, n.right = n.left + shift, n.right + shift
                if nodes[at].rows:
                    found[0].rows, found[0].g, found[0].h = nodes[at].rows, nodes[at].g, nodes[at].h
                nodes[at] = found[0]
                nodes += found[1:]
                continue
            if not nodes[at].rows:
                n, g, h = found[0]
                nodes[at] = Node(int(n), float(g), float(h))
            sides = _divide(nodes[at], found)
            if sides:
                nodes[at].left, nodes[at].right = len(nodes), len(nodes) + 1
                nodes += sides
        wanted = [c for at in _best_first(nodes, s) if nodes[at].gain >= least for c in (nodes[at].left, nodes[at].right)
                  if not nodes[c].searched and nodes[c].rows >= 2 * s.min_rows_per_leaf]
    return nodes


def _divided_rows(sums: np.ndarray, parts: list[Rows], columns: np.ndarray, scale: float, s: BoostingSettings, least: float) -> Tree:
    """A leaf divided by the task that has all its rows. Only the smaller side of a split is added up; the other is what remains."""
    bins, g, h = (np.concatenate(p, axis=-1) for p in zip(*parts))
    own, rows, known = np.arange(len(columns)), {0: np.arange(len(g))}, {0: sums}

    def summed(part: np.ndarray) -> np.ndarray:
        total = np.zeros((3, len(own), s.bins), np.int64)
        _add(total, np.zeros(len(part), np.int64), bins[:, part], g[part], h[part], s)
        return total

    def search(nodes: Tree, wanted: list[int]) -> list[Split]:
        for at, node in enumerate(nodes):
            if node.left in wanted or node.right in wanted:
                low = bins[node.feature][rows[at]] <= node.bin
                rows[node.left], rows[node.right] = rows[at][low], rows[at][~low]
                less, more = sorted((node.left, node.right), key=lambda side: len(rows[side]))
                known[less] = summed(rows[less])
                known[more] = known[at] - known[less]
        return [_search(known[at], own, scale, s) for at in wanted]

    nodes = _divided(Node(0, 0.0, 0.0), search, s, least)
    for n in nodes:
        if n.feature >= 0:
            n.feature = int(columns[n.feature])
    return nodes


#: The splits that lead to a node: feature, bin, and whether it lies on the low side.
Way = tuple[tuple[int, int, bool], ...]


def _ways(nodes: Tree) -> dict[int, Way]:
    """The way to each node, parents first."""
    ways: dict[int, Way] = {0: ()}
    order = [0]
    for at in order:
        n = nodes[at]
        if n.left >= 0:
            ways[n.left], ways[n.right] = (ways[at] + ((n.feature, n.bin, low),) for low in (True, False))
            order += n.left, n.right
    return ways


#: A pass looks no further ahead once its tree has so many nodes.
MOST_NODES = 100


class Outlook:
    """Foresees the splits of large leaves from earlier trees, as these change little from tree to tree.

    A pass can then search the leaves below a split before it is known to be the
    best. What was found below a split that turns out not to be the best is not used.
    """

    def __init__(self) -> None:
        #: By the sides of earlier splits on which a leaf lies, then by feature: gain, bin and share of rows on the low side.
        self.splits: dict[frozenset[tuple[int, bool]], dict[int, tuple[float, int, float]]] = {}
        self.least = 0.0  # gain that a split will probably need to be among the best

    @staticmethod
    def _place(way: Way) -> frozenset[tuple[int, bool]]:
        return frozenset((feature, low) for feature, _, low in way)

    def learn(self, nodes: Tree, columns: np.ndarray) -> None:
        for at, way in _ways(nodes).items():
            n = nodes[at]
            if n.left >= 0 and n.rows > LEAF_ROWS:
                splits = self.splits.setdefault(self._place(way), {})
                for feature in splits.keys() & set(columns.tolist()):  # no better than the one chosen
                    gain, *rest = splits[feature]
                    splits[feature] = (min(gain, n.gain * (1 - 1e-6)), *rest)
                splits[n.feature] = n.gain, n.bin, nodes[n.left].rows / n.rows

    def extended(self, nodes: Tree, wanted: list[int], rows: int, columns: np.ndarray) -> tuple[Tree, dict[int, Way], list[int], list[int]]:
        """The tree with foreseen splits below the wanted leaves, the way to each node,
        the leaves that are small enough for one task, and all other nodes to search."""
        nodes, small, large = [replace(n) for n in nodes], [], []
        ways, order = _ways(nodes), list(wanted)
        for at in order:
            if (nodes[at].rows or rows) <= LEAF_ROWS:
                small.append(at)
                continue
            large.append(at)
            likely = max(((gain, k, cut, share) for k, (gain, cut, share) in self.splits.get(self._place(ways[at]), {}).items() if k in columns),
                         default=None)
            if likely and len(nodes) < MOST_NODES:
                _, feature, cut, share = likely
                sides, n = (len(nodes), len(nodes) + 1), nodes[at].rows or rows
                for side, low, part in zip(sides, (True, False), (share, 1 - share)):
                    ways[side] = ways[at] + ((feature, cut, low),)
                    nodes.append(Node(max(1, round(n * part)), 0.0, 0.0))
                nodes[at] = replace(nodes[at], feature=feature, bin=cut, left=sides[0], right=sides[1])
                order += sides
        return nodes, ways, sorted(small, key=lambda at: -nodes[at].rows), large


def _grow(blocks: RDD, number: int, rows: int, features: int, scale: float, s: BoostingSettings, outlook: Outlook) -> Tree:
    """One tree on a sample of ``rows`` rows."""
    rng = np.random.default_rng([s.seed, number])
    columns = np.sort(rng.permutation(features)[:max(1, round(s.feature_fraction * features))])
    known: dict[Way, Split | Tree] = {}

    def run(nodes: Tree, wanted: list[int]) -> None:
        """One pass over all rows."""
        trial, ways, small, large = outlook.extended(nodes, wanted, rows, columns)
        leaves = small + [at for at in large if trial[at].left < 0]
        slots = np.full(len(trial), -1)
        slots[leaves] = np.arange(len(leaves))
        least = outlook.least if len(trial) > 1 else 0.0
        below = np.array([[ways[leaf][:len(ways[at])] == ways[at] for leaf in leaves] for at in small + large])
        job = _gathered(number, _arrays(trial, s), slots, len(small), below, columns, scale, s)

        def found(node: tuple[int, Gathered]) -> tuple[int, Split | Tree]:
            place, (sums, parts) = node
            return place, _search(sums, columns, scale, s) if parts is None else _divided_rows(sums, parts, columns, scale, s, least)

        results = blocks.mapPartitions(job).reduceByKey(_merged, min(len(below), cores)).map(found).collectAsMap()
        known.update((ways[at], results[place]) for place, at in enumerate(small + large))

    def search(nodes: Tree, wanted: list[int]) -> list[Split | Tree | None]:
        ways = _ways(nodes)
        if not any(ways[at] in known for at in wanted):
            run(nodes, wanted)
        return [known.get(ways[at]) for at in wanted]

    cores = blocks.context.defaultParallelism
    nodes = _divided(Node(0, 0.0, 0.0), search, s)
    outlook.learn(nodes, columns)
    # Keep what is really split, numbered from the root.
    split = set(_best_first(nodes, s))
    outlook.least = 0.7 * min(nodes[at].gain for at in split) if len(split) == s.leaves - 1 else 0.0
    order, place = [0], {0: 0}
    for at in order:
        if at in split:
            n, low, high = nodes[at], nodes[nodes[at].left], nodes[nodes[at].right]
            high.g, high.h = n.g - low.g, n.h - low.h  # the same, to the last digit, wherever it was worked out
            for child in (n.left, n.right):
                place[child] = len(order)
                order.append(child)
    return [Node(n.rows, n.g, n.h, n.gain, n.feature, n.bin, place[n.left], place[n.right]) if at in split else Node(n.rows, n.g, n.h)
            for at in order for n in [nodes[at]]]


#: Margins are counted in so many equal bins up to this size, for the AUC of each round.
CURVE_BINS, CURVE_MARGIN = 4000, 8.0


def _curve(table: DataFrame, added: list, features: int) -> tuple[list[float], list[float]]:
    """AUC after each added tree on the fitted and on the held-out rows."""
    shape = (len(added), 2, 2, CURVE_BINS)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(added), math.prod(shape[1:])), np.int64)
        for batch in batches:
            bins, margin = _bins(batch, features), batch.column("margin").to_numpy()
            held_out, label = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("held_out", "label"))
            for k, arrays in enumerate(added):
                margin = margin + arrays[4][_leaves(bins, arrays)]
                place = np.clip((margin / CURVE_MARGIN + 1) * CURVE_BINS / 2, 0, CURVE_BINS - 1).astype(np.int64)
                counts[k] += np.bincount((held_out * 2 + label) * CURVE_BINS + place, minlength=counts.shape[1])
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at])], names=["cell", "n"])

    found = table.mapInArrow(counted, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(math.prod(shape))
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    zeros, ones = counts.reshape(shape).transpose(2, 1, 0, 3)
    pairs = zeros.sum(axis=2) * ones.sum(axis=2)
    won = (ones * (np.cumsum(zeros, axis=2) - zeros / 2)).sum(axis=2)
    fitted, held_out = np.where(pairs > 0, won / np.maximum(pairs, 1), 0.5).tolist()
    return fitted, held_out


def best_round(scores: Sequence[float], patience: int) -> tuple[int, int | None]:
    """(best round, stop round or None) for a validation AUC curve, rounds
    1-based: the best is the first round reaching the highest AUC so far
    (strict gains); the stop is the first round ``patience`` rounds after it
    without a gain."""
    best, best_score = 1, -math.inf
    for i, score in enumerate(scores, start=1):
        if score > best_score:
            best, best_score = i, score
        elif i - best >= patience:
            return best, i
    return best, None


def _prepared(cuts: list[np.ndarray], start: float):
    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(3).flatten().to_numpy().reshape(-1, len(cuts))
            bins = np.stack([np.searchsorted(c, x[:, k]) for k, c in enumerate(cuts)], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([b.tobytes() for b in bins], pa.binary()), pa.array(np.full(len(x), start))],
                names=["row_id", "label", "held_out", "bins", "margin"])

    return prepared


def _added(added: list, features: int):
    def with_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, margin = _bins(batch, features), batch.column("margin").to_numpy()
            for arrays in added:
                margin = margin + arrays[4][_leaves(bins, arrays)]
            yield batch.set_column(4, "margin", pa.array(margin))

    return with_trees


def fit_trees(train: DataFrame, features: Sequence[str], s: BoostingSettings) -> tuple[list[tuple], list[tuple[int, float, float]], int]:
    """Trees up to the best round as rows of ``TREE_SCHEMA``, the curve (round, training AUC, validation AUC), and the best round.

    ``train`` has row_id, label (0 or 1) and the features, without nulls. Tree 0
    holds the log-odds that rows start from.
    """
    held_out = F.pmod(F.xxhash64(F.lit(s.seed + 1), "row_id"), F.lit(1000)) < int(1000 * s.validation_fraction)
    rows = train.select("row_id", F.col("label").cast("double"), held_out.alias("held_out"),
                        F.array(*[F.col(f).cast("double") for f in features]).alias("x"))
    fitted = rows.where("not held_out").agg(F.count("*"), F.sum("label")).first()
    if not fitted[0] or fitted[1] in (0, fitted[0]):
        raise ValueError("boosted trees need training rows of both classes")
    start = math.log(fitted[1] / (fitted[0] - fitted[1]))
    scale = 2.0 ** min(40, 61 - math.ceil(math.log2(fitted[0] + 1)))  # sums of all rows fit 64 bits
    quantiles = train.select(*[F.col(f).cast("double") for f in features]).approxQuantile(
        list(features), [k / s.bins for k in range(1, s.bins)], 0.1 / s.bins)
    cuts = [np.unique(q) for q in quantiles]
    prepared = rows.mapInArrow(_prepared(cuts, start), "row_id bigint, label double, held_out boolean, bins binary, margin double")
    table = materialized(prepared.repartition(_tasks(fitted[0], train.sparkSession.sparkContext.defaultParallelism), "row_id"))

    outlook = Outlook()
    trees: list[Tree] = []
    curve: list[tuple[float, float]] = []
    while True:
        added: list = []
        before, blocks = None, _blocks(table, len(features))
        for _ in range(min(s.rounds_per_block, s.max_rounds - len(trees))):
            trees.append(_grow(blocks, len(trees) + 1, fitted[0], len(features), scale, s, outlook))
            added.append(_arrays(trees[-1], s))
            if before:
                before.unpersist()
            before, blocks = blocks, _with_tree(blocks, added[-1])
        before.unpersist()
        curve += zip(*_curve(table, added, len(features)))
        best, stop = best_round([v for _, v in curve], s.patience)
        if stop or len(trees) >= s.max_rounds:
            break
        table = materialized(table.mapInArrow(_added(added, len(features)), table.schema))

    out = [(0, 0, None, None, None, None, None, None, None, None, start)]
    for number, tree in enumerate(trees[:best], start=1):
        for at, n in enumerate(tree):
            inner = n.left >= 0
            split = (n.left, n.right, features[n.feature], float(cuts[n.feature][n.bin])) if inner else (None,) * 4
            out.append((number, at, *split, n.rows, n.g, n.h, n.gain if inner else None, None if inner else leaf_value(n, s)))
    return out, [(k + 1, t, v) for k, (t, v) in enumerate(curve[:stop])], best


def probability(trees: Sequence[tuple], features: Sequence[str]) -> Column:
    """The probability of label 1 by trees in the layout of ``TREE_SCHEMA``."""
    place = {f: k for k, f in enumerate(features)}
    size = np.bincount([t[0] for t in trees])
    offset = np.cumsum(size) - size
    order = sorted(trees, key=lambda t: (t[0], t[1]))
    left, right = (np.array([-1 if t[k] is None else t[k] + offset[t[0]] for t in order]) for k in (2, 3))
    feature, cut, value = (np.array([d if t[k] is None else f(t[k]) for t in order])
                           for k, d, f in ((4, 0, place.get), (5, 0.0, float), (10, 0.0, float)))

    @F.arrow_udf("double")
    def scored(rows: pa.Array) -> pa.Array:
        x = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(features))
        total = np.zeros(len(x))
        for root in offset:
            at, going = np.full(len(x), root), np.arange(len(x))
            while len(going := going[left[at[going]] >= 0]):
                node = at[going]
                at[going] = np.where(x[going, feature[node]] <= cut[node], left[node], right[node])
            total += value[at]
        return pa.array(1 / (1 + np.exp(-total)))

    return scored(F.array(*[F.col(f).cast("double") for f in features]))
