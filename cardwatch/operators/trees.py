"""Forests and boosted trees for two classes, learned from binned rows that stay where they are.

Every input is cut into at most ``BINS`` ranges once.  Trees then grow level by level: tasks
sum labels per node, input and range over their own rows, and the best split of a node follows
from the totals.  All trees of a forest grow together, in one shuffle per level.  Boosted trees
depend on each other, so each of their levels is a job that returns totals only.  A job costs the
same for few rows as for many: up to ``BOOSTED_ROWS_IN_ONE_TASK`` rows, one task grows all their
boosted trees.

Draws depend on the seed, the tree and the place of a row in its partition, and totals don't
depend on the order of summing, so equal partitions give equal models on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 32
BLOCK_ROWS = 50_000
#: Values that stand for an input's distribution within one partition.
SUMMARY_VALUES = 1000
#: More boosted rows than this are spread over tasks, where each level of a tree is a job.
BOOSTED_ROWS_IN_ONE_TASK = 400_000
#: A level of a boosted tree is a short job: more tasks than one per so many rows cost more than they save.
BOOSTED_ROWS_PER_TASK = 50_000
#: Boosted rows are derived anew from the binned ones after so many rounds, which bounds their lineage.
ROUNDS_PER_BASE = 25
#: More partial totals than this are summed on executors first.
MOST_TOTALS_AT_ONCE = 32
#: Counts of both classes share one sum within a partition: the second class counts in units of this.
PAIR = 2.0 ** 26
#: Added to the curvature of boosted nodes, so that small ones get small values.
RIDGE = 1.0
#: Slopes and curvatures are multiples of 1 / GRAIN, so that their sums are exact in any order.
GRAIN = 2.0 ** 20

_POISSON = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]) * 65536,
                           np.arange(65536), "right").astype(np.uint8)


@dataclass(frozen=True)
class Growth:
    """How trees grow: their depth, smallest leaf, inputs per split, class weights and seed.

    The size of a leaf is its number of rows in a forest, and the curvature of the loss over its
    weighted rows in boosted trees.
    """
    depth: int
    min_size: int
    inputs: int
    class_weights: tuple[float, float]
    seed: int


class Tree:
    """A tree of full depth; a node that isn't split sends all its rows to the left."""

    def __init__(self, depth: int):
        self.depth = depth
        self.feature = np.zeros(2 ** depth - 1, np.int64)
        self.cut = np.full(2 ** depth - 1, 255, np.uint8)
        self.gain = np.zeros(2 ** depth - 1)
        self.value = np.zeros(2 ** depth)
        self.open = np.zeros(1, np.int64)  # nodes of the current level that may be split

    def nodes(self, bins: np.ndarray, level: int, rows: np.ndarray, start: int = 0,
              at: np.ndarray | None = None) -> np.ndarray:
        """The node of each row within ``level``; ``bins`` has one line per input.

        Rows whose nodes ``at`` of the level ``start`` are known go on from there.
        """
        at = np.zeros(len(rows), np.int64) if at is None else at
        for above in range(start, level):
            at = self.below(bins, above, rows, at)
        return at

    def below(self, bins: np.ndarray, level: int, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The children that rows at the nodes ``at`` of ``level`` go to."""
        nodes = slice(2 ** level - 1, 2 ** (level + 1) - 1)
        start = self.feature[nodes] * bins.shape[1]
        return 2 * at + (bins.ravel().take(start.take(at) + rows) > self.cut[nodes].take(at))

    def split(self, level: int, found: dict[str, np.ndarray], min_size: int) -> None:
        """Split the open nodes where that gains something; their larger children are open next."""
        span = 2 ** (self.depth - level)
        if level == 0:
            self.value[:] = found["value"][0]
        good = found["gain"] > 1e-9
        nodes, sizes = self.open[good], found["sizes"][good]
        self.feature[nodes + 2 ** level - 1] = found["feature"][good]
        self.cut[nodes + 2 ** level - 1] = found["cut"][good]
        self.gain[nodes + 2 ** level - 1] = found["gain"][good]
        self.parents, self.second_smaller = np.flatnonzero(good), sizes[:, 1] < sizes[:, 0]
        self.pairs = 2 * nodes[:, None] + np.arange(2)
        children = self.pairs.ravel()
        values = self.value.reshape(-1, span // 2)
        values[children] = found["values"][good].reshape(-1, 1)
        self.open = children[sizes.ravel() >= 2 * min_size]


def _drawn_inputs(growth: Growth, tree: int, level: int, nodes: int, width: int) -> np.ndarray:
    """The inputs that each node may be split by."""
    order = np.random.default_rng([growth.seed, tree, level]).random((nodes, width)).argsort(axis=1)
    return order[:, :growth.inputs]


def _best_splits(sizes: np.ndarray, weights: np.ndarray, slopes: np.ndarray, inputs: np.ndarray, growth: Growth,
                 ridge: float = 0.0) -> dict[str, np.ndarray]:
    """The split of each node that lowers the loss most, with children of at least the smallest size.

    All totals are given by node, drawn input and bin.  A child's value is its slope by its weight.
    """
    left_size, left_weight, left_slope = (x.cumsum(axis=2, dtype=np.float64) for x in (sizes, weights, slopes))
    size, weight, slope = left_size[..., -1:], left_weight[..., -1:], left_slope[..., -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left_slope ** 2 / (left_weight + ridge) + (slope - left_slope) ** 2 / (weight - left_weight + ridge)
                - slope ** 2 / (weight + ridge))
        gain[(left_size < growth.min_size) | (size - left_size < growth.min_size)] = 0
        best = gain.reshape(len(gain), -1).argmax(axis=1)
        node, column, cut = np.arange(len(gain)), best // BINS, best % BINS
        of, whole = (node, column, cut), (node, column, 0)
        left = left_slope[of] / (left_weight[of] + ridge)
        right = (slope[whole] - left_slope[of]) / (weight[whole] - left_weight[of] + ridge)
        value = slope[whole] / (weight[whole] + ridge)
    return {"feature": inputs[node, column], "cut": cut, "gain": gain[of], "value": value,
            "values": np.stack([left, right], axis=1),
            "sizes": np.stack([left_size[of], size[whole] - left_size[of]], axis=1)}


def _by_class(sums: np.ndarray) -> np.ndarray:
    """Take counts of both classes apart that were summed as one."""
    positive = np.floor(sums / PAIR)
    return np.stack([sums - positive * PAIR, positive]).astype(np.int32)


# Binning

def _columns(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Labels, and one line of values per input."""
    labels, lines = [np.zeros(0, np.uint8)], []
    for batch in batches:
        values = batch.column(1)
        if batch.num_rows:
            labels.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.uint8))
            lines.append(values.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).T)
    return np.concatenate(labels), np.concatenate(lines, axis=1) if lines else np.zeros((0, 0))


def _thinned(values: np.ndarray, counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``most`` of the sorted values, each counting for the ones before it too."""
    if len(values) <= most:
        return values, counts
    upto = counts.cumsum()
    kept = np.unique(np.searchsorted(upto, upto[-1] * np.arange(1, most + 1) / most))
    return values[kept], np.diff(upto[kept], prepend=0)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for feature, line in enumerate(_columns(batches)[1]):
        values, counts = _thinned(*np.unique(line, return_counts=True), SUMMARY_VALUES)
        yield pa.record_batch({"feature": pa.array([feature], pa.int32()), "x": pa.array([values]),
                               "n": pa.array([counts.astype(np.int64)])})


def _cuts(rows: DataFrame) -> tuple[list[np.ndarray], int]:
    """Per input the values that end its ranges, which hold about equally many rows; and the number of rows."""
    parts: dict[int, list] = {}
    for feature, x, n in rows.mapInArrow(_summaries, "feature int, x array<double>, n array<long>").collect():
        parts.setdefault(feature, []).append((np.array(x), np.array(n)))
    cuts = []
    for feature in sorted(parts):
        values, place = np.unique(np.concatenate([x for x, _ in parts[feature]]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([n for _, n in parts[feature]])).astype(np.int64)
        ends = np.searchsorted(values, _thinned(values, counts, BINS)[0])
        ends = ends[ends < len(values) - 1]
        cuts.append((values[ends] + values[ends + 1]) / 2)
    return cuts, int(counts.sum())


def _binned(lines: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(cut, line).astype(np.uint8) for cut, line in zip(cuts, lines)])


@dataclass
class Block:
    """Binned rows with their labels; boosting adds margins, the loss around them and the rows drawn for a round.

    ``parts`` has the partition, the place in it and the number of rows that share a random draw.
    """
    parts: list[tuple[int, int, int]]
    bins: np.ndarray
    label: np.ndarray
    margin: np.ndarray | None = None
    slope: np.ndarray | None = None
    curvature: np.ndarray | None = None
    drawn: np.ndarray | None = None

    def draws(self, seed: int, number: int, draw: Callable[[np.random.Generator, int], np.ndarray]) -> np.ndarray:
        """What ``draw`` gives for the rows and the tree ``number``."""
        return np.concatenate([draw(np.random.default_rng([seed, number, partition, place]), size)
                               for partition, place, size in self.parts])


def _blocks(rows: DataFrame, cuts: list[np.ndarray]) -> RDD:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, lines = _columns(batches)
        for start in range(0, len(labels), BLOCK_ROWS):
            part = slice(start, start + BLOCK_ROWS)
            yield pa.record_batch({"label": [labels[part].tobytes()],
                                   "bins": [_binned(lines[:, part], cuts).tobytes()]})

    def opened(partition: int, parts: Iterator) -> Iterator[Block]:
        for i, (label, bins) in enumerate(parts):
            yield Block([(partition, i, len(label))], np.frombuffer(bins, np.uint8).reshape(len(cuts), -1),
                        np.frombuffer(label, np.uint8))

    return rows.mapInArrow(packed, "label binary, bins binary").rdd.mapPartitionsWithIndex(opened)


# Forests

def _forest_totals(blocks: list[Block], trees: list[Tree], level: int,
                   growth: Growth) -> Iterator[tuple[int, np.ndarray]]:
    """Per tree with open nodes the drawn rows by class, node, drawn input and bin."""
    for number, tree in enumerate(trees):
        if not len(tree.open) or not blocks:
            continue
        inputs = _drawn_inputs(growth, number, level, len(tree.open), len(blocks[0].bins))
        place = np.full(2 ** level, -1)
        place[tree.open] = np.arange(len(tree.open))
        sums = np.zeros((inputs.shape[1], len(inputs) * BINS))
        for block in blocks:
            width = len(block.label)
            copies = _POISSON[block.draws(growth.seed, number, lambda r, size: r.integers(0, 65536, size, np.uint16))]
            rows = np.flatnonzero(copies)
            node = place[tree.nodes(block.bins, level, rows)]
            if len(tree.open) < 2 ** level:
                rows, node = rows[node >= 0], node[node >= 0]
            counted = copies.take(rows) * np.where(block.label, PAIR, 1.0).take(rows)
            flat, first = block.bins.ravel(), node * BINS
            for column, start in enumerate(inputs.T * width):
                cell = first + flat.take(start.take(node) + rows)
                sums[column] += np.bincount(cell, counted, sums.shape[1])
        yield number, _by_class(sums).reshape(2, -1, len(inputs), BINS).swapaxes(1, 2)


def _grow_forest(blocks: RDD, size: int, width: int, growth: Growth) -> list[Tree]:
    context, trees = blocks.context, [Tree(growth.depth) for _ in range(size)]
    for level in range(growth.depth):
        grown = context.broadcast(trees)

        def best(item: tuple[int, np.ndarray]) -> tuple[int, dict[str, np.ndarray]]:
            number, counts = item
            inputs = _drawn_inputs(growth, number, level, counts.shape[1], width)
            negative, positive = (n * weight for n, weight in zip(counts, growth.class_weights))
            return number, _best_splits(counts.sum(axis=0), negative + positive, positive, inputs, growth)

        found = (blocks.mapPartitions(lambda part: _forest_totals(list(part), grown.value, level, growth))
                 .reduceByKey(np.add, blocks.getNumPartitions()).map(best).collect())
        for number, splits in found:
            trees[number].split(level, splits, growth.min_size)
        grown.destroy()
        if not any(len(tree.open) for tree in trees):
            break
    return trees


# Boosted trees

def _margin(block: Block, trees: list[Tree], step: float) -> np.ndarray:
    """The margins of the rows with ``trees`` added."""
    margin = np.zeros(len(block.label)) if block.margin is None else block.margin
    rows = np.arange(len(margin))
    for tree in trees:
        margin = margin + step * tree.value[tree.nodes(block.bins, tree.depth, rows)]
    return margin


def _advanced(block: Block, margin: np.ndarray, number: int, growth: Growth, share: float) -> Block:
    """The block before round ``number``, with the logistic loss around its new margins and the rows drawn."""
    expected = 1 / (1 + np.exp(-margin))
    weight = np.where(block.label, *growth.class_weights[::-1]) * GRAIN
    slope = np.round(weight * (block.label - expected)) / GRAIN
    curvature = np.round(weight * expected * (1 - expected)) / GRAIN
    drawn = block.draws(growth.seed, number, lambda r, size: r.random(size, np.float32)) < share
    return replace(block, margin=margin, slope=slope, curvature=curvature, drawn=drawn)


def _in_pairs(bins: np.ndarray) -> np.ndarray:
    """Two inputs to a line: the bins of both as one number."""
    pairs = bins[::2] * np.uint16(BINS)
    pairs[:len(bins) // 2] += bins[1::2]
    return pairs


def _by_bin(pairs: np.ndarray, node: np.ndarray, nodes: int, weights: tuple[np.ndarray, ...]) -> np.ndarray:
    """Each of ``weights`` summed by input, node and bin."""
    found = []
    if len(node) < nodes * BINS ** 2 // 4:
        first, size = node * BINS, nodes * BINS
        for line in pairs:
            for cell in (first + line // BINS, first + line % BINS):
                found.append([np.bincount(cell, w, size).reshape(nodes, BINS) for w in weights])
        return np.array(found).swapaxes(0, 1)
    # With rows enough, both inputs of a pair are summed at once.
    first, size = node * BINS ** 2, nodes * BINS ** 2
    for line in pairs:
        cell = first + line
        both = np.array([np.bincount(cell, w, size) for w in weights]).reshape(len(weights), nodes, BINS, BINS)
        found += [both.sum(axis=3), both.sum(axis=2)]
    return np.stack(found, axis=1)


def _boosted_totals(parts: Iterable[tuple[Block, np.ndarray, np.ndarray]], level: int,
                    nodes: np.ndarray) -> np.ndarray | None:
    """Curvatures and slopes of the drawn rows by node, input and bin.

    ``parts`` has the blocks, their bins in pairs, and the nodes that all their rows are at.
    """
    place = np.full(2 ** level, -1)
    place[nodes] = np.arange(len(nodes))
    found = []
    for block, pairs, at in parts:
        node = place.take(at)
        rows = np.flatnonzero((node >= 0) & block.drawn)
        found.append((pairs.take(rows, axis=1), node.take(rows), block.curvature.take(rows), block.slope.take(rows)))
        width = len(block.bins)
    if not found:
        return None
    pairs, node, curvature, slope = (np.concatenate(x, axis=-1) for x in zip(*found))
    return _by_bin(pairs, node, len(nodes), (curvature, slope))[:, :width].swapaxes(1, 2)


def _sum(a: np.ndarray | None, b: np.ndarray | None) -> np.ndarray | None:
    """Add the totals of two partitions; one without rows has none."""
    return b if a is None else a if b is None else a + b


class _Here:
    """Boosted rows of one partition, within its task."""

    def __init__(self, blocks: list[Block], growth: Growth, step: float, share: float):
        self.settings, self.step = (growth, share), step
        block = Block([part for b in blocks for part in b.parts], np.concatenate([b.bins for b in blocks], axis=1),
                      np.concatenate([b.label for b in blocks]))
        self.pairs, self.rows = _in_pairs(block.bins), np.arange(len(block.label))
        self.block = _advanced(block, _margin(block, [], step), 0, *self.settings)

    def totals(self, tree: Tree, level: int, nodes: np.ndarray) -> np.ndarray:
        known = (level - 1, self.at) if level else ()
        self.level, self.at = level, tree.nodes(self.block.bins, level, self.rows, *known)
        return _boosted_totals([(self.block, self.pairs, self.at)], level, nodes)

    def advance(self, trees: list[Tree]) -> None:
        leaves = trees[-1].nodes(self.block.bins, trees[-1].depth, self.rows, self.level, self.at)
        margin = self.block.margin + self.step * trees[-1].value[leaves]
        self.block = _advanced(self.block, margin, len(trees), *self.settings)


class _Spread:
    """Boosted rows of many partitions, kept on the executors from round to round."""

    def __init__(self, blocks: RDD, growth: Growth, step: float, share: float):
        self.settings, self.step, self.base = (growth, share), step, blocks
        self.blocks, self.before = self._after(blocks, [], 0), None

    def _after(self, blocks: RDD, trees: list[Tree], number: int) -> RDD:
        settings, step = self.settings, self.step
        if len(trees) < 2:
            after = blocks.map(lambda b: _advanced(b, _margin(b, trees, step), number, *settings))
        else:
            grown = blocks.context.broadcast(trees)
            after = blocks.map(lambda b: _advanced(b, _margin(b, grown.value, step), number, *settings))
        return after.persist(StorageLevel.MEMORY_AND_DISK)

    def totals(self, tree: Tree, level: int, nodes: np.ndarray) -> np.ndarray:
        def summed(part: Iterator[Block]) -> list[np.ndarray | None]:
            return [_boosted_totals(((b, _in_pairs(b.bins), tree.nodes(b.bins, level, np.arange(len(b.label))))
                                     for b in part), level, nodes)]

        parts = self.blocks.mapPartitions(summed)
        if parts.getNumPartitions() > MOST_TOTALS_AT_ONCE:
            return parts.treeReduce(_sum)
        return reduce(_sum, parts.collect())

    def advance(self, trees: list[Tree]) -> None:
        if self.before is not None:
            self.before.unpersist()
        self.before = self.blocks  # the next round's rows are made from these when first read
        if len(trees) % ROUNDS_PER_BASE:
            self.blocks = self._after(self.blocks, trees[-1:], len(trees))
        else:
            self.blocks = self._after(self.base, trees, len(trees))

    def release(self) -> None:
        for blocks in (self.before, self.blocks):
            if blocks is not None:
                blocks.unpersist()


def _open_totals(rows: _Here | _Spread, tree: Tree, level: int, above: np.ndarray | None) -> np.ndarray:
    """The totals of all open nodes; only the smaller child of a node is summed, the other is the rest."""
    if above is None:
        return rows.totals(tree, level, tree.open)
    used = np.isin(tree.pairs, tree.open).any(axis=1)
    pairs, second = tree.pairs[used], tree.second_smaller[used]
    summed = rows.totals(tree, level, np.where(second, pairs[:, 1], pairs[:, 0]))
    rest = above[:, tree.parents[used]] - summed
    swap = second[:, None, None]
    both = np.stack([np.where(swap, rest, summed), np.where(swap, summed, rest)], axis=2)
    return both.reshape(2, -1, *summed.shape[2:])[:, np.searchsorted(pairs.ravel(), tree.open)]


def _boost(rows: _Here | _Spread, size: int, width: int, growth: Growth) -> list[Tree]:
    trees: list[Tree] = []
    for number in range(size):
        if number:
            rows.advance(trees)
        tree, totals = Tree(growth.depth), None
        for level in range(growth.depth):
            totals = _open_totals(rows, tree, level, totals)
            inputs = _drawn_inputs(growth, number, level, len(tree.open), width)
            curvature, slope = totals[:, np.arange(len(inputs))[:, None], inputs]
            tree.split(level, _best_splits(curvature, curvature, slope, inputs, growth, RIDGE), growth.min_size)
            if not len(tree.open):
                break
        trees.append(tree)
    return trees


def _grow_boosted(blocks: RDD, count: int, size: int, step: float, share: float, width: int,
                  growth: Growth) -> list[Tree]:
    blocks.count()  # rows are binned in all their partitions, before fewer tasks share them
    if count <= BOOSTED_ROWS_IN_ONE_TASK:
        return blocks.coalesce(1).mapPartitions(
            lambda part: _boost(_Here(list(part), growth, step, share), size, width, growth)).collect()
    tasks = min(blocks.context.defaultParallelism, -(-count // BOOSTED_ROWS_PER_TASK))
    rows = _Spread(blocks.coalesce(max(2, tasks)), growth, step, share)
    try:
        return _boost(rows, size, width, growth)
    finally:
        rows.release()


# Models

@dataclass
class TreeModel:
    """Fitted trees; boosted ones add up to a margin, those of a forest vote with class shares."""
    boosted: bool
    step: float
    cuts: list[np.ndarray]
    trees: list[Tree]

    def probabilities(self, lines: np.ndarray, sizes: list[int]) -> np.ndarray:
        """The probability of the second class under the first trees, one line per size."""
        found = np.zeros((len(sizes), lines.shape[1]))
        for start in range(0, lines.shape[1], BLOCK_ROWS):
            part = slice(start, start + BLOCK_ROWS)
            bins = _binned(lines[:, part], self.cuts)
            rows, total = np.arange(bins.shape[1]), np.zeros(bins.shape[1])
            for number, tree in enumerate(self.trees, 1):
                total += self.step * tree.value[tree.nodes(bins, tree.depth, rows)]
                for at in (i for i, size in enumerate(sizes) if size == number):
                    found[at, part] = 1 / (1 + np.exp(-total)) if self.boosted else total / number
        return found

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per tree."""
        rows = pa.table({
            "tree": pa.array(range(len(self.trees)), pa.int32()), "boosted": [self.boosted] * len(self.trees),
            "step": [self.step] * len(self.trees), "depth": pa.array([t.depth for t in self.trees], pa.int32()),
            **{name: pa.array([getattr(t, name) for t in self.trees]) for name in ("feature", "value", "gain")},
            "cut": pa.array([t.cut.astype(np.int16) for t in self.trees]),
            "bin_ends": pa.array([self.cuts] * len(self.trees), pa.list_(pa.list_(pa.float64())))})
        spark.createDataFrame(rows).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        rows = spark.read.parquet(path).orderBy("tree").collect()
        trees = []
        for row in rows:
            tree = Tree(row["depth"])
            tree.feature, tree.cut = np.array(row["feature"]), np.array(row["cut"], np.uint8)
            tree.value, tree.gain = np.array(row["value"]), np.array(row["gain"])
            trees.append(tree)
        return cls(rows[0]["boosted"], rows[0]["step"],
                   [np.array(ends, float) for ends in rows[0]["bin_ends"]], trees)

    def importances(self) -> np.ndarray:
        """How much the splits by each input lower the variance; trees of a forest count alike."""
        gains = np.stack([np.bincount(t.feature, t.gain, len(self.cuts)) for t in self.trees])
        if not self.boosted:
            gains /= np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
        return gains.sum(axis=0)

    def scores(self, spark: SparkSession, features: str, sizes: list[int]) -> Column:
        """Array column with the probability of the second class under the first trees, per size."""
        model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("array<double>")
        def scored(values: pa.Array) -> pa.Array:
            lines = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1).T
            found = model.value.probabilities(lines, sizes) if len(values) else np.zeros((len(sizes), 0))
            ends = np.arange(len(values) + 1, dtype=np.int32) * len(sizes)
            return pa.ListArray.from_arrays(ends, found.T.ravel())

        return scored(vector_to_array(features))


def fit_trees(rows: DataFrame, label: str, features: str, growth: Growth, size: int,
              step: float | None = None, share: float = 1.0) -> TreeModel:
    """Learn ``size`` trees from a 0/1 label and a feature vector: boosted by ``step``, else a forest.

    A boosted tree sees ``share`` of the rows, a tree of a forest draws them with replacement.
    """
    values = rows.select(F.col(label).cast("int"), vector_to_array(features))
    cuts, count = _cuts(values)
    blocks = _blocks(values, cuts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        trees = (_grow_forest(blocks, size, len(cuts), growth) if step is None
                 else _grow_boosted(blocks, count, size, step, share, len(cuts), growth))
    finally:
        blocks.unpersist()
    return TreeModel(step is not None, step or 1.0, cuts, trees)
