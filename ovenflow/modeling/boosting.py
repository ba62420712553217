"""Gradient-boosted regression trees, grown for many training sets at once.

A backtest fits the same kind of model to every fold and feature set.  These fits
share their rows, so they are grown side by side: one pass over the rows per tree level
sums the residuals of every fit by node, feature and bin, and the executors pick the
splits from the sums.  The number of passes is that of a single fit, and only the
splits reach the driver.

The passes are plain partition jobs on blocks of binned rows, because planning a query
for each of some thousand short passes would take longer than the passes themselves.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenflow.modeling.folds import INDEX
from ovenflow.modeling.util import summed

#: Residuals are summed as whole multiples of this, so the order of tasks can't change a split.
RESIDUAL_STEP = 2.0**-20
#: Rows that one task works on, and rows from which the bins are taken at most.
TASK_ROWS = 50_000
BIN_ROWS = 20_000
#: A bin number that no row exceeds: every row of an unsplit node goes left.
NO_SPLIT = 255


@dataclass(frozen=True)
class TrainingSet:
    """Features, and the rows to learn from: those before a row number with a label within bounds."""

    features: tuple[str, ...]
    rows_before: int
    lower: float = -math.inf
    upper: float = math.inf


@dataclass
class TreesModel:
    """Trees of one depth as arrays: a feature and threshold per inner node, a value per leaf."""

    features: list[str]
    base: float
    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @property
    def n_trees(self) -> int:
        return len(self.leaves)

    def predict(self, x: np.ndarray) -> np.ndarray:
        trees = np.arange(self.n_trees)
        rows = np.arange(len(x))[:, None]
        place = np.zeros((len(x), self.n_trees), dtype=np.int64)
        for level in range(int(math.log2(self.leaves.shape[1]))):
            node = 2**level - 1 + place
            place = 2 * place + (x[rows, self.columns[trees, node]] > self.thresholds[trees, node])
        return self.base + self.leaves[trees, place].sum(axis=1)

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Append predictions; features are bound by column name."""

        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                x = batch[self.features].to_numpy(dtype="float64")
                found = [self.predict(x[i : i + 1000]) for i in range(0, len(x), 1000)]
                yield batch.assign(**{output: np.concatenate([np.zeros(0), *found])})

        return df.mapInPandas(score, T.StructType([*df.schema.fields, T.StructField(output, T.DoubleType())]))


@dataclass
class Growth:
    """Trees grown so far, per training set; columns are rows of the blocks' bins."""

    base: np.ndarray
    columns: np.ndarray
    bins: np.ndarray
    leaves: np.ndarray
    done: int = 0
    level: int = 0


@dataclass
class Block:
    """Binned rows: one line of ``bins`` per window of training rows and feature."""

    number: int
    index: np.ndarray
    label: np.ndarray
    bins: np.ndarray


def leaf_of(bins: np.ndarray, rows: np.ndarray, columns: np.ndarray, limits: np.ndarray, levels: int) -> np.ndarray:
    """Where rows end up after ``levels`` levels of a tree."""
    place = np.zeros(len(rows), dtype=np.int64)
    for level in range(levels):
        node = 2**level - 1 + place
        place = 2 * place + (bins[columns[node], rows] > limits[node])
    return place


def drawn(index: np.ndarray, tree: int, share: float, seed: int) -> np.ndarray:
    """Which rows a tree learns from, by a hash of row number and tree."""
    x = index.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64((tree * 1_000_003 + seed) * 0xD1342543DE82EF95 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(32)) < np.uint64(int(share * 2**32))


#: Residuals of the run at hand in this process, per block: number of trees counted, and rows and
#: residuals per training set.  A process without them computes them again from the trees.
_residuals: dict[tuple[str, int], tuple[int, list[tuple[np.ndarray, np.ndarray]]]] = {}


def residuals_of(run: str, block: Block, sets: Sequence[TrainingSet], grown: Growth, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and current residuals of each training set in a block."""
    if _residuals and next(iter(_residuals))[0] != run:
        _residuals.clear()
    if (run, block.number) not in _residuals:
        chosen = [np.flatnonzero((block.index < s.rows_before) & (block.label >= s.lower) & (block.label <= s.upper)) for s in sets]
        _residuals[run, block.number] = 0, [(rows, block.label[rows] - base) for rows, base in zip(chosen, grown.base)]
    done, known = _residuals[run, block.number]
    for tree in range(done, grown.done):
        for i, (rows, residual) in enumerate(known):
            residual -= grown.leaves[i, tree][leaf_of(block.bins, rows, grown.columns[i, tree], grown.bins[i, tree], depth)]
    _residuals[run, block.number] = grown.done, known
    return known


@dataclass
class BoostedTrees:
    """Gradient-boosted regression trees with squared error.

    ``subsample`` draws rows and ``colsample`` features for each tree.  A leaf's value is
    the sum of its residuals, shrunk by ``l1``, over its rows plus ``l2``.
    """

    max_depth: int = 3
    learning_rate: float = 0.05
    n_trees: int = 500
    subsample: float = 0.8
    colsample: float = 0.8
    min_child_weight: int = 10
    l1: float = 0.1
    l2: float = 1.0
    seed: int = 42
    max_bins: int = 255
    name: str = "boosted_trees"

    def fit(self, train: DataFrame, features: Sequence[str], label: str) -> TreesModel:
        """Fit to all rows of ``train``, which bears row numbers."""
        return self.fit_together(train, [TrainingSet(tuple(features), 2**62)], label)[0]

    def shrunk(self, total: np.ndarray) -> np.ndarray:
        return np.sign(total) * np.maximum(np.abs(total) - self.l1, 0)

    def fit_together(self, rows: DataFrame, sets: Sequence[TrainingSet], label: str) -> list[TreesModel]:
        """Fit one model per training set; ``rows`` has a unique row number and every feature."""
        features = list(dict.fromkeys(c for s in sets for c in s.features))
        windows = sorted({s.rows_before for s in sets})
        rows = rows.select(INDEX, *[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias("_label"))
        inside = [(F.col(INDEX) < s.rows_before) & F.col("_label").between(s.lower, s.upper) for s in sets]
        stats = rows.agg(F.count("*"), *[F.avg(F.when(c, F.col("_label"))) for c in inside]).first()
        edges = self.bin_edges(rows, stats[0], features, windows)
        blocks = self.binned(rows, stats[0], edges, features).persist()
        lines = [np.array([windows.index(s.rows_before) * len(features) + features.index(c) for c in s.features]) for s in sets]
        inner, run = 2**self.max_depth - 1, uuid.uuid4().hex
        grown = Growth(
            base=np.array([x or 0.0 for x in stats[1:]]),
            columns=np.zeros((len(sets), self.n_trees, inner), dtype=np.int16),
            bins=np.full((len(sets), self.n_trees, inner), NO_SPLIT, dtype=np.uint8),
            leaves=np.zeros((len(sets), self.n_trees, inner + 1)),
        )
        draws = [np.random.default_rng(self.seed) for _ in sets]  # a fit doesn't depend on those beside it
        try:
            for tree in range(self.n_trees):
                used = [np.sort(d.choice(x, max(1, round(self.colsample * len(x))), replace=False)) for d, x in zip(draws, lines)]
                for level in range(self.max_depth):
                    grown.done, grown.level = tree, level
                    self.grow_level(blocks, run, sets, grown, used, edges)
        finally:
            blocks.unpersist()
        return [self.model(s, grown, i, edges, features) for i, s in enumerate(sets)]

    def bin_edges(self, rows: DataFrame, n: int, features: list[str], windows: list[int]) -> list[np.ndarray]:
        """Upper ends of the bins, per window and feature, from that window's rows."""
        shares = F.lit([(i + 1) / self.max_bins for i in range(self.max_bins - 1)])
        sample = rows.where(F.pmod(F.xxhash64(INDEX), F.lit(max(n, 1))) < BIN_ROWS) if n > BIN_ROWS else rows
        window = F.explode(F.filter(F.lit(windows).cast("array<bigint>"), lambda w: F.col(INDEX) < w)).alias("window")
        found = (
            sample.select(window, *features)
            .unpivot(["window"], features, "feature", "value")
            .groupBy("window", "feature")
            .agg(F.percentile("value", shares).alias("edges"))
        )
        edges = {(r["window"], r["feature"]): np.unique(r["edges"]) for r in found.collect()}
        return [edges.get((w, c), np.zeros(1)) for w in windows for c in features]

    def binned(self, rows: DataFrame, n: int, edges: list[np.ndarray], features: list[str]):
        """The rows as blocks of bin numbers, kept by the executors."""

        def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                bins = [np.searchsorted(e, batch[features[i % len(features)]].to_numpy(), side="left") for i, e in enumerate(edges)]
                parts = [batch[INDEX].to_numpy(dtype="int64"), batch["_label"].to_numpy(dtype="float64"), np.array(bins, dtype=np.uint8)]
                yield pd.DataFrame({name: [part.tobytes()] for name, part in zip(["index", "label", "bins"], parts)})

        def block(row) -> Block:
            index, label = np.frombuffer(row["index"], dtype=np.int64), np.frombuffer(row["label"])
            return Block(int(index[0]), index, label, np.frombuffer(row["bins"], dtype=np.uint8).reshape(-1, len(index)))

        tasks = max(1, math.ceil(n / TASK_ROWS))
        return rows.repartition(tasks, INDEX).mapInPandas(packed, "index binary, label binary, bins binary").rdd.map(block)

    def grow_level(self, blocks, run: str, sets: Sequence[TrainingSet], grown: Growth, used: list[np.ndarray], edges: list[np.ndarray]) -> None:
        """Give every node of the level its best split, and the last level's children their values, in one pass."""
        widths = [np.array([len(edges[c]) + 1 for c in columns]) for columns in used]
        starts = [np.cumsum([0, *w]) for w in widths]
        nodes, level, tree = 2**grown.level, grown.level, grown.done
        subsample, seed, depth = self.subsample, self.seed, self.max_depth

        def sums(partition: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
            """Residuals and numbers of rows of each training set by node, feature and bin."""
            out = [np.zeros((2, nodes * s[-1])) for s in starts]
            for block in partition:
                known = residuals_of(run, block, sets, grown, depth)
                lucky = drawn(block.index, tree, subsample, seed)
                for i, (rows, residual) in enumerate(known):
                    chosen = lucky[rows]
                    rows, whole = rows[chosen], np.rint(residual[chosen] / RESIDUAL_STEP)
                    place = leaf_of(block.bins, rows, grown.columns[i, tree], grown.bins[i, tree], level) * starts[i][-1]
                    cells = (block.bins[used[i]][:, rows] + (starts[i][:-1, None] + place[None, :])).ravel()
                    out[i][0] += np.bincount(cells, np.tile(whole, len(used[i])), out[i].shape[1])
                    out[i][1] += np.bincount(cells, minlength=out[i].shape[1])
            yield from enumerate(out)

        found = summed(blocks.mapPartitions(sums), lambda i, total: self.best_splits(total.reshape(2, nodes, -1), widths[i]))
        for i, (columns, bins, leaves) in found.items():
            node = nodes - 1 + np.arange(nodes)
            grown.columns[i, tree, node], grown.bins[i, tree, node] = used[i][columns], bins
            if level == depth - 1:
                grown.leaves[i, tree] = leaves

    def best_splits(self, sums: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per node the feature and bin that split it best, and the values of both sides of all nodes."""
        total, count = sums
        every = np.arange(len(total))
        column = np.repeat(np.arange(len(widths)), widths)
        first = np.cumsum(widths) - widths
        left, left_rows = (np.cumsum(x, axis=1) - (np.cumsum(x, axis=1) - x)[:, first][:, column] for x in (total, count))
        all_rows, whole = left_rows[:, widths[0] - 1 : widths[0]], left[:, widths[0] - 1 : widths[0]]
        parts = [(left, left_rows), (whole - left, all_rows - left_rows), (whole, all_rows)]
        a, b, c = (self.shrunk(x * RESIDUAL_STEP) ** 2 / (n + self.l2) for x, n in parts)
        allowed = (left_rows >= self.min_child_weight) & (all_rows - left_rows >= self.min_child_weight)
        gain = np.where(allowed, a + b - c, -np.inf)
        best = gain.argmax(axis=1)
        splits = gain[every, best] > 1e-9
        bins = np.where(splits, best - first[column[best]], NO_SPLIT)
        end = np.where(splits, best, widths[0] - 1)
        sides = np.stack([left[every, end], whole[:, 0] - left[every, end]], axis=1) * RESIDUAL_STEP
        rows = np.stack([left_rows[every, end], all_rows[:, 0] - left_rows[every, end]], axis=1)
        return column[best], bins, (self.learning_rate * self.shrunk(sides) / (rows + self.l2)).ravel()

    def model(self, chosen: TrainingSet, grown: Growth, i: int, edges: list[np.ndarray], features: list[str]) -> TreesModel:
        """A training set's trees with thresholds in place of bins."""
        place = {c: k for k, c in enumerate(chosen.features)}
        limits = [np.concatenate([e, np.full(NO_SPLIT + 1 - len(e), np.inf)]) for e in edges]
        columns = np.vectorize(lambda line: place.get(features[line % len(features)], 0), otypes=[np.int64])(grown.columns[i])
        return TreesModel(list(chosen.features), float(grown.base[i]), columns, np.array(limits)[grown.columns[i], grown.bins[i]], grown.leaves[i])
