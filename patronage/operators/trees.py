"""Regression forests and boosted trees, with many models grown at once.

Features are cut into bins once.  Boosted models, those of the folds of a
cross-validation included, advance together: one pass over the rows adds up the
labels by node and bin for every model, and only these sums leave the tasks.
A forest's large nodes are split in the same way; the rows of a node that has
become small meet in one task, which grows the rest of that branch.  A boosted
model of few rows grows in a task of its own, beside the others, as hundreds of
passes over a small table would do little but wait.  Of two new nodes only the
smaller one's rows are added up; the other has what is left of their parent's.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EQUAL_SHARES, EQUAL_WIDTHS = 64, 33  # bins with equally many rows, and of equal width for rare large values
BINS = EQUAL_SHARES + EQUAL_WIDTHS - 1
BLOCK = 50_000     # rows handled at once in a task
SMALL = 100_000    # rows of a boosted model that grows in one task
NODE = 400_000     # rows of a forest's node whose branch grows in one task
KEPT_ROUNDS = 4    # boosting rounds between two stored predictions
POISSON = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)])


@dataclass(frozen=True)
class Plan:
    """A model to grow: a forest, or boosting if ``rate`` is given.  Rows of the
    fold ``left_out`` take no part and judge the model."""
    trees: int
    depth: int
    rate: float | None = None
    least: int = 1  # rows on each side of a split
    left_out: int = -1


@dataclass
class Tree:
    """Rows of a node go to ``child`` if the bin of ``feature`` is at most
    ``cut``, else to the one after it.  A leaf is its own child."""
    feature: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    cut: np.ndarray = field(default_factory=lambda: np.full(1, 255, np.uint8))
    child: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    value: np.ndarray = field(default_factory=lambda: np.zeros(1))
    gain: np.ndarray = field(default_factory=lambda: np.zeros(1))
    level: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))

    def down(self, at: np.ndarray, bins: np.ndarray) -> np.ndarray:
        n = bins.shape[1]
        return self.child[at] + (bins.ravel()[self.feature[at] * n + np.arange(n)] > self.cut[at])

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        if len(self.value) <= 256:  # single bytes, node by node, are the fastest
            at = np.zeros(bins.shape[1], np.uint8)
            for node in np.flatnonzero(self.child):
                if self.child[node] != node:
                    at += (at == node) * (np.uint8(self.child[node] - node) + (bins[self.feature[node]] > self.cut[node]))
            return at
        at = np.zeros(bins.shape[1], np.int64)
        for _ in range(self.level.max()):
            at = self.down(at, bins)
        return at

    def append(self, value, level, feature=0, cut=255, child=None, gain=0.0) -> np.ndarray:
        """Adds nodes, leaves unless told otherwise, and returns their numbers."""
        new = len(self.value) + np.arange(len(value))
        child = new if child is None else child
        for name, more in (("feature", feature), ("cut", cut), ("child", child), ("value", value), ("gain", gain), ("level", level)):
            old = getattr(self, name)
            setattr(self, name, np.concatenate([old, np.broadcast_to(more, len(new)).astype(old.dtype)]))
        return new

    def split(self, nodes: np.ndarray, sums, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Splits those of ``nodes`` whose squared error it lowers.  ``sums`` gives
        for each feature the rows and labels by node and bin.  Returns the new
        nodes and their rows."""
        every = np.arange(len(nodes))
        gain, feature, cut = np.zeros(len(nodes)), np.zeros(len(nodes), int), np.zeros(len(nodes), int)
        sides = np.zeros((2, 2, len(nodes)))  # rows and labels on each side
        for i, of_bins in enumerate(sums):
            left = of_bins.cumsum(2)
            whole = left[:, :, -1]
            right = whole[:, :, None] - left
            score = left[1] ** 2 / np.maximum(left[0], 1) + right[1] ** 2 / np.maximum(right[0], 1)
            score[(left[0] < least) | (right[0] < least)] = -np.inf
            at = score.argmax(1)
            top = score[every, at]
            more = top - whole[1] ** 2 / np.maximum(whole[0], 1)
            better = (more > gain) & (more > 1e-10 * top)  # less is rounding
            gain[better], feature[better], cut[better] = more[better], i, at[better]
            sides[0][:, better], sides[1][:, better] = left[:, every, at][:, better], right[:, every, at][:, better]
        found = gain > 0
        parents = nodes[found]
        rows, labels = sides[:, :, found].transpose(1, 2, 0).reshape(2, -1)
        new = self.append(labels / np.maximum(rows, 1), np.repeat(self.level[parents] + 1, 2))
        self.feature[parents], self.cut[parents], self.gain[parents] = feature[found], cut[found], gain[found]
        self.child[parents] = new[::2]
        return new, rows

    def graft(self, node: int, branch: Tree) -> None:
        """Puts a branch in the place of a leaf."""
        first = len(self.value) - 1  # the branch's root takes the leaf's place
        self.append(branch.value[1:], branch.level[1:] + self.level[node], branch.feature[1:], branch.cut[1:],
                    branch.child[1:] + first, branch.gain[1:])
        if branch.child[0]:
            self.feature[node], self.cut[node], self.gain[node] = branch.feature[0], branch.cut[0], branch.gain[0]
            self.child[node] = branch.child[0] + first
        self.value[node] = branch.value[0]


def _sums(bins: np.ndarray, tree: Tree, at: np.ndarray, nodes: np.ndarray, value: np.ndarray, weight: np.ndarray):
    """For each feature, the rows and labels by node of ``nodes`` and bin."""
    place = np.full(len(tree.value), -1)
    place[nodes] = np.arange(len(nodes))
    own = place[at]
    rows = np.flatnonzero((own >= 0) & (weight > 0))
    if len(rows) < len(at):
        bins, own, value, weight = bins[:, rows], own[rows], value[rows], weight[rows]
    first, weighted, size = own * BINS, value * weight, len(nodes) * BINS
    for b in bins:
        cell = first + b
        yield np.stack([np.bincount(cell, weight, size), np.bincount(cell, weighted, size)]).reshape(2, -1, BINS)


def _lesser(new: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Of each two new nodes the one with fewer rows."""
    return new.reshape(-1, 2)[np.arange(len(new) // 2), rows.reshape(-1, 2).argmin(1)]


def _both(parents: np.ndarray, lesser: np.ndarray, new: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sums of all new nodes, from their parents' and those of ``_lesser``."""
    second = (rows.reshape(-1, 2).argmin(1) == 1)[:, None]
    pairs = np.where(second, parents - lesser, lesser), np.where(second, lesser, parents - lesser)
    return np.stack(pairs, 3).reshape(*parents.shape[:2], len(new), -1)


def _branch(bins: np.ndarray, value: np.ndarray, weight: np.ndarray, depth: int, least: int) -> tuple[Tree, np.ndarray]:
    """A tree of rows that are all here, and the leaf of each row."""
    tree, nodes = Tree(value=np.array([value @ weight / weight.sum()])), np.zeros(1, int)
    at = np.zeros(len(value), int)
    sums = np.stack(list(_sums(bins, tree, at, nodes, value, weight)))
    for level in range(1, depth + 1):
        new, rows = tree.split(nodes, sums, least)
        at = tree.down(at, bins)
        more = rows >= 2 * least
        if level == depth or not more.any():
            break
        lesser = np.stack(list(_sums(bins, tree, at, _lesser(new, rows), value, weight)))
        sums = _both(sums[:, :, tree.child[nodes] != nodes], lesser, new, rows)[:, :, more]
        nodes = new[more]
    return tree, at


def _drawn(draw: np.ndarray, number: int) -> np.ndarray:
    """How often each row is in a tree's bootstrap sample.  It depends on the row
    and the tree alone, not on where the row lies."""
    x = draw + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(POISSON, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0 ** 53, side="right").astype(float)


def _binned(values, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, v).astype(np.uint8) for v, e in zip(values, edges)])


@dataclass
class Ensemble:
    """Weighted sum of trees on binned features, added to ``mean``."""
    edges: list[np.ndarray]
    mean: float
    trees: list[Tree]
    weights: list[float]

    def values(self, bins: np.ndarray) -> np.ndarray:
        out = np.zeros(bins.shape[1])
        for tree, weight in zip(self.trees, self.weights):
            out += weight * tree.value[tree.leaves(bins)]
        return out

    def of(self, features) -> np.ndarray:
        """Predictions from one array for each feature."""
        return self.mean + self.values(_binned(features, self.edges))

    def prediction(self, columns: list[str]) -> Column:
        @F.pandas_udf("double")
        def value(*features: pd.Series) -> pd.Series:
            return pd.Series(self.of(features))
        return value(*[F.col(c).cast("double") for c in columns])

    def importances(self) -> np.ndarray:
        """Share of each feature in the squared error that the splits remove, the
        mean of all trees."""
        total = np.zeros(len(self.edges))
        for tree, weight in zip(self.trees, self.weights):
            if tree.gain.any():
                total += weight * np.bincount(tree.feature, tree.gain, len(total)) / tree.gain.sum()
        return total / (total.sum() or 1.0)


def _blocks(rows: DataFrame, columns: list[str], label: str, mean: float, edges: list[np.ndarray], seed: int,
            weight: str | None) -> RDD:
    """Blocks of rows: bins by feature, label less its mean, fold, random number
    and weight, which is 1 for all rows if no column gives it."""
    fold = F.col("fold").cast("int") if "fold" in rows.columns else F.lit(0)
    plain = [c for c, kind in rows.dtypes if kind != "vector"]
    table = rows.select(fold, F.xxhash64(F.lit(seed), *plain), F.col(label).cast("double"),
                        F.col(weight).cast("double") if weight else F.lit(None).cast("double"), *[F.col(c).cast("double") for c in columns])

    def pack(batches):
        held, n = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                n += len(batch)
            if n and (batch is None or n >= BLOCK):
                fold, draw, y, own, *values = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
                parts = _binned(values, edges), y - mean, fold.astype(np.int32), draw, own if weight else own[:0]
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], names=["bins", "label", "fold", "draw", "weight"])
                held, n = [], 0

    def block(row):
        label, fold, draw, own = (np.frombuffer(v, t) for v, t in zip(row[1:], (float, np.int32, np.uint64, float)))
        return np.frombuffer(row[0], np.uint8).reshape(len(columns), -1), label, fold, draw, own if weight else 1.0
    packed = table.mapInArrow(pack, "bins binary, label binary, fold binary, draw binary, weight binary").rdd.map(block)
    return packed.coalesce(rows.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)


def _boosted_here(bins: np.ndarray, y: np.ndarray, weight: np.ndarray, plan: Plan) -> tuple[list[Tree], list[float]]:
    """The trees of a boosted model whose rows are all here, and their weights."""
    first, at = Tree(), np.zeros(len(y), int)
    n, total = next(_sums(bins, first, at, np.zeros(1, int), y, weight)).sum((1, 2))
    first.value[0] = total / max(n, 1)
    trees, known = [first], first.value[at]
    for _ in range(plan.trees if n else 0):
        tree, at = _branch(bins, y - known, weight, plan.depth, plan.least)
        known = known + plan.rate * tree.value[at]
        trees.append(tree)
    return trees, [1.0] + [plan.rate] * (len(trees) - 1)


def boost(features: np.ndarray, labels: np.ndarray, plan: Plan) -> Ensemble:
    """A boosted model of a few rows, without Spark."""
    edges = [np.unique(np.quantile(f, np.linspace(0, 1, BINS)[1:-1])) for f in features]
    return Ensemble(edges, 0.0, *_boosted_here(_binned(features, edges), labels, np.ones(len(labels)), plan))


def _boosted_apart(blocks: RDD, plans: list[Plan]) -> list[tuple[list[Tree], list[float]]]:
    """What ``_boosted`` returns, from models that each grow in one task."""
    def by_model(part):
        for bins, y, fold, _, weight in part:
            for i, plan in enumerate(plans):
                rows = fold != plan.left_out
                yield i, (bins[:, rows], y[rows], np.broadcast_to(weight, len(y))[rows])

    def finish(item):
        bins, y, weight = zip(*item[1])
        return item[0], _boosted_here(np.concatenate(bins, 1), np.concatenate(y), np.concatenate(weight), plans[item[0]])
    grown = dict(blocks.mapPartitions(by_model).groupByKey(len(plans)).map(finish).collect())
    return [grown[i] for i in range(len(plans))]


def _boosted(blocks: RDD, plans: list[Plan]) -> list[tuple[list[Tree], list[float]]]:
    """The trees of all boosted models and their weights.  The first tree is the
    mean label; each further one fits what is left."""
    grown = [([], []) for _ in plans]
    stored = blocks.map(lambda b: (*b, np.zeros((len(plans), len(b[1])))))
    recent = [[] for _ in plans]

    def added(bins, known, i, recent):
        for tree, weight in recent[i]:
            known = known + weight * tree.value[tree.leaves(bins)]
        return known

    def totals(trees, nodes, recent):
        def run(part):
            total = {}
            for bins, y, fold, _, weight, known in part:
                for i in nodes:
                    sums = np.stack(list(_sums(bins, trees[i], trees[i].leaves(bins), nodes[i], y - added(bins, known[i], i, recent),
                                               (fold != plans[i].left_out) * np.float64(weight))))
                    total[i] = total[i] + sums if i in total else sums
            return [total]
        out = {}
        for part in stored.mapPartitions(run).collect():
            for i, sums in part.items():
                out[i] = out[i] + sums if i in out else sums
        return out

    def renewed(recent):
        return lambda b: (*b[:5], np.stack([added(b[0], known, i, recent) for i, known in enumerate(b[5])]))

    older = None
    for number in range(max(p.trees for p in plans) + 1):
        trees = {i: Tree() for i, p in enumerate(plans) if number <= p.trees}
        nodes, asked, split = {i: np.zeros(1, int) for i in trees}, {i: np.zeros(1, int) for i in trees}, {}
        level = 0
        while asked:
            found = totals(trees, asked, recent)
            if older:
                older = older.unpersist() and None
            level, asked = level + 1, {}
            for i, sums in found.items():
                if number == 0:
                    n, total = sums[0].sum((1, 2))
                    trees[i].value[0] = total / max(n, 1)
                    continue
                if i in split:
                    parents, new, rows = split[i]
                    more = rows >= 2 * plans[i].least
                    sums, nodes[i] = _both(parents, sums, new, rows)[:, :, more], new[more]
                new, rows = trees[i].split(nodes[i], sums, plans[i].least)
                if level < plans[i].depth and (rows >= 2 * plans[i].least).any():
                    split[i] = sums[:, :, trees[i].child[nodes[i]] != nodes[i]], new, rows
                    asked[i] = _lesser(new, rows)
        for i, tree in trees.items():
            weight = plans[i].rate if number else 1.0
            recent[i].append((tree, weight))
            grown[i][0].append(tree)
            grown[i][1].append(weight)
        if number % KEPT_ROUNDS == 0:
            older, stored = stored if number else None, stored.map(renewed(recent)).persist(StorageLevel.MEMORY_AND_DISK)
            recent = [[] for _ in plans]
    stored.unpersist()
    return grown


def _forest(spark: SparkSession, blocks: RDD, n: int, plan: Plan, small: int) -> tuple[list[Tree], list[float]]:
    """Trees on bootstrap samples, every feature considered at each split."""
    trees, every = [Tree() for _ in range(plan.trees)], range(plan.trees)
    large = {t: np.zeros(1, int) for t in every} if n > small else {}

    def own(block, t):
        return _drawn(block[3], t) * (block[2] != plan.left_out)

    while large:
        def totals(part, trees=trees, large=large):
            total = {}
            for block in part:
                for t, nodes in large.items():
                    sums = np.stack(list(_sums(block[0], trees[t], trees[t].leaves(block[0]), nodes, block[1], own(block, t))))
                    total[t] = total[t] + sums if t in total else sums
            return total.items()

        def split(item, trees=trees, large=large):
            t, sums = item
            return t, trees[t], *trees[t].split(large[t], sums, plan.least)
        found = blocks.mapPartitions(totals).reduceByKey(np.add).map(split).collect()
        trees, large = list(trees), {}
        for t, tree, nodes, rows in found:
            trees[t] = tree
            nodes = nodes[(rows > small) & (tree.level[nodes] < plan.depth)]
            if len(nodes):
                large[t] = nodes

    def by_leaf(part):
        for block in part:
            for t in every:
                weight = own(block, t)
                rows = np.flatnonzero(weight)
                at = trees[t].leaves(block[0])[rows]
                order = np.argsort(at, kind="stable")
                leaves, first = np.unique(at[order], return_index=True)
                for leaf, r in zip(leaves, np.split(rows[order], first[1:])):
                    yield t, int(leaf), block[0][:, r].tobytes(), block[1][r].tobytes(), weight[r].astype(np.uint8).tobytes()

    def finish(key, node):
        t, leaf = (k.as_py() for k in key)
        bins, y, weight = ([np.frombuffer(v, kind) for v in node[name].to_pylist()] for name, kind in
                           (("bins", np.uint8), ("label", float), ("weight", np.uint8)))
        bins = np.concatenate([b.reshape(-1, len(own)) for b, own in zip(bins, y)], 1)
        branch, _ = _branch(bins, np.concatenate(y), np.concatenate(weight).astype(float), plan.depth - trees[t].level[leaf], plan.least)
        return pa.table({"tree": [t], "leaf": [leaf], "branch": [pickle.dumps(branch)]}, pa.schema(
            [("tree", pa.int32()), ("leaf", pa.int32()), ("branch", pa.binary())]))
    tasks = max(blocks.context.defaultParallelism, n * plan.trees // 5_000_000)
    nodes = spark.createDataFrame(blocks.mapPartitions(by_leaf), "tree int, leaf int, bins binary, label binary, weight binary", verifySchema=False)
    grown = nodes.repartition(tasks, "tree", "leaf").groupBy("tree", "leaf").applyInArrow(finish, "tree int, leaf int, branch binary")
    for t, leaf, branch in grown.collect():
        trees[t].graft(leaf, pickle.loads(branch))
    return trees, [1 / plan.trees] * plan.trees


def _fold_scores(blocks: RDD, plans: list[Plan], models: list[Ensemble]) -> list[float | None]:
    """R squared of each model on the fold that it left out; None without one or
    if its labels do not vary."""
    judged = [i for i, p in enumerate(plans) if p.left_out >= 0]
    if not judged:
        return [None] * len(plans)

    def run(part):
        total = np.zeros((len(plans), 4))
        for bins, y, fold, *_ in part:
            for i in judged:
                rows = np.flatnonzero(fold == plans[i].left_out)
                own = y[rows]
                total[i] += len(rows), own.sum(), own @ own, ((own - models[i].values(bins[:, rows])) ** 2).sum()
        return [total]
    n, total, squares, errors = sum(blocks.mapPartitions(run).collect()).T
    spread = squares - total ** 2 / np.maximum(n, 1)
    return [float(1 - e / s) if s > 1e-12 * q else None for e, s, q in zip(errors, spread, squares)]


def grow(rows: DataFrame, columns: list[str], label: str, plans: list[Plan], seed: int = 42,
         small: int | None = None, weight: str | None = None) -> tuple[list[Ensemble], list[float | None]]:
    """The planned models of ``rows`` and their R squared on the folds they left
    out (column ``fold``).  Bins are common to all folds; they use no labels.
    ``small`` replaces both ``SMALL`` and ``NODE``.  The column ``weight`` says how
    much a row counts for boosted models; forests and the scores take none."""
    if weight and not all(p.rate for p in plans):
        raise ValueError("only boosted models take weights")
    values = [F.col(c).cast("double") for c in columns]
    shares = [i / EQUAL_SHARES for i in range(1, EQUAL_SHARES)]
    n, mean, *found = rows.agg(F.count("*"), F.avg(F.col(label).cast("double")), *[
        F.struct(F.min(v), F.max(v), F.percentile_approx(v, shares, 10_000)) for v in values]).first()
    if not n:
        raise ValueError("no rows to learn from")
    edges = [np.unique(np.concatenate([np.linspace(low, high, EQUAL_WIDTHS + 1)[1:-1], cuts])) for low, high, cuts in found]
    blocks = _blocks(rows, columns, label, mean, edges, seed, weight)
    models = {}
    boosted = [p for p in plans if p.rate]
    if boosted:
        models |= zip(boosted, (_boosted_apart if n <= (SMALL if small is None else small) else _boosted)(blocks, boosted))
    models |= {p: _forest(rows.sparkSession, blocks, n, p, NODE if small is None else small) for p in plans if not p.rate}
    out = [Ensemble(edges, mean, *models[p]) for p in plans]
    scores = _fold_scores(blocks, plans, out)
    blocks.unpersist()
    return out, scores
