"""Forests and boosted models: quality, folds and independence of partitions."""

import numpy as np
import pandas as pd
import pytest

from patronage.operators import trees

COLUMNS = ["a", "b", "c"]


def test_sums_of_larger_nodes_follow_from_their_parents():
    rng = np.random.default_rng(3)
    bins, y, weight = rng.integers(0, 90, (3, 500)).astype(np.uint8), rng.normal(size=500), rng.integers(0, 3, 500).astype(float)
    tree, nodes, at = trees.Tree(), np.zeros(1, int), np.zeros(500, int)
    sums = np.stack(list(trees._sums(bins, tree, at, nodes, y, weight)))
    for _ in range(3):
        new, rows = tree.split(nodes, sums, 1)
        at = tree.down(at, bins)
        lesser = np.stack(list(trees._sums(bins, tree, at, trees._lesser(new, rows), y, weight)))
        sums = trees._both(sums[:, :, tree.child[nodes] != nodes], lesser, new, rows)
        assert np.allclose(sums, np.stack(list(trees._sums(bins, tree, at, new, y, weight))))
        nodes = new
