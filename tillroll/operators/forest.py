"""Random-forest regression per series, fitted in parallel with ``applyInPandas``.

One series (a branch's lag-feature rows, at most one per day) is one group.
Inside the group a compact NumPy forest of regression trees is grown: each
tree on a bootstrap sample, splits chosen by the largest decrease of squared
error over all features, with a depth limit and a minimum leaf size.  Spark
distributes the groups; nothing is collected to the driver.

Feature importance is the impurity decrease of a tree's splits per feature,
normalised per tree, averaged over the trees and normalised again (all 0
when no tree split).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

FEATURES = ("day_of_week", "month", "revenue_lag_1")
# Display names of the features in reports.
FEATURE_LABELS = {
    "day_of_week": "День недели",
    "month": "Месяц",
    "revenue_lag_1": "Выручка предыдущего дня",
}


def _best_splits(x: np.ndarray, y: np.ndarray, orders: list[np.ndarray], sizes: np.ndarray, min_leaf: int):
    """Best ``(gain, feature, threshold)`` of many nodes at once; the gain is 0 where none splits.

    ``orders[f]`` lists the rows node after node, sorted by feature ``f`` within
    each; ``sizes`` are the nodes' row counts.
    """
    ends = np.cumsum(sizes)
    starts, nodes, width = ends - sizes, len(sizes), int(sizes.max())
    place = np.arange(width)
    held = place < sizes[:, None]
    # One line of the arrays per node, filled up behind its rows.
    at = np.where(held, starts[:, None] + place, 0)
    left_n = np.arange(1, width)
    right_n = np.maximum(sizes[:, None] - left_n, 1)
    fits = (left_n >= min_leaf) & (sizes[:, None] - left_n >= min_leaf)
    gains, features, thresholds = np.zeros(nodes), np.zeros(nodes, int), np.zeros(nodes)
    found = np.zeros(nodes, bool)
    each = np.arange(nodes)
    # Sums run over each node's own rows in their order, so equally good splits are told apart as in a single tree.
    rows = [orders[-1][a:b] for a, b in zip(starts, ends, strict=True)]
    total = np.array([y[r].sum() for r in rows])[:, None]
    y2, add = y ** 2, np.add.reduce
    base = np.array([add(y2[r]) for r in rows]) - total[:, 0] ** 2 / sizes
    for f in range(x.shape[1]):
        order = orders[f][at]
        xs, ys = x[order, f], np.where(held, y[order], 0.0)
        sorted_y2 = y2[orders[f]]
        squares = np.array([add(sorted_y2[a:b]) for a, b in zip(starts, ends, strict=True)])[:, None]
        csum, csq = np.cumsum(ys, axis=1)[:, :-1], np.cumsum(ys ** 2, axis=1)[:, :-1]
        sse = (csq - csum ** 2 / left_n) + ((squares - csq) - (total - csum) ** 2 / right_n)
        sse[~(fits & (xs[:, 1:] != xs[:, :-1]))] = np.inf
        i = np.argmin(sse, axis=1)
        least = sse[each, i]
        gain = base - least
        better = np.isfinite(least) & (~found | (gain > gains + 1e-12))
        gains[better], features[better] = gain[better], f
        thresholds[better] = ((xs[each, i] + xs[each, i + 1]) / 2.0)[better]
        found |= better
    return np.where(found, gains, 0.0), features, thresholds


class Forest(NamedTuple):
    """Trees as arrays: a node's feature (-1 in a leaf), threshold, value and left child; the right one follows it."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    left: np.ndarray
    trees: int


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 50, max_depth: int = 5, min_leaf: int = 1,
               seed: int = 42):
    """Grow a forest; returns it and the normalised feature importances.

    All trees grow together, level by level, so the work is a few array steps
    per level instead of many per node.
    """
    rng = np.random.default_rng(seed)
    n, width = len(y), x.shape[1]
    sample = np.concatenate([rng.integers(0, n, n) for _ in range(trees)])
    x, y = x[sample], y[sample]
    # The last order keeps the rows as they were drawn.
    node, tree = np.repeat(np.arange(trees), n), np.arange(trees)
    orders = [np.lexsort((x[:, f], node)) for f in range(width)] + [np.arange(trees * n)]
    feature, threshold, value, left = [], [], [], []
    importance = np.zeros((trees, width))
    first = 0
    for depth in range(max_depth + 1):
        count = len(tree)
        sizes = np.bincount(node[orders[-1]], minlength=count)
        f, thr, gain = np.full(count, -1), np.zeros(count), np.zeros(count)
        open_nodes = np.flatnonzero(sizes >= 2 * min_leaf) if depth < max_depth else np.array([], int)
        if len(open_nodes):
            is_open = np.isin(np.arange(count), open_nodes)
            gain[open_nodes], f[open_nodes], thr[open_nodes] = _best_splits(
                x, y, [o[is_open[node[o]]] for o in orders], sizes[open_nodes], min_leaf)
        split = gain > 0
        f[~split] = -1
        ends = np.cumsum(sizes)
        means = np.zeros(count)
        for k in np.flatnonzero(~split):
            means[k] = y[orders[-1][ends[k] - sizes[k]:ends[k]]].mean()
        child = np.cumsum(split) * 2 - 2
        feature.append(f)
        threshold.append(thr)
        value.append(means)
        left.append(np.where(split, first + count + child, 0))
        np.add.at(importance, (tree[split], f[split]), gain[split])
        if not split.any():
            break
        # Rows of split nodes move to a child; a stable sort by child keeps each order.
        moved = np.where(split[node], child[node] + (x[np.arange(len(y)), f[node]] > thr[node]), -1)
        orders = [o[moved[o] >= 0] for o in orders]
        orders = [o[np.argsort(moved[o], kind="stable")] for o in orders]
        node, tree, first = moved, np.repeat(tree[split], 2), first + count
    total = importance.sum(axis=1, keepdims=True)
    mean = np.mean(np.divide(importance, total, out=importance.copy(), where=total > 0), axis=0)
    grown = Forest(*(np.concatenate(a) for a in (feature, threshold, value, left)), trees)
    return grown, (mean / mean.sum() if mean.sum() > 0 else mean)


def predict_forest(grown: Forest, x: np.ndarray) -> np.ndarray:
    """Mean of the trees' values per row; every row goes down all trees at once."""
    at = np.tile(np.arange(grown.trees)[:, None], (1, len(x)))
    rows = np.arange(len(x))
    while (inner := grown.feature[at] >= 0).any():
        right = x[rows, grown.feature[at]] > grown.threshold[at]
        at = np.where(inner, grown.left[at] + right, at)
    return np.mean(list(grown.value[at]), axis=0)


def _forest_group(pdf: pd.DataFrame, by: Sequence[str], trees, max_depth, min_leaf, seed, output: str):
    pdf = pdf.sort_values("date")
    train = pdf[pdf["split"] == "train"]
    test = pdf[pdf["split"] == "test"]
    key = {c: pdf[c].iloc[0] for c in by}
    if len(train) == 0:
        return pd.DataFrame(columns=[*by, "date", "revenue", "predicted"] if output == "predictions"
                            else [*by, "feature", "importance"])
    grown, imp = fit_forest(train[list(FEATURES)].to_numpy(float), train["revenue"].to_numpy(float),
                            trees, max_depth, min_leaf, seed)
    if output == "predictions":
        pred = predict_forest(grown, test[list(FEATURES)].to_numpy(float)) if len(test) else np.array([])
        return pd.DataFrame({**{c: [key[c]] * len(test) for c in by}, "date": test["date"].to_numpy(),
                             "revenue": test["revenue"].to_numpy(float), "predicted": pred})
    return pd.DataFrame({**{c: [key[c]] * len(FEATURES) for c in by},
                         "feature": [FEATURE_LABELS[f] for f in FEATURES], "importance": imp})


def _key_schema(df: DataFrame, by: Sequence[str]) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name in by)


def forest_predictions(rows: DataFrame, by: Sequence[str], trees: int = 50, max_depth: int = 5, min_leaf: int = 5,
                       seed: int = 42) -> DataFrame:
    """Per test row (``split = 'test'``): revenue and the forest's prediction."""
    by = list(by)
    cols = rows.select(*by, "date", "revenue", *FEATURES, "split")
    return cols.groupBy(*by).applyInPandas(
        lambda pdf: _forest_group(pdf, by, trees, max_depth, min_leaf, seed, "predictions"),
        f"{_key_schema(rows, by)}, date date, revenue double, predicted double",
    )


def forest_importances(rows: DataFrame, by: Sequence[str], trees: int = 50, max_depth: int = 5, min_leaf: int = 5,
                       seed: int = 42) -> DataFrame:
    """Per series and feature: the forest's mean impurity-decrease importance."""
    by = list(by)
    cols = rows.select(*by, "date", "revenue", *FEATURES, "split")
    return cols.groupBy(*by).applyInPandas(
        lambda pdf: _forest_group(pdf, by, trees, max_depth, min_leaf, seed, "importances"),
        f"{_key_schema(rows, by)}, feature string, importance double",
    )
