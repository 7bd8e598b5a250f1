"""Boosted trees on one bounded table, to find how many trees a fit needs.

It adds a tree at a time and measures each on validation rows, so that it can stop
early; many such fits run side by side as tasks. It follows the same steps as the fits
spread over the cluster (:mod:`signalwatch.operators.spread_boosting`), so a tree count
found here holds for those. Leaves can have an L2 penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np


@dataclass(frozen=True)
class Round:
    """Validation metrics with the trees up to and including one round."""

    trees: int
    average_precision: float | None
    f1: float


def average_precision(positive: np.ndarray, score: np.ndarray) -> float | None:
    """Step-wise average precision, rows of equal score as one step; None without positives."""
    if not positive.any():
        return None
    order = np.argsort(-score, kind="stable")
    last = np.append(np.diff(score[order]) != 0, True)
    hits = np.cumsum(positive[order])[last]
    return float(np.sum(np.diff(hits, prepend=0) * hits / (np.flatnonzero(last) + 1)) / hits[-1])


def f1_score(positive: np.ndarray, predicted: np.ndarray) -> float:
    both = positive.sum() + predicted.sum()
    return float(2 * (positive & predicted).sum() / both) if both else 0.0


def counted_precision(true: np.ndarray, rows: np.ndarray) -> float | None:
    """Average precision from the positives (``true``) and all rows at each distinct score of a positive, lowest first."""
    if not len(true):
        return None
    hits = np.cumsum(true[::-1])
    return float(np.sum(true[::-1] * hits / np.cumsum(rows[::-1])) / hits[-1])


def best_round(rounds, patience: int | None) -> Round | None:
    """The first best of ``rounds``, read until ``patience`` rounds pass without a new best.

    Without a patience, the last round counts. Where no round has a value, the first does.
    """
    best = last = None
    for last in rounds:
        if best is None or (last.average_precision or 0.0) > (best.average_precision or 0.0):
            best = last
        elif patience is not None and last.trees - best.trees >= patience:
            break
    return last if patience is None else best


def split_points(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Thresholds between a feature's distinct values, or at its quantiles if there are many."""
    distinct = np.unique(values)
    if len(distinct) > max_bins:
        distinct = np.unique(np.quantile(values, np.linspace(0, 1, max_bins), method="nearest"))
    return (distinct[1:] + distinct[:-1]) / 2


@dataclass(frozen=True)
class Tree:
    """For each level, the feature and the bin that each node splits at; then what each leaf adds to the margin."""

    levels: tuple[tuple[np.ndarray, np.ndarray], ...]
    step: np.ndarray

    def margins(self, bins: np.ndarray) -> np.ndarray:
        """What the tree adds to the margin of each binned row."""
        node, row = np.zeros(len(bins), np.int64), np.arange(len(bins))
        for feature, cut in self.levels:
            node = 2 * node + (bins[row, feature[node]] > cut[node])
        return self.step[node]


def binned(x: np.ndarray, splits: list[np.ndarray]) -> np.ndarray:
    """The bin of each value between its feature's split points."""
    return np.stack([np.searchsorted(s, column, "left") for s, column in zip(splits, x.T)], axis=1)


def best_cuts(sums: list[np.ndarray], allowed: np.ndarray, l2: float, min_leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature and bin at which each node is best split, and what that gains; the bin after the last where nothing does.

    ``sums`` are weight, pull and count of the rows up to each bin, by node, feature and bin."""
    (w, s, c), totals = sums, [v[:, :1, -1:] for v in sums]
    width = w.shape[2]
    right_w, right_s, right_c = (total - v for total, v in zip(totals, sums))
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = s**2 / (w + l2) + right_s**2 / (right_w + l2) - totals[1] ** 2 / (totals[0] + l2)
    gain = np.where(allowed & (c >= min_leaf) & (right_c >= min_leaf), gain, -1.0).reshape(len(w), -1)
    choice = gain.argmax(axis=1)
    best = gain[np.arange(len(w)), choice]
    splitting = best > 1e-12 * np.maximum(totals[0][:, 0, 0], 1)
    return choice // width, np.where(splitting, choice % width, width), np.where(splitting, best, 0.0)


def grow(bins: np.ndarray, positive: np.ndarray, splits: list[np.ndarray], depth: int, l2: float, min_leaf: int,
         rate: float) -> Iterator[Tree]:
    """The trees of a class-weighted fit, without end."""
    width = max(map(len, splits), default=0) + 1
    n, n_features = bins.shape
    weight = np.where(positive, (n - positive.sum()) / max(positive.sum(), 1), 1.0)
    columns = np.ascontiguousarray(bins.T)
    sign = np.where(positive, 1.0, -1.0)
    margin = np.zeros(n)
    allowed = np.arange(width)[None, :] < np.array([len(s) for s in splits])[:, None]
    for trees in count(1):
        target = sign if trees == 1 else 4 * sign / (1 + np.exp(np.clip(2 * sign * margin, -500, 500)))
        node, levels = np.zeros(n, np.int64), []
        for level in range(depth):
            nodes = 1 << level
            first, pull = node * width, weight * target
            # Feature by feature, the sums of one feature's cells stay in the processor's cache.
            cells = [[np.bincount(at, v, nodes * width) for v in (weight, pull, None)] for at in (first + column for column in columns)]
            sums = [np.stack(v).reshape(n_features, nodes, width).swapaxes(0, 1).cumsum(axis=2) for v in zip(*cells)]
            feature, cut, _ = best_cuts(sums, allowed, l2, min_leaf)
            node = 2 * node + (bins[np.arange(n), feature[node]] > cut[node])
            levels.append((feature, cut))
        leaf = np.bincount(node, weight * target, 1 << depth) / np.maximum(np.bincount(node, weight, 1 << depth) + l2, 1e-300)
        step = leaf * (1.0 if trees == 1 else rate)
        margin += step[node]
        yield Tree(tuple(levels), step)


def boosting_rounds(x: np.ndarray, positive: np.ndarray, valid_x: np.ndarray, valid_positive: np.ndarray, depth: int,
                    l2: float, min_leaf: int, rate: float, max_trees: int, max_bins: int = 254) -> Iterator[Round]:
    """Add trees to a class-weighted fit and yield a ``Round`` after each."""
    splits = [split_points(column, max_bins) for column in x.T]
    valid_bins, valid_margin = binned(valid_x, splits), np.zeros(len(valid_x))
    fit = grow(binned(x, splits), positive, splits, depth, l2, min_leaf, rate)
    for trees, tree in enumerate(islice(fit, max_trees), 1):
        valid_margin += tree.margins(valid_bins)
        yield Round(trees, average_precision(valid_positive, valid_margin), f1_score(valid_positive, valid_margin >= 0))
