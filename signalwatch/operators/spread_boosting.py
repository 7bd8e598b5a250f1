"""Boosted trees on tables of any size, for several folds and settings at once.

Values are put into bins once: a byte for each feature and reading. The rows stay where they
are, in blocks that also keep what the trees so far add up to. For each level of a tree, every
partition counts its rows by node, feature and bin, and only those counts are brought
together to choose the splits. Of two sibling nodes, the larger one has what the smaller leaves. All fits grow in the same passes over the blocks.

Trees follow MLlib's ``GBTClassifier``: logistic loss, first tree on the labels, then residuals
times the learning rate. Sums are kept in whole units, which add up to the same in
any order, so a fit does not depend on how rows are spread.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalwatch.operators import boosting
from signalwatch.operators.boosting import Round, Tree

#: Readings in a block at most. Small tables have smaller blocks, to keep all cores busy.
BLOCK_ROWS = 250_000
#: Readings in a partition of blocks at most; their counts are brought together once for each.
PARTITION_ROWS = 8_000_000


class Block(NamedTuple):
    """Rows of one fold, positives first; ``margins`` has what the trees of each fit add up to."""

    fold: int
    valid: bool
    positives: int
    bins: np.ndarray
    margins: dict[int, np.ndarray]


@dataclass
class Fit:
    """One fit: its settings, then its trees, what each feature gained, and its rounds on validation rows."""

    fold: int
    depth: int
    l2: float
    min_leaf: int
    rate: float
    trees: list[Tree] = field(default_factory=list)
    gains: np.ndarray | float = 0.0
    rounds: list[Round] = field(default_factory=list)


def weighted_split_points(values: np.ndarray, weight: np.ndarray, max_bins: int) -> np.ndarray:
    """Thresholds between a feature's distinct values or, if there are many, between about equal weights of them, as MLlib sets them."""
    distinct, at = np.unique(values, return_inverse=True)
    between = (distinct[1:] + distinct[:-1]) / 2
    max_bins = min(max_bins, len(values))
    if len(distinct) <= max_bins:
        return between
    reached, found = np.cumsum(np.bincount(at, weight)), []
    stride = target = reached[-1] / max_bins
    for i, (before, after) in enumerate(zip(reached[:-1].tolist(), reached[1:].tolist())):
        if abs(before - target) < abs(after - target):
            found.append(i)
            target += stride
    return between[found]


def fold_splits(rows: DataFrame, features: list[str], sizes: dict[int, tuple[int, int]], sample: int,
                points: Callable[[np.ndarray, np.ndarray], np.ndarray], seed: int = 42) -> dict[int, list[np.ndarray]]:
    """Each fold's thresholds by feature, set by ``points`` from about ``sample`` of its training rows. All rows are then trained on."""

    def find(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        n, positives = sizes[int(key[0])]
        weight = np.where(part["_positive"], (n - positives) / max(positives, 1), 1.0)
        found = [points(part[f].to_numpy(np.float64), weight).tolist() for f in features]
        return pd.DataFrame({"fold": [key[0]], "splits": [found]})

    # The features may be long expressions, so the filter names them once and not for every fold.
    share = F.pmod(F.xxhash64(F.lit(seed), *features), F.lit(1_000_000_000)) / 1e9
    wanted = F.coalesce(*[F.when(F.col("fold") == fold, F.lit(sample / max(n, 1))) for fold, (n, _) in sizes.items()])
    found = rows.where(~F.col("_valid") & (share < wanted)).groupBy("fold").applyInPandas(find, "fold int, splits array<array<double>>").collect()
    none = [np.zeros(0)] * len(features)
    return dict.fromkeys(sizes, none) | {r["fold"]: [np.array(s, np.float64) for s in r["splits"]] for r in found}


def binned_blocks(rows: DataFrame, features: list[str], splits: dict[int, list[np.ndarray]], n_rows: int) -> RDD:
    """The rows as blocks, evenly spread."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = min(BLOCK_ROWS, max(5_000, n_rows // (4 * cores)))
    kind = np.min_scalar_type(max(len(s) for cuts in splits.values() for s in cuts))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block(key: tuple) -> pd.DataFrame:
            bins, positive = (np.concatenate(v) for v in zip(*waiting.pop(key)))
            order = np.argsort(~positive, kind="stable")
            return pd.DataFrame({"fold": [key[0]], "valid": [key[1]], "positives": [int(positive.sum())], "bins": [bins[order].T.tobytes()]})

        waiting: dict[tuple, list] = {}
        for batch in batches:
            for key, part in batch.groupby(["fold", "_valid"]):
                bins = boosting.binned(part[features].to_numpy(np.float64), splits[key[0]]).astype(kind)
                waiting.setdefault(key, []).append((bins, part["_positive"].to_numpy(bool)))
                if sum(len(b) for b, _ in waiting[key]) >= size:
                    yield block(key)
        for key in list(waiting):
            yield block(key)

    packed = rows.mapInPandas(pack, "fold int, valid boolean, positives int, bins binary")
    spread = packed.repartition(max(cores, -(-n_rows // PARTITION_ROWS)))
    return spread.rdd.map(lambda r: Block(r["fold"], r["valid"], r["positives"], np.frombuffer(r["bins"], kind).reshape(len(features), -1), {}))


def nodes(levels: list[tuple[np.ndarray, np.ndarray]], bins: np.ndarray) -> np.ndarray:
    """The node that each row reaches by these levels of a tree."""
    node = np.zeros(bins.shape[1], np.min_scalar_type((1 << len(levels)) - 1))
    for feature, cut in levels:
        # Comparing whole columns of small numbers, once for each node, is faster than looking up each row's own.
        right = np.zeros(len(node), bool)
        for k, (f, c) in enumerate(zip(feature.tolist(), cut.tolist())):
            right |= (node == k) & (bins[f] > c)
        node = node + node + right
    return node


def with_tree(block: Block, trees: dict[int, tuple[int, Tree]]) -> Block:
    """The block after one more tree of each fit; ``trees`` has their folds too."""
    margins = {i: block.margins.get(i, 0.0) + tree.step[nodes(tree.levels, block.bins)] for i, (fold, tree) in trees.items() if fold == block.fold}
    return block._replace(margins=margins)


def counted(block: Block, margin: np.ndarray | None, levels: list, wanted: np.ndarray, weight: float, units: float, width: int,
            with_rows: bool) -> list[np.ndarray]:
    """The pull on the rows of the ``wanted`` nodes in whole units and, if asked for, rows and positives, by node, feature and bin."""
    node, shape = nodes(levels, block.bins), (len(wanted), len(block.bins), width)
    found = [np.zeros(shape), *(np.zeros(shape, np.int64) for _ in range(2 * with_rows))]
    for i, k in enumerate(wanted.tolist()):
        at = np.flatnonzero(node == k) if levels else np.arange(len(node))
        p = int(np.searchsorted(at, block.positives))
        if margin is None:
            pull = np.full(len(at), -1.0)
            pull[:p] = weight
        else:
            pull = np.exp(np.clip(2 * margin[at], -500, 500))
            pull[:p] = 4 * weight / (1 + pull[:p])
            pull[p:] = -4 / (1 + 1 / pull[p:])
        pull = np.rint(pull * units)
        for f, column in enumerate(block.bins):
            bins = (column.take(at) if levels else column).astype(np.intp)
            found[0][i, f] = np.bincount(bins, pull, width)
            if with_rows:
                found[1][i, f], found[2][i, f] = np.bincount(bins, minlength=width), np.bincount(bins[:p], minlength=width)
    return found


def with_siblings(parents: np.ndarray, wanted: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sums of both children of each node, from those of the ``wanted`` ones; their siblings have the rest."""
    both = np.repeat(parents, 2, axis=0)
    both[wanted] = counts
    both[wanted ^ 1] -= counts
    return both


def measured(block: Block, margin: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Positives and all rows from each of ``steps`` up to the next, then alerts and caught positives."""
    at, alert = np.searchsorted(steps, margin, "right"), margin >= 0
    true, rows = (np.bincount(part, minlength=len(steps) + 1)[1:] for part in (at[:block.positives], at))
    return np.concatenate([true, rows, [alert.sum(), alert[:block.positives].sum()]])


def round_of(counts: np.ndarray, trees: int) -> Round:
    (true, rows), (alerts, caught) = counts[:-2].reshape(2, -1), counts[-2:].tolist()
    value, both = boosting.counted_precision(true, rows), int(true.sum()) + alerts
    # Rounding in the last digits must not decide between equal rounds.
    return Round(trees, None if value is None else round(value, 12), 2 * caught / both if both else 0.0)


def total(blocks: RDD, count: Callable[[Block], Iterator[tuple]]) -> dict:
    """The sums of the arrays that ``count`` gives for each key; partitions send one of each."""

    def add(found: dict, pairs) -> dict:
        for key, arrays in pairs:
            if key in found:
                for to, more in zip(found[key], arrays):
                    to += more
            else:
                found[key] = arrays
        return found

    def of_partition(part: Iterator[Block]) -> Iterator[tuple]:
        found: dict = {}
        for block in part:
            add(found, count(block))
        yield from found.items()

    return add({}, blocks.mapPartitions(of_partition).collect())


def grow_fits(blocks: RDD, fits: list[Fit], splits: dict[int, list[np.ndarray]], sizes: dict[int, tuple[int, int]], max_trees: int,
              patience: int | None = None, measured_from: int = 1) -> None:
    """Add trees to each fit, ``max_trees`` or until ``patience`` rounds pass without a new best average precision.

    ``sizes`` has each fold's training rows and how many are positive. Validation rows measure
    each round from ``measured_from`` trees on. Blocks are kept on the executors, without
    copies: if one of them is lost, the fit fails and has to be started again."""
    width = max(len(s) for cuts in splits.values() for s in cuts) + 1
    allowed = {fold: np.arange(width)[None, :] < np.array([len(s) for s in cuts])[:, None] for fold, cuts in splits.items()}
    weights = {fold: (n - p) / max(p, 1) for fold, (n, p) in sizes.items()}
    # No sum of pulls, 4 times the weight at most, reaches 2 ** 52 units: whole numbers of that size are exact.
    units = {fold: 2.0 ** (49 - math.ceil(math.log2(n + p * weights[fold] + 1))) for fold, (n, p) in sizes.items()}
    going = {i: fit for i, fit in enumerate(fits) if sizes[fit.fold][0]}
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    true_bins: dict[int, list] = {fold: [np.zeros((len(cuts), 0), np.uint8)] for fold, cuts in splits.items()}
    for fold, bins in blocks.filter(lambda b: b.valid).map(lambda b: (b.fold, b.bins[:, :b.positives])).collect():
        true_bins[fold].append(bins)
    true = {fold: np.concatenate(bins, axis=1) for fold, bins in true_bins.items()}
    true_margins = {i: np.zeros(true[fit.fold].shape[1]) for i, fit in going.items()}

    def grown_levels(levels: dict[int, list], wanted: dict[int, np.ndarray], with_rows: bool, steps: dict[int, np.ndarray]) -> dict:
        by_fold = {i: (fit.fold, weights[fit.fold], units[fit.fold]) for i, fit in going.items()}

        def count(block: Block) -> Iterator[tuple]:
            for i, (fold, weight, unit) in by_fold.items():
                if fold == block.fold and not block.valid and i in levels:
                    yield (i, False), counted(block, block.margins.get(i), levels[i], wanted[i], weight, unit, width, with_rows)
                elif fold == block.fold and block.valid and i in steps:
                    yield (i, True), (measured(block, block.margins[i], steps[i]),)

        return total(blocks, count)

    # Which rows the first node has never changes, so they are counted for the first tree only.
    first_rows: dict[int, list[np.ndarray]] = {}
    try:
        while going:
            number = max(len(fit.trees) for fit in going.values())
            if number == max_trees < measured_from:
                break
            steps = {}
            if number:
                trees = {i: (fit.fold, fit.trees[-1]) for i, fit in going.items()}
                before, blocks = blocks, blocks.map(lambda block, trees=trees: with_tree(block, trees))
                blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                blocks.localCheckpoint()
                for i, (fold, tree) in trees.items():
                    true_margins[i] += tree.step[nodes(tree.levels, true[fold])]
                if number >= measured_from:
                    steps = {i: np.unique(true_margins[i]) for i in going}
            levels = {i: [] for i in going} if number < max_trees else {}
            # Of two siblings, only the one with fewer rows is counted.
            wanted = {i: np.zeros(1, np.int64) for i in levels}
            sums: dict[int, list[np.ndarray]] = {}
            children: dict[int, tuple] = {}
            gains = dict.fromkeys(going, 0.0)
            for level in range(max(fit.depth for fit in going.values())):
                growing = {i: cuts for i, cuts in levels.items() if len(cuts) == level and level < fits[i].depth}
                found = grown_levels(growing, wanted, level > 0 or number == 0, steps)
                if level == 0 and number:
                    before.unpersist()
                    for i in steps:
                        counts = found.get((i, True))
                        fits[i].rounds.append(round_of(counts[0], number) if counts else Round(number, None, 0.0))
                        if patience is not None and number - boosting.best_round(fits[i].rounds, patience).trees >= patience:
                            del going[i]
                    if number == max_trees:
                        going.clear()
                    if not going:
                        break
                steps = {}
                for i in [i for i, at_end in found if not at_end and i in going]:
                    fit, (pulls, *rows) = going[i], found[i, False]
                    if level:
                        sums[i] = [with_siblings(v, wanted[i], counts) for v, counts in zip(sums[i], (*rows, pulls))]
                    else:
                        sums[i] = [*first_rows.setdefault(i, rows), pulls]
                    n, p, pull = (v.cumsum(axis=2) for v in sums[i])
                    weighed = [n + (weights[fit.fold] - 1) * p, pull / units[fit.fold], n]
                    feature, cut, gain = boosting.best_cuts(weighed, allowed[fit.fold], fit.l2, fit.min_leaf)
                    levels[i].append((feature, cut))
                    gains[i] = gains[i] + np.bincount(feature, gain, n.shape[1])
                    left = [v[np.arange(len(cut)), feature, np.minimum(cut, width - 1)] for v in (n, p, pull)]
                    children[i] = tuple(np.stack([part, v[:, 0, -1] - part], axis=1).reshape(-1) for part, v in zip(left, (n, p, pull)))
                    wanted[i] = 2 * np.arange(len(cut)) + children[i][0].reshape(-1, 2).argmin(axis=1)
            for i, fit in going.items():
                n, p, pull = children[i]
                leaf = pull / units[fit.fold] / np.maximum(n + (weights[fit.fold] - 1) * p + fit.l2, 1e-300)
                fit.trees.append(Tree(tuple(levels[i]), leaf * (fit.rate if number else 1.0)))
                fit.gains = fit.gains + gains[i]
    finally:
        blocks.unpersist()
