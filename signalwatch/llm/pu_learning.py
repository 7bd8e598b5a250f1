"""Learning from positive and unlabelled rows with the non-negative risk estimator.

With class prior p, the risk of a scorer is estimated without negative rows as
p * risk(positives as 1) + max(0, risk(unlabelled as 0) - p * risk(positives as 0)).
The second part estimates the negatives' risk and can't be below zero; where it
would be, the scorer is fitting the unlabelled rows by heart, and only the
positives' risk is followed until it is above zero again (Kiryo et al., 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PresenceModel:
    """A linear model over which features a text has."""

    weights: dict[int, float]
    bias: float

    def score(self, features) -> float:
        """Probability of the positive class for a set of feature ids."""
        total = self.bias + sum(self.weights[i] for i in self.weights.keys() & features)
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def _shares(ids: np.ndarray, columns: np.ndarray, rows: int) -> np.ndarray:
    at = np.searchsorted(columns, ids)
    return np.bincount(at, minlength=len(columns)) / max(rows, 1)


def fit_presence_model(positive: np.ndarray, ids: np.ndarray, offsets: np.ndarray, prior: float,
                       max_features: int = 4096, steps: int = 400, rate: float = 0.05, l2: float = 2e-4) -> PresenceModel:
    """Fit a ``PresenceModel`` on rows marked positive (True) or unlabelled (False).

    Row i has the distinct features ``ids[offsets[i]:offsets[i + 1]]``. Features
    are first screened for how far their share among positives lies from that
    among unlabelled rows, in standard deviations. Without any positive row the
    model gives ``prior`` to every text.
    """
    prior = float(np.clip(prior, 1e-3, 1 - 1e-3))
    rows = np.repeat(np.arange(len(positive)), np.diff(offsets))
    n_positive, n_unlabelled = int(positive.sum()), int((~positive).sum())
    base = float(np.log(prior / (1 - prior)))
    if not n_positive or not n_unlabelled or not len(ids):
        return PresenceModel({}, base)
    columns = np.unique(ids)
    of_positive = positive[rows]
    p, u = _shares(ids[of_positive], columns, n_positive), _shares(ids[~of_positive], columns, n_unlabelled)
    spread = np.sqrt((p + 1 / n_positive) / n_positive + (u + 1 / n_unlabelled) / n_unlabelled)
    columns = np.sort(columns[np.argsort(-np.abs(p - u) / spread, kind="stable")[:max_features]])
    at = np.searchsorted(columns, ids)
    known = (at < len(columns)) & (columns[np.minimum(at, len(columns) - 1)] == ids)
    at, rows = at[known], rows[known]

    weights, bias = np.zeros(len(columns) + 1), base
    weights[-1] = bias
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    share = np.where(positive, 1 / n_positive, 1 / n_unlabelled)
    for step in range(1, steps + 1):
        z = np.bincount(rows, weights[at], len(positive)) + weights[-1]
        sigma = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        as_negative = np.logaddexp(0, z) * share
        negative_risk = as_negative[~positive].sum() - prior * as_negative[positive].sum()
        negative_part = np.where(positive, -prior, 1.0) * sigma * share
        slope = np.where(positive, prior * (sigma - 1) * share, 0) + (negative_part if negative_risk >= 0 else 0)
        gradient = np.append(np.bincount(at, slope[rows], len(columns)) + l2 * weights[:-1], slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    kept = np.abs(weights[:-1]) > 1e-6
    return PresenceModel(dict(zip(columns[kept].tolist(), weights[:-1][kept].tolist())), float(weights[-1]))
