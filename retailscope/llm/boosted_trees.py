"""Gradient-boosted decision trees with monotonic constraints, kept as flat numpy arrays.

Every tree is a complete binary tree of one depth, so node ``i`` has children
``2i + 1`` and ``2i + 2`` and all trees are three rectangular arrays.  Scoring
moves every row down every tree at once, one array step per level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 64
_PENALTY = 1.0
_FEWEST = 10.0  # rows (by weight of evidence) that a leaf needs


@dataclass
class BoostedTrees:
    """``feature`` and ``threshold``: (trees, inner nodes); ``value``: (trees, leaves)."""

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        trees, inner = self.feature.shape
        node = np.zeros((len(rows), trees), np.int64)
        every, at = np.arange(trees), np.arange(len(rows))[:, None]
        for _ in range(int(np.log2(inner + 1)) if trees else 0):
            right = rows[at, self.feature[every, node]] > self.threshold[every, node]
            node = 2 * node + 1 + right
        total = self.bias + self.value[every, node - inner].sum(axis=1) if trees else np.full(len(rows), self.bias)
        return 1 / (1 + np.exp(-total))


def _best_split(bins, grads, weights, monotone, low, high):
    """(gain, feature, bin, left value, right value) of the best allowed split, or None."""
    best = None
    for f in range(bins.shape[1]):
        g = np.cumsum(np.bincount(bins[:, f], grads, _BINS))
        h = np.cumsum(np.bincount(bins[:, f], weights, _BINS))
        gl, hl, gr, hr = g[:-1], h[:-1], g[-1] - g[:-1], h[-1] - h[:-1]
        left, right = np.clip(-gl / (hl + _PENALTY), low, high), np.clip(-gr / (hr + _PENALTY), low, high)
        gain = -(gl * left + (hl + _PENALTY) * left**2 / 2) - (gr * right + (hr + _PENALTY) * right**2 / 2)
        gain[(np.minimum(hl, hr) < _FEWEST / 4) | (monotone[f] * (right - left) < 0)] = -np.inf
        b = int(gain.argmax())
        if np.isfinite(gain[b]) and (best is None or gain[b] > best[0]):
            best = (gain[b], f, b, left[b], right[b])
    return best


def fit_trees(rows: np.ndarray, labels: np.ndarray, monotone: Sequence[int], trees: int = 80, depth: int = 4, rate: float = 0.15) -> BoostedTrees:
    """Fit to 0/1 labels by logistic loss.

    ``monotone`` has 1 for each feature that may only raise the score, -1 for
    each that may only lower it, else 0.  Without rows, or with one label only,
    the model has no trees and scores every row by that label (1 without rows).
    """
    inner = 2**depth - 1
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 1 - 1e-3
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        trees = 0
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, _BINS)[1:-1])) for x in rows.T] if trees else []
    bins = np.stack([np.searchsorted(e, x) for e, x in zip(edges, rows.T)], axis=1) if trees else None
    total = np.full(len(labels), bias)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grads, weights = p - labels, p * (1 - p)
        whole = float(np.clip(-grads.sum() / (weights.sum() + _PENALTY), -5, 5))
        # Per node of the current level: its rows, the value if it stays whole, and the bounds of its values.
        level = [(np.arange(len(labels)), whole, -5.0, 5.0)]
        for d in range(depth):
            below = []
            for place, (at, own, low, high) in enumerate(level):
                split = _best_split(bins[at], grads[at], weights[at], monotone, low, high) if len(at) else None
                if split is None or len(edges[split[1]]) <= split[2]:
                    below += [(at, own, low, high), (at[:0], own, low, high)]
                    continue
                _, f, b, left, right = split
                node = 2**d - 1 + place
                feature[t, node], threshold[t, node] = f, edges[f][b]
                goes = bins[at, f] > b
                middle = (left + right) / 2
                bounds = [(low, high), (low, high)] if not monotone[f] else [(low, middle), (middle, high)][:: monotone[f]]
                below += [(at[~goes], left, *bounds[0]), (at[goes], right, *bounds[1])]
            level = below
        for leaf, (at, own, _, _) in enumerate(level):
            value[t, leaf] = rate * own
            total[at] += rate * own
    return BoostedTrees(bias, feature, threshold, value)
