"""A small gradient-boosted tree classifier for few features and a few thousand rows."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Depth-2 trees fitted to the logistic loss; a tree is three splits and four leaf values."""

    rounds: int = 60
    rate: float = 0.3
    trees: list[tuple[list[tuple[int, float]], np.ndarray]] = field(default_factory=list)

    @staticmethod
    def _split(x: np.ndarray, gradient: np.ndarray, hessian: np.ndarray) -> tuple[int, float]:
        """The feature and threshold with the largest gain."""
        best, chosen = -1.0, (0, np.inf)
        for feature in range(x.shape[1]):
            for threshold in np.unique(np.quantile(x[:, feature], np.linspace(0, 1, 17)))[:-1] if len(x) else []:
                left = x[:, feature] <= threshold
                gain = sum(gradient[side].sum() ** 2 / (hessian[side].sum() + 1) for side in (left, ~left))
                if gain > best:
                    best, chosen = gain, (feature, float(threshold))
        return chosen

    @staticmethod
    def _leaf(x: np.ndarray, splits: list[tuple[int, float]]) -> np.ndarray:
        right = x[:, splits[0][0]] > splits[0][1]
        second = np.where(right, x[:, splits[2][0]] > splits[2][1], x[:, splits[1][0]] > splits[1][1])
        return 2 * right + second

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        score = np.zeros(len(y))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            gradient, hessian = y - p, p * (1 - p)
            first = self._split(x, gradient, hessian)
            right = x[:, first[0]] > first[1]
            splits = [first, *(self._split(x[side], gradient[side], hessian[side]) for side in (~right, right))]
            leaf = self._leaf(x, splits)
            values = self.rate * np.array([gradient[leaf == i].sum() / (hessian[leaf == i].sum() + 1) for i in range(4)])
            self.trees.append((splits, values))
            score += values[leaf]
        return self

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = np.zeros(len(x))
        for splits, values in self.trees:
            score += values[self._leaf(x, splits)]
        return 1 / (1 + np.exp(-score))
