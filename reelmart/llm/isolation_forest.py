"""An isolation forest, following Liu, Ting and Zhou, "Isolation Forest" (2008).

Outliers take fewer random splits to isolate than inliers. The anomaly score is
2 ** -(mean path length / expected path length): near 1 for anomalies, otherwise 0.5 or less.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class IsolationForest(NamedTuple):
    """An array-backed forest with one row per tree, where node n has children 2n + 1 and 2n + 2.

    Leaves have an infinite split threshold, so traversal continues left to the bottom level. At
    that index, `lengths` stores the leaf's path length normalized by the expected path length.
    """

    features: np.ndarray
    splits: np.ndarray
    lengths: np.ndarray
    height: int

    @classmethod
    def fit(
        cls, samples: Sequence[np.ndarray], rng: np.random.Generator
    ) -> "IsolationForest":
        """Fit one tree on each sample of points."""
        height = math.ceil(math.log2(max(2, *map(len, samples))))
        shape = len(samples), 2 ** (height + 1) - 1
        forest = cls(
            np.zeros(shape, np.int64), np.full(shape, np.inf), np.ones(shape), height
        )

        def build_subtree(tree: int, node: int, depth: int, points: np.ndarray) -> None:
            splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
            if depth == height or not len(splittable_features):
                bottom_node = (node + 1) * 2 ** (height - depth) - 1
                length = depth + average_path_length(len(points))
                forest.lengths[tree, bottom_node] = length / average_path_length(
                    len(samples[tree])
                )
                return
            feature = rng.choice(splittable_features)
            values = points[:, feature]
            threshold = rng.uniform(values.min(), values.max())
            forest.features[tree, node], forest.splits[tree, node] = feature, threshold
            build_subtree(tree, 2 * node + 1, depth + 1, points[values <= threshold])
            build_subtree(tree, 2 * node + 2, depth + 1, points[values > threshold])

        for tree, points in enumerate(samples):
            if len(points) > 1:
                build_subtree(tree, 0, 0, points)
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(points))
        total_length = np.zeros(len(points))
        for features, splits, lengths in zip(self.features, self.splits, self.lengths):
            nodes = np.zeros(len(points), np.int64)
            for _ in range(self.height):
                nodes = (
                    2 * nodes
                    + 1
                    + (points[row_indices, features[nodes]] > splits[nodes])
                )
            total_length += lengths[nodes]
        return 2 ** (-total_length / len(self.features))


def average_path_length(n_points: int) -> float:
    """Return the mean unsuccessful search depth in a random binary search tree of `n_points`."""
    if n_points <= 2:
        return max(n_points - 1, 0)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points
