"""Brute-force reference implementations used to verify job results."""

from __future__ import annotations

import itertools
import math

import numpy as np

from weirwatch.config import BoostParams
from weirwatch.kernels.trees import Trees


def knn_distances(rows: list[tuple], k: int = 5) -> dict[int, np.ndarray]:
    """Return ascending same-class k-NN distances for each ``(id, label, vector)`` row."""
    distances_by_id = {}
    for label in {row[1] for row in rows}:
        ids, _, vectors = zip(*[row for row in rows if row[1] == label])
        vectors = np.array(vectors)
        for position, flow_id in enumerate(ids):
            distances = np.linalg.norm(vectors - vectors[position], axis=1)
            distances_by_id[flow_id] = np.sort(np.delete(distances, position))[:k]
    return distances_by_id


def ecdf_differences(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of two samples and the absolute ECDF difference at each."""
    values = np.union1d(a, b)
    ecdfs = [
        np.searchsorted(np.sort(sample), values, "right") / len(sample)
        for sample in (a, b)
    ]
    return values, np.abs(ecdfs[0] - ecdfs[1])


def chi_square(a: np.ndarray, b: np.ndarray) -> float:
    observed = np.array(
        [[np.sum(sample == value) for value in np.union1d(a, b)] for sample in (a, b)]
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    return ((observed - expected) ** 2 / expected).sum()


def expected_tree_value(
    trees: Trees, node: int, vector: np.ndarray, known_features: set[int]
) -> float:
    """Return a boosted tree's expected leaf value, conditioned on ``known_features``."""
    feature = trees.feature[node]
    children = trees.children[node]
    if feature < 0:
        return trees.value[node, 0]
    if feature in known_features:
        return expected_tree_value(
            trees,
            children[int(vector[feature] >= trees.threshold[node])],
            vector,
            known_features,
        )
    weighted_sum = sum(
        trees.cover[child] * expected_tree_value(trees, child, vector, known_features)
        for child in children
    )
    return weighted_sum / trees.cover[node]


def shapley_values(trees: Trees, class_idx: int, vector: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values by enumerating all coalitions of each tree's split features."""
    contributions = np.zeros(len(vector))
    ends = [*trees.roots[1:], len(trees.feature)]
    for root, end in itertools.compress(
        zip(trees.roots, ends), trees.root_class == class_idx
    ):
        features = set(trees.feature[root:end].tolist()) - {-1}
        coalition_values = {
            frozenset(coalition): expected_tree_value(
                trees, root, vector, set(coalition)
            )
            for size in range(len(features) + 1)
            for coalition in itertools.combinations(features, size)
        }
        for coalition, value in coalition_values.items():
            for feature in features - coalition:
                normalizer = len(features) * math.comb(
                    len(features) - 1, len(coalition)
                )
                contributions[feature] += (
                    coalition_values[coalition | {feature}] - value
                ) / normalizer
    return contributions


def fit_boosted_tree(
    vectors: np.ndarray,
    gradient: np.ndarray,
    thresholds: list[np.ndarray],
    params: BoostParams,
) -> tuple[dict[int, tuple[int, float]], np.ndarray]:
    """Grow a tree best-first by exhaustive search. Return splits by node and row predictions."""
    hessian = 2 * np.abs(gradient) * (1 - np.abs(gradient))

    def leaf_score(mask: np.ndarray) -> float:
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + params.l2)

    leaves, splits = {1: np.ones(len(gradient), dtype=bool)}, {}
    while len(leaves) < (params.max_leaves or math.inf):
        candidates = [
            (
                round(
                    leaf_score(mask)
                    - leaf_score(mask & left)
                    - leaf_score(mask & ~left),
                    9,
                ),
                node,
                feature,
                threshold,
            )
            for node, mask in leaves.items()
            for feature, feature_thresholds in enumerate(thresholds)
            for threshold, left in (
                (threshold, vectors[:, feature] < threshold)
                for threshold in feature_thresholds
            )
            if node.bit_length() <= params.max_depth
            and all(
                hessian[mask & side].sum() >= params.min_child_hessian
                for side in (left, ~left)
            )
        ]
        if not candidates or min(candidates)[0] >= -1e-6:
            break
        _, node, feature, threshold = min(candidates)
        mask, left, splits[node] = (
            leaves.pop(node),
            vectors[:, feature] < threshold,
            (feature, threshold),
        )
        leaves |= {2 * node: mask & left, 2 * node + 1: mask & ~left}
    newton_steps = (
        mask * gradient[mask].sum() / (hessian[mask].sum() + params.l2)
        for mask in leaves.values()
    )
    return splits, -params.learning_rate * sum(newton_steps)


def macro_f1(y_true: np.ndarray, y_pred: np.ndarray) -> float:
    scores = [
        2
        * np.sum((y_true == c) & (y_pred == c))
        / (np.sum(y_true == c) + np.sum(y_pred == c))
        for c in {*y_true, *y_pred}
    ]
    return np.mean(scores)
