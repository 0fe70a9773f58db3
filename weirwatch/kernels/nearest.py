"""K-d tree partitioning of feature space and nearest-neighbour search within a partition."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 384
_QUERY_BLOCK = 512
_PROBES = 1_000
# Minimum size of a split's smaller side, as fractions of the node's points and of a full leaf.
_SMALLEST_SIDE, _SMALLEST_LEAF = 0.01, 0.1
_RELATIVE_ROUNDING = 1e-12

# A point goes to ``child`` if (value, id) < (threshold, tiebreak), otherwise to ``child + 1``.
# The tiebreak allows duplicate points to be split. Leaves have feature -1.
NODE = np.dtype(
    [("feature", "i4"), ("threshold", "f8"), ("tiebreak", "i8"), ("child", "i4")]
)
LEAF = (-1, 0.0, 0, 0)


class Points(NamedTuple):
    ids: np.ndarray
    values: np.ndarray


def build_kd_tree(points: Points, leaf_size: float) -> np.ndarray:
    """Build a k-d tree, splitting on one feature at a time until each partition fits in a leaf."""
    nodes = [LEAF]
    stack = [(0, np.arange(len(points.ids)))]
    while stack:
        node, rows = stack.pop()
        if len(rows) <= max(leaf_size, 1):
            continue
        sample = rows[:: math.ceil(len(rows) / _PROBES)]
        min_fraction = max(_SMALLEST_SIDE, _SMALLEST_LEAF * leaf_size / len(rows))
        split = _find_best_split(
            Points(points.ids[sample], points.values[sample]), min_fraction
        )
        nodes[node] = (*split, len(nodes))
        above = _is_above(points.values[rows, split[0]], points.ids[rows], *split[1:])
        stack += [(len(nodes), rows[~above]), (len(nodes) + 1, rows[above])]
        nodes += [LEAF, LEAF]
    return np.array(nodes, dtype=NODE)


def _find_best_split(points: Points, min_fraction: float) -> tuple[int, float, int]:
    """Return the feature, threshold and tiebreak of the split that explains the most variance.

    The data is long-tailed, so median splits would divide the dense region into thin cells that
    every search has to cross. Identical points are split in half by id.
    """
    n_points = len(points.ids)
    min_size = min(math.ceil(min_fraction * n_points), n_points // 2)
    splits = np.arange(min_size, n_points - min_size + 1)
    sorted_values = np.sort(points.values.T / 2 - points.values[0, :, None] / 2, axis=1)
    sorted_values /= np.abs(sorted_values).max() or 1
    left_sums = np.cumsum(
        sorted_values - sorted_values.mean(axis=1, keepdims=True), axis=1
    )[:, splits - 1]
    gains = left_sums**2 / (splits * (n_points - splits))
    feature, best_idx = divmod(int(gains.argmax()), len(splits))
    split = splits[best_idx] if gains.any() else n_points // 2

    last_left, first_right = np.lexsort((points.ids, points.values[:, feature]))[
        [split - 1, split]
    ]
    lower, upper = points.values[[last_left, first_right], feature]
    if lower == upper:
        return feature, upper, points.ids[first_right]
    return (
        feature,
        max(lower / 2 + upper / 2, np.nextafter(lower, upper)),
        np.iinfo(np.int64).min,
    )


def _is_above(values: np.ndarray, ids: np.ndarray, threshold, tiebreak) -> np.ndarray:
    return (values > threshold) | ((values == threshold) & (ids >= tiebreak))


def find_leaves_within_radius(
    nodes: np.ndarray, roots: np.ndarray | int, points: Points, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, leaf) pairs for each point's own leaf and all leaves within its radius.

    Crossing a split changes the distance to the bounding box along only one feature, so the squared
    distance is updated incrementally (Arya & Mount, 1993). Distances are in units of the radius.
    """
    low, high = (
        _compute_node_bounds(nodes) if radius.any() else np.zeros((2, len(nodes)))
    )
    rows = np.arange(len(points.ids))
    node_idx = np.broadcast_to(roots, rows.shape)
    dist_sq = np.zeros(len(rows))
    result_rows, result_leaves = [], []
    while len(rows):
        is_leaf = nodes["feature"][node_idx] < 0
        result_rows.append(rows[is_leaf])
        result_leaves.append(node_idx[is_leaf])
        rows = rows[~is_leaf]
        node_idx = node_idx[~is_leaf]
        dist_sq = dist_sq[~is_leaf]
        node = nodes[node_idx]
        values = points.values[rows, node["feature"]]
        above = _is_above(values, points.ids[rows], node["threshold"], node["tiebreak"])
        with np.errstate(all="ignore"):
            offset = (values - values.clip(low[node_idx], high[node_idx])) / radius[
                rows
            ]
            far_dist_sq = (
                dist_sq + ((values - node["threshold"]) / radius[rows]) ** 2 - offset**2
            )
        crosses = far_dist_sq < 1
        rows = np.concatenate([rows, rows[crosses]])
        dist_sq = np.concatenate([dist_sq, far_dist_sq[crosses]])
        node_idx = np.concatenate(
            [node["child"] + above, (node["child"] + ~above)[crosses]]
        )
    return np.concatenate(result_rows), np.concatenate(result_leaves)


def _compute_node_bounds(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper bounds that each node's ancestors impose on its split feature."""
    feature = nodes["feature"]
    threshold = nodes["threshold"]
    low = np.full(len(nodes), -np.inf)
    high = np.full(len(nodes), np.inf)
    parent = np.full(len(nodes), -1)
    node_idx = current = np.flatnonzero(feature >= 0)
    parent[nodes["child"][node_idx]] = parent[nodes["child"][node_idx] + 1] = node_idx
    while len(node_idx := node_idx[(has_parent := parent[current] >= 0)]):
        current, ancestor = current[has_parent], parent[current[has_parent]]
        bound = np.where(
            feature[ancestor] == feature[node_idx], threshold[ancestor], np.nan
        )
        is_left = nodes["child"][ancestor] == current
        low[node_idx] = np.fmax(low[node_idx], np.where(is_left, np.nan, bound))
        high[node_idx] = np.fmin(high[node_idx], np.where(is_left, bound, np.nan))
        current = ancestor
    return low, high


def assign_leaves(
    nodes: np.ndarray, roots: np.ndarray | int, points: Points
) -> np.ndarray:
    rows, leaves = find_leaves_within_radius(
        nodes, roots, points, np.zeros(len(points.ids))
    )
    return leaves[np.argsort(rows)].astype(np.int32)


def find_nearest_neighbours(
    queries: Points, candidates: Points, k: int, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and distances of each query's ``k`` nearest candidates within its radius.

    Self-matches are excluded. Unfilled slots are padded with the query's own id.
    """
    ids = np.repeat(queries.ids[:, None], k, axis=1)
    distances = np.repeat(radius[:, None], k, axis=1)
    candidates = _limit_duplicates(candidates, k + 1)
    nodes = build_kd_tree(candidates, LEAF_ROWS)
    rows_by_leaf = dict(
        _group_by_leaf(
            np.arange(len(candidates.ids)), assign_leaves(nodes, 0, candidates)
        )
    )

    def search_leaves(rows: np.ndarray, leaves: np.ndarray) -> None:
        for leaf, query_rows in _group_by_leaf(rows, leaves):
            leaf_points = Points(
                candidates.ids[rows_by_leaf[leaf]],
                candidates.values[rows_by_leaf[leaf]],
            )
            box_distances = _distance_to_box(
                queries.values[query_rows], leaf_points.values
            )
            query_rows = query_rows[box_distances <= distances[query_rows, -1]]
            for start in range(0, len(query_rows), _QUERY_BLOCK):
                block = query_rows[start : start + _QUERY_BLOCK]
                block_queries = Points(queries.ids[block], queries.values[block])
                ids[block], distances[block] = _update_neighbours(
                    block_queries, leaf_points, ids[block], distances[block]
                )

    query_leaves = assign_leaves(nodes, 0, queries)
    search_leaves(np.arange(len(query_leaves)), query_leaves)
    rows, leaves = find_leaves_within_radius(nodes, 0, queries, distances[:, -1])
    unvisited = leaves != query_leaves[rows]
    search_leaves(rows[unvisited], leaves[unvisited])
    return ids, distances


def _limit_duplicates(points: Points, max_copies: int) -> Points:
    """Keep the first ``max_copies`` of each distinct point; further duplicates cannot be nearer."""
    rows = (
        np.ascontiguousarray(points.values).view(f"V{points.values[0].nbytes}").ravel()
    )
    order = np.argsort(rows, kind="stable")
    excess = order[max_copies:][rows[order[max_copies:]] == rows[order[:-max_copies]]]
    return Points(
        np.delete(points.ids, excess), np.delete(points.values, excess, axis=0)
    )


def _group_by_leaf(
    rows: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(leaves, kind="stable")
    distinct, starts = np.unique(leaves[order], return_index=True)
    return zip(distinct, np.split(rows[order], starts[1:]))


def _distance_to_box(values: np.ndarray, box_points: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        offsets = values - values.clip(box_points.min(axis=0), box_points.max(axis=0))
        return np.sqrt(_squared_norms(offsets))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _update_neighbours(
    queries: Points, candidates: Points, ids: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one leaf's points into the nearest neighbours found so far.

    A matrix product prunes most candidates. It loses precision on large values, so it is only a
    prefilter with a rounding tolerance; final distances are computed from coordinate differences.
    """
    n_queries, k = ids.shape
    with np.errstate(over="ignore", invalid="ignore"):
        a = queries.values - candidates.values[0]
        b = candidates.values - candidates.values[0]
        a_norm_sq = _squared_norms(a)
        b_norm_sq = _squared_norms(b)
        # Adding ``a_norm_sq`` gives the squared distance, to within the query's tolerance.
        partial_sq = a @ (-2 * b.T)
        partial_sq += b_norm_sq
        tolerance = (a_norm_sq + b_norm_sq.max()) * _RELATIVE_ROUNDING
        bound = distances[:, -1] ** 2 - a_norm_sq
        if len(candidates.ids) > k and np.isinf(bound).any():
            bound = np.fmin(
                bound, np.partition(partial_sq, k, axis=1)[:, k] + tolerance
            )
        query, candidate = divmod(
            np.flatnonzero(~(partial_sq > (bound + tolerance)[:, None])), len(b)
        )
        not_self = queries.ids[query] != candidates.ids[candidate]
        query, candidate = query[not_self], candidate[not_self]
        exact = np.linalg.norm(
            queries.values[query] - candidates.values[candidate], axis=1
        )

    query_rows = np.concatenate([np.repeat(np.arange(n_queries), k), query])
    ids = np.concatenate([ids.ravel(), candidates.ids[candidate]])
    distances = np.concatenate([distances.ravel(), exact])
    order = np.lexsort((ids == queries.ids[query_rows], distances, query_rows))
    top_k = order[
        np.searchsorted(query_rows[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    return ids[top_k], distances[top_k]
