"""Batch inference on standardised vectors with a tree ensemble stored as flat arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

_SMALL_TREE_NODES = 256
# Trees and rows per block when traversing a forest, sized to fit in a CPU core's cache.
_TREE_BLOCK, _ROW_BLOCK = 20, 512
_LEVELS_PER_CHECK = 4


@dataclass(frozen=True, eq=False)
class Trees:
    """Node arrays for a tree ensemble. A vector goes left if its value is below the threshold.

    In a boosted model, each tree adds one value to the margin of its ``root_class``. In a forest,
    ``value`` has one column per class, and class probabilities are averaged across trees. Leaves
    have ``feature`` -1 and are their own children. If set, ``value_row`` maps each node to a row
    of a forest's deduplicated ``value`` array.
    """

    roots: np.ndarray
    root_class: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    n_classes: int
    is_forest: bool
    value_row: np.ndarray | None = None

    def compacted(self) -> Trees:
        """Return the ensemble with leaf probabilities deduplicated, since most leaves are pure."""
        if not self.is_forest or self.value_row is not None:
            return self
        is_leaf = self.feature < 0
        value_row = np.zeros(len(self.feature), np.int32)
        probs = self.value[is_leaf]
        row_bytes = probs.view(f"V{probs.itemsize * probs.shape[1]}").ravel()
        _, unique_idx, value_row[is_leaf] = np.unique(
            row_bytes, return_index=True, return_inverse=True
        )
        downcast = {
            name: getattr(self, name).astype(np.int32)
            for name in ("feature", "children")
        }
        return replace(self, value=probs[unique_idx], value_row=value_row, **downcast)

    @classmethod
    def joined(cls, ensembles: Sequence[Trees]) -> Trees:
        """Concatenate `compacted` ensembles of the same model type, preserving tree order."""

        def concat_field(name: str, offset_field: str | None = None) -> np.ndarray:
            combined = np.concatenate(
                [getattr(ensemble, name) for ensemble in ensembles]
            )
            start = offset = 0
            for ensemble in ensembles if offset_field else ():
                end = start + len(getattr(ensemble, name))
                combined[start:end] += offset
                start = end
                offset = offset + len(getattr(ensemble, offset_field))
            return combined

        data_fields = ("root_class", "feature", "threshold", "cover", "value")
        return replace(
            ensembles[0],
            roots=concat_field("roots", "feature"),
            children=concat_field("children", "feature"),
            value_row=(
                concat_field("value_row", "value") if ensembles[0].is_forest else None
            ),
            **{name: concat_field(name) for name in data_fields},
        )

    def walk(self, root: int, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse a tree, yielding (active rows, current nodes, next nodes) at each level."""
        rows = np.arange(len(vectors))
        nodes = np.full(len(vectors), root)
        values = vectors.ravel()
        children = self.children.ravel()
        while True:
            feature = self.feature.take(nodes)
            active = feature >= 0
            n_active = np.count_nonzero(active)
            if not n_active:
                return
            # Rows already at a leaf stay there, so filter them out only when it is worth the cost.
            if n_active < len(rows) // 2:
                rows = rows[active]
                nodes = nodes[active]
                feature = feature[active]
            go_right = values.take(
                rows * vectors.shape[1] + feature
            ) >= self.threshold.take(nodes)
            next_nodes = children.take(2 * nodes + go_right)
            yield rows, nodes, next_nodes
            nodes = next_nodes

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's class margins (boosted model) or mean class probabilities (forest)."""
        if self.is_forest:
            prob_sums = np.zeros((len(vectors), self.value.shape[1]))
            for tree_start in range(0, len(self.roots), _TREE_BLOCK):
                roots = self.roots[tree_start : tree_start + _TREE_BLOCK]
                for row_start in range(0, len(vectors), _ROW_BLOCK):
                    block = slice(row_start, row_start + _ROW_BLOCK)
                    leaves = self._leaves(roots, vectors[block])
                    for rows in (
                        leaves
                        if self.value_row is None
                        else self.value_row.take(leaves)
                    ):
                        prob_sums[block] += self.value.take(rows, axis=0)
            return prob_sums * self.tree_weight
        columns = list(np.ascontiguousarray(vectors.T))
        margins = np.zeros((self.n_classes, len(vectors)))
        ends = [*self.roots[1:], len(self.value)]
        for root, end, class_idx in zip(self.roots.tolist(), ends, self.root_class):
            if end - root <= _SMALL_TREE_NODES:
                margins[class_idx] += self.value[root:end].take(
                    self._select(root, root, columns)
                )
            else:
                margins[class_idx] += self.value.take(self._leaves([root], vectors)[0])
        return np.ascontiguousarray(margins.T)

    def _leaves(self, roots: Sequence[int], vectors: np.ndarray) -> np.ndarray:
        """Return the leaf index for each (root, vector) pair."""
        (n_rows, width), values, children = (
            vectors.shape,
            vectors.ravel(),
            self.children.ravel(),
        )
        nodes = np.repeat(roots, n_rows)
        starts = np.tile(np.arange(n_rows) * width, len(roots))
        leaves = nodes.copy()
        out_idx = np.arange(len(nodes))
        while len(nodes):
            for _ in range(_LEVELS_PER_CHECK):
                inputs = values.take(
                    starts + self.feature.take(nodes, mode="clip"), mode="clip"
                )
                go_right = inputs >= self.threshold.take(nodes, mode="clip")
                nodes = children.take(nodes + nodes + go_right, mode="clip").astype(
                    np.intp, copy=False
                )
            leaves[out_idx] = nodes
            (active,) = (self.feature.take(nodes) >= 0).nonzero()
            if len(active) < len(nodes):
                nodes = nodes.take(active)
                starts = starts.take(active)
                out_idx = out_idx.take(active)
        return leaves.reshape(len(roots), n_rows)

    def _select(self, root: int, node: int, columns: list[np.ndarray]) -> np.ndarray:
        """Return each row's leaf in the subtree at ``node``, as a uint8 offset from ``root``.

        For small trees, evaluating every split on whole columns is cheaper than per-row traversal.
        """
        if (feature := self.feature[node]) < 0:
            return np.uint8(node - root)
        left, right = (
            self._select(root, child, columns) for child in self.children[node].tolist()
        )
        return left + (columns[feature] >= self.threshold[node]).view(np.uint8) * (
            right - left
        )

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        weights = (
            scores
            if self.is_forest
            else np.exp(scores - scores.max(axis=1, keepdims=True))
        )
        return weights / weights.sum(axis=1, keepdims=True)

    @property
    def tree_weight(self) -> float:
        return 1 / len(self.roots) if self.is_forest else 1.0

    def for_class(self, class_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the roots of the contributing trees and each node's expected score for a class."""
        if self.is_forest:
            return self.roots, self._expected(class_idx)
        return self.roots[self.root_class == class_idx], self._expected(0)

    def split_levels(self) -> list[np.ndarray]:
        """Return the internal nodes grouped by depth, from the roots to the deepest split."""
        levels, nodes = [], self.roots
        while len(nodes := nodes[self.feature[nodes] >= 0]):
            levels.append(nodes)
            nodes = self.children[nodes].ravel()
        return levels

    def _expected(self, column: int) -> np.ndarray:
        """Return each subtree's cover-weighted mean leaf value for one column of ``value``."""
        if column not in self._known:
            expected = self.value[:, column] * self.tree_weight
            if self.value_row is not None:
                expected = expected.take(self.value_row)
            for nodes in reversed(self.split_levels()):
                children = self.children[nodes]
                covers = self.cover[children]
                expected[nodes] = (expected[children] * covers).sum(1) / covers.sum(1)
            self._known[column] = expected
        return self._known[column]

    @cached_property
    def _known(self) -> dict[int, np.ndarray]:
        return {}
