"""Tests that the model is broadcast in compact form, since every scoring worker holds a copy."""

import numpy as np

from weirwatch.kernels.trees import Trees
from weirwatch.operators import scoring
from weirwatch.sources.models import Model


def test_broadcast_forest_deduplicates_class_probabilities(spark):
    rng = np.random.default_rng(0)
    nodes = np.arange(2**11 - 1)
    is_split = nodes < len(nodes) // 2
    trees = Trees(
        roots=np.array([0]),
        root_class=np.array([0]),
        feature=np.where(is_split, nodes % 3, -1),
        threshold=rng.normal(size=len(nodes)),
        children=np.where(
            is_split[:, None], 2 * nodes[:, None] + [1, 2], nodes[:, None]
        ),
        cover=np.ones(len(nodes)),
        value=np.eye(15)[nodes % 15],
        n_classes=15,
        is_forest=True,
    )
    model = Model(
        "m", list("xyz"), np.zeros(3), np.ones(3), ["c"] * 15, ["LOW"] * 15, trees
    )
    broadcast_fields = vars(scoring.broadcast_model(model).value.trees)
    assert sum(
        getattr(field, "nbytes", 0) for field in broadcast_fields.values()
    ) < 35 * len(nodes)
    vectors = rng.normal(size=(200, 3))
    np.testing.assert_array_equal(
        Trees(**broadcast_fields).scores(vectors), trees.scores(vectors)
    )
