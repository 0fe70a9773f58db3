"""The array arithmetic that tasks run, against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests import brute_force
from tests.builders import INF, NAN
from weirwatch.kernels import lines, nearest, runs
from weirwatch.kernels.trees import Trees

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=40
)
seeds = st.integers(0, 2**32)
edge_case_floats = st.sampled_from([0.0, -0.0, 1.0, NAN, INF, -INF]) | st.floats(
    -1e300, 1e300
)
matrices = arrays(
    float, st.tuples(st.integers(1, 60), st.integers(1, 4)), elements=edge_case_floats
)


def make_random_trees(
    random: np.random.Generator, depth: int, width: int, count: int = 4
) -> Trees:
    nodes = []

    def grow(levels: int) -> int:
        position = len(nodes)
        nodes.append(
            (-1, 0.0, (position, position), random.integers(1, 9), random.normal())
        )
        if levels and random.random() < 0.9:
            children = grow(levels - 1), grow(levels - 1)
            cover = sum(nodes[child][3] for child in children)
            nodes[position] = (
                random.integers(width),
                random.integers(-1, 3),
                children,
                cover,
                0.0,
            )
        return position

    roots = np.array([grow(depth) for _ in range(count)])
    feature, threshold, children, cover, value = map(np.array, zip(*nodes))
    classes = np.arange(count) % 2
    return Trees(
        roots, classes, feature, threshold, children, cover, value[:, None], 2, False
    )


@deterministic_settings
@given(matrices)
def test_runs_hold_exactly_the_finite_values(matrix):
    found = {
        run["feature_idx"]: run
        for run in pa.table(runs.sort_columns(matrix)).to_pylist()
    }
    for feature, column in enumerate(matrix.T):
        values, counts = np.unique(column[np.isfinite(column)], return_counts=True)
        run = found.get(feature, {"values": [], "counts": [], "n": 0})
        assert (run["values"], run["counts"], run["n"]) == (
            [*values],
            [*counts],
            counts.sum(),
        )


@deterministic_settings
@given(matrices, st.floats(0.01, 0.5))
def test_coarse_runs_move_no_rank_beyond_their_error(matrix, error):
    for run in pa.table(runs.sort_columns(matrix, error)).to_pylist():
        column = matrix[:, run["feature_idx"]]
        coarse = np.repeat(run["values"], run["counts"])
        _, gaps = brute_force.ecdf_differences(column[np.isfinite(column)], coarse)
        assert gaps.max() <= error


@deterministic_settings
@given(matrices, st.sets(st.floats(-2, 2), max_size=4))
def test_cut_runs_keep_their_values_between_the_edges(matrix, edge_set):
    whole = pa.record_batch(runs.sort_columns(matrix[:, :1]))
    edges = np.array(sorted(edge_set))
    pieces = runs.split_runs(whole, {0: edges})
    bounds = [-INF, *edges, INF]
    for piece in pieces.to_pylist():
        low, high = bounds[piece["range_no"] : piece["range_no"] + 2]
        assert all(low < value <= high for value in piece["values"])
    np.testing.assert_equal(runs.merge(pieces), runs.merge(whole))


@pytest.mark.parametrize("offset", [0, 1e12])
def test_nearest_matches_all_pairs_with_ties_and_large_values(offset):
    values = offset + np.random.default_rng(1).integers(0, 7, (1_500, 4)).astype(float)
    points = nearest.Points(np.arange(len(values)), values)
    ids, distances = nearest.find_nearest_neighbours(
        points, points, 5, np.full(len(values), INF)
    )
    expected = brute_force.knn_distances([(i, "a", v) for i, v in enumerate(values)])
    np.testing.assert_allclose(distances, [expected[i] for i in points.ids])
    assert all(len({own, *others}) == 6 for own, others in enumerate(ids))


def test_a_point_visits_exactly_the_leaves_whose_box_is_within_reach():
    values = np.random.default_rng(2).normal(size=(400, 3))
    points = nearest.Points(np.arange(400), values)
    nodes = nearest.build_kd_tree(points, 10)
    expected = set()
    pending = [(0, np.full(3, -INF), np.full(3, INF))]
    for node, low, high in pending:
        feature, threshold, _, child = nodes[node]
        if feature < 0:
            near = np.linalg.norm(values - values.clip(low, high), axis=1) < 0.8
            expected |= {(row, node) for row in np.flatnonzero(near)}
        else:
            is_cut = np.arange(3) == feature
            pending.append((child, low, np.where(is_cut, threshold, high)))
            pending.append((child + 1, np.where(is_cut, threshold, low), high))
    assert (
        set(
            zip(*nearest.find_leaves_within_radius(nodes, 0, points, np.full(400, 0.8)))
        )
        == expected
    )


@deterministic_settings
@given(seeds, st.sampled_from([0, 3, 10]))
def test_small_and_large_trees_give_the_leaf_that_a_vector_reaches(seed, depth):
    random = np.random.default_rng(seed)
    trees = make_random_trees(random, depth, 3)
    vectors = random.integers(-2, 3, (9, 3)).astype(float)
    leaves = np.array(
        [
            [
                brute_force.expected_tree_value(trees, r, v, {0, 1, 2})
                for r in trees.roots
            ]
            for v in vectors
        ]
    )
    np.testing.assert_allclose(trees.scores(vectors), leaves[:, :2] + leaves[:, 2:])


def test_only_finite_decimals_are_numbers():
    expected = {" +1.5e2\t": 150.0, "-.5": -0.5, "7.": 7.0, "007": 7.0, "1e-999": 0.0}
    expected |= dict.fromkeys(
        ["", "1f", "0x10", "1e999", "NaN", "inf", "1 2", "#ERR", "\u0663"]
    )
    places = pa.array([[*range(len(expected)), len(expected), -1]])
    (found,) = lines.numbers_at(pa.array([",".join(expected)]), places).to_pylist()
    assert found == [*expected.values(), None, None]
