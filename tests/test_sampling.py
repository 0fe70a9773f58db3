"""Tests for exact splits, sampling, nearest neighbours and class balancing."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import FLOWS_SCHEMA, make_clusters
from weirwatch.operators import balancing, labels, neighbours, sampling
from weirwatch.operators.columns import filter_labelled
from weirwatch.queries import inputs, preparation
from weirwatch.session import create_local_df

CLASS_SIZES = {"large": 400, "lone": 1, "pair": 2, "small": 30}


@pytest.fixture(scope="module")
def skewed(spark):
    label = (
        F.when(F.col("id") % 100 == 0, "rare")
        .when(F.col("id") == 1, "lone")
        .otherwise("hot")
    )
    return spark.range(50_000).select(
        F.col("id").alias("flow_id"), label.alias("label")
    )


def distances_by_flow(neighbour_rows) -> dict[int, list[float]]:
    by_flow = defaultdict(list)
    for row in sorted(neighbour_rows):
        by_flow[row.flow_id].append(row.distance)
    return by_flow


@pytest.mark.parametrize(
    ("sizes", "share", "quotas"),
    [
        ({"a": 150, "b": 30, "c": 20}, 0.2, [30, 6, 4]),
        ({"B": 2, "a": 2, "c": 2}, 0.2, [1, 1, 0]),
        ({"a": 1, "b": 14}, 0.2, [0, 3]),
        ({"a": 10**18, "b": 5}, 0.2, [2 * 10**17, 1]),
        ({"a": 3}, 0, [0]),
        ({}, 0.2, []),
    ],
)
def test_holdout_quotas_use_largest_remainder_method(sizes, share, quotas):
    assert list(sampling.allocate_holdout_quotas(sizes, share).values()) == quotas


def test_stratified_split_is_exact_unbiased_and_independent_of_partitioning(skewed):
    sizes = labels.count_classes(skewed)

    def collect_holdout(flows_df, seed=42):
        return set(
            sampling.stratified_split(flows_df, sizes, seed=seed)
            .where("is_test")
            .collect()
        )

    holdout = collect_holdout(skewed)
    assert Counter(row.label for row in holdout) == {"hot": 9_900, "rare": 100}
    assert np.mean([row.flow_id for row in holdout]) == pytest.approx(25_000, rel=0.03)
    assert (
        collect_holdout(skewed.repartition(17))
        == holdout
        != collect_holdout(skewed, seed=1)
    )


@pytest.mark.parametrize("target", [1, 499, 49_498])
def test_undersample_caps_each_class_at_target(skewed, target):
    sizes = labels.count_classes(skewed)
    sampled_df = sampling.undersample(skewed, sizes, target).where("is_kept")
    assert labels.count_classes(sampled_df) == {
        label: min(n, target) for label, n in sizes.items()
    }


def test_uniform_sample_is_unbiased_and_deterministic(skewed):
    sample = sorted(sampling.uniform_sample(skewed, 1_000).collect())
    assert [row.sample_no for row in sample] == list(range(1, 1_001))
    assert np.mean([row.flow_id for row in sample]) == pytest.approx(25_000, rel=0.08)
    assert (
        sorted(sampling.uniform_sample(skewed.repartition(5), 1_000).collect())
        == sample
    )
    assert sampling.uniform_sample(skewed.where("label = 'rare'"), 1_000).count() == 500


def test_count_classes_rejects_high_cardinality_labels(skewed):
    with pytest.raises(ValueError, match="distinct labels"):
        labels.count_classes(
            skewed.withColumn("label", F.col("flow_id").cast("string"))
        )


@pytest.mark.parametrize("cell_rows", [40, 10_000])
def test_neighbours_match_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell_rows)
    rows = make_clusters(CLASS_SIZES, width=4) + [
        (-i, "large", [0.5] * 4) for i in range(1, 200)
    ]
    df = create_local_df(spark, rows, FLOWS_SCHEMA)
    actual = neighbours.find_same_class_neighbours(
        df, labels.count_classes(df)
    ).collect()
    distances = distances_by_flow(actual)
    rows_by_id = {row[0]: row for row in rows}
    for flow_id, expected in brute_force.knn_distances(rows).items():
        np.testing.assert_allclose(distances[flow_id], expected)
    pairs = {
        (row.flow_id, row.neighbour_id)
        for row in actual
        if row.flow_id != row.neighbour_id
    }
    assert len(pairs) == len(actual)
    for row in actual:
        flow = rows_by_id[row.flow_id]
        neighbour = rows_by_id[row.neighbour_id]
        assert row.label == neighbour[1]
        assert row.distance == pytest.approx(
            np.linalg.norm(np.subtract(flow[2], neighbour[2]))
        )


def test_approximate_neighbours_have_high_recall(spark, data_dir, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    flows_df, _ = inputs.load_complete_flows(spark, data_dir)
    expected = brute_force.knn_distances(filter_labelled(flows_df).collect())
    actual = preparation.same_class_neighbours_approx(spark, data_dir).toPandas()
    assert len(actual) == sum(map(len, expected.values()))
    in_top_k = actual.distance <= actual.flow_id.map(
        lambda i: expected[i][-1] * (1 + 1e-12)
    )
    assert in_top_k.mean() >= 0.9
    assert in_top_k.groupby(actual.label).mean().min() >= 0.8


def test_smote_interpolates_between_flow_and_neighbour(spark):
    rows = make_clusters(CLASS_SIZES)
    distances = brute_force.knn_distances(rows)
    synthetic = balancing.smote(
        create_local_df(spark, rows, FLOWS_SCHEMA), CLASS_SIZES, 300
    ).collect()
    expected_keys = [
        (label, i + 1) for label, size in CLASS_SIZES.items() for i in range(300 - size)
    ]
    assert sorted(row[:2] for row in synthetic) == expected_keys
    for row in synthetic:
        base, neighbour = (
            np.array(rows[i][2]) for i in (row.base_id, row.neighbour_id)
        )
        assert rows[row.base_id][1] == rows[row.neighbour_id][1] == row.label
        assert (row.base_id == row.neighbour_id) == (row.label == "lone")
        assert (
            np.linalg.norm(neighbour - base)
            <= max(distances[row.base_id], default=0) + 1e-12
        )
        assert row.features == (base + row.step * (neighbour - base)).tolist()
    assert np.mean([row.step for row in synthetic]) == pytest.approx(0.5, abs=0.05)
    assert len({row.base_id for row in synthetic}) == 33


def test_rebalance_equalises_class_sizes_regardless_of_partitioning(spark):
    df = create_local_df(spark, make_clusters(CLASS_SIZES), FLOWS_SCHEMA)
    balanced = sorted(balancing.rebalance(df, CLASS_SIZES, 50).collect())
    expected = [
        (label, i + 1, i >= size)
        for label, size in CLASS_SIZES.items()
        for i in range(50)
    ]
    assert [row[:3] for row in balanced] == expected
    assert len({row.flow_id for row in balanced if not row.is_synthetic}) == 83
    assert (
        sorted(balancing.rebalance(df.repartition(3), CLASS_SIZES, 50).collect())
        == balanced
    )


@pytest.mark.parametrize("sizes", [{}, {"a": 4, "b": 4}])
def test_rebalance_leaves_balanced_or_empty_input_unchanged(spark, sizes):
    df = create_local_df(spark, make_clusters(sizes), FLOWS_SCHEMA)
    balanced_df = balancing.rebalance(df, sizes, balancing.compute_target_size(sizes))
    assert sorted(balanced_df.select(*df.columns).collect()) == make_clusters(sizes)
