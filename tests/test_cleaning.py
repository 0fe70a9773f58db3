"""Tests for profiling, medians, cleaning and type downcasting."""

import numpy as np
import pytest

from tests.builders import INF, NAN
from weirwatch.operators import cleaning, columns, distributions, profiling
from weirwatch.session import create_local_df


def make_features_df(spark, matrix):
    return create_local_df(
        spark, zip(np.asarray(matrix).tolist()), "features array<double>"
    )


@pytest.fixture(scope="module")
def awkward_matrix():
    """Return continuous, half-missing, zero-inflated, two-valued, near-constant and NaN columns."""
    rng, n = np.random.default_rng(0), 6_000
    continuous, half_missing = rng.lognormal(size=(2, n))
    half_missing[::2] = rng.choice([NAN, INF, -INF], n // 2)
    zero_inflated = np.where(rng.random(n) < 0.4, 0, rng.normal(size=n))
    two_valued = np.arange(n) % 2 * 1e300
    return np.stack(
        [
            continuous,
            half_missing,
            zero_inflated,
            two_valued,
            np.arange(n) == 7,
            np.full(n, NAN),
        ],
        axis=1,
    )


def test_cleaning_drops_unusable_features_imputes_medians_and_trims_labels(spark):
    rows = [
        (1, 1.0, None, 5, 0.0, 3, " BENIGN"),
        (2, 2.0, NAN, None, -0.0, None, "DDoS\t"),
        (3, INF, -INF, None, 0.0, 3, " "),
        (4, 4.0, 4.0, 8, 0.0, 3, None),
    ]
    schema = "flow_id long, `a.1` double, b double, half int, zero double, one int, ` LABEL` string"
    flows_df = create_local_df(spark, rows, schema)
    feature_names = columns.numeric_columns(flows_df)
    cleaned = cleaning.clean(columns.as_vectors(flows_df, feature_names), feature_names)
    assert cleaned.features == ["a.1", "half"]
    assert cleaned.dropped == {
        "b": "drop_missing",
        "zero": "drop_constant",
        "one": "drop_constant",
    }
    assert sorted(cleaned.rows.collect()) == [
        (1, "BENIGN", [1.0, 5.0], 0),
        (2, "DDoS", [2.0, 6.5], 1),
        (3, None, [2.0, 6.5], 2),
        (4, None, [4.0, 8.0], 0),
    ]


def test_missing_label_column_raises(spark):
    with pytest.raises(ValueError, match="no label column"):
        columns.find_label_column(spark.range(1))


@pytest.mark.parametrize("is_large", [False, True])
def test_single_pass_and_two_pass_medians_are_exact(
    spark, awkward_matrix, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(cleaning, "SINGLE_PASS_ROWS", 0)
        monkeypatch.setattr(distributions, "RANGE_ENTRIES", 200)
    vectors_df = make_features_df(spark, awkward_matrix).coalesce(2)
    medians = sorted(cleaning.exact_medians(vectors_df, "abcdef").collect())
    finite_columns = [column[np.isfinite(column)] for column in awkward_matrix.T]
    assert [row.n_values for row in medians] == list(map(len, finite_columns))
    assert [row.median_value for row in medians] == [
        *map(np.median, finite_columns[:-1]),
        None,
    ]
    assert cleaning.clean(vectors_df, "abcdef").dropped == {"f": "drop_missing"}


def test_approximate_medians_are_within_rank_error(spark, awkward_matrix):
    vectors_df = make_features_df(spark, awkward_matrix).coalesce(1)
    *medians, all_missing = sorted(
        cleaning.approximate_medians(vectors_df, "abcdef").collect()
    )
    assert (all_missing.n_values, all_missing.median_value) == (0, None)
    for row, column in zip(medians, awkward_matrix.T):
        values = column[np.isfinite(column)]
        assert row.n_values == len(values)
        assert np.mean(values <= row.median_value) >= 0.499
        assert np.mean(values >= row.median_value) >= 0.499


def test_downcast_is_lossless(spark):
    rows = [
        (1, -128, 128, -32_769, 2**31, 0.5, 16_777_217.0, 1e300, "a"),
        (2, 127, *[None] * 3, INF, 0.0, 0.0, "b"),
    ]
    numeric_fields = "a long, b long, c long, d long, e double, f double, g double"
    flows_df = create_local_df(
        spark, rows, f"flow_id long, {numeric_fields}, label string"
    )
    downcast_df = profiling.downcast(flows_df, profiling.build_downcast_plan(flows_df))
    dtypes = [dtype for _, dtype in downcast_df.dtypes[1:-1]]
    assert dtypes == [
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "float",
        "double",
        "double",
    ]
    assert sorted(downcast_df.collect()) == rows
