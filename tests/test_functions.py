"""Edge case tests for column expressions."""

import math

import pytest
from pyspark.sql import functions as F

from tests.builders import INF, NAN, timestamp_at
from weirwatch.functions import ticks
from weirwatch.functions.histograms import LATENCY
from weirwatch.functions.numbers import (
    sql_double,
    vector_validation_error,
    build_vector,
)
from weirwatch.functions.p_values import MIN_P_VALUE, chi_square_tail, kolmogorov_tail
from weirwatch.functions.text import clean_label
from weirwatch.operators.labels import threat_level
from weirwatch.session import create_local_df


def apply_column_function(spark, column_fn, values, dtype):
    df = create_local_df(spark, zip(values), f"value {dtype}")
    return df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()


def test_clean_label_trims_only_unicode_whitespace(spark):
    labels = ["\t DDoS\u00a0\u2003", "a \ufffd b", "\u200bx", " \n", None]
    cleaned = apply_column_function(spark, clean_label, labels, "string")
    assert cleaned == ["DDoS", "a \ufffd b", "\u200bx", None, None]


def test_unknown_class_defaults_to_high_threat_level(spark):
    labels = ["BENIGN", "benign", "Web Attack \ufffd XSS", None]
    assert apply_column_function(spark, threat_level, labels, "string") == [
        "LOW",
        "HIGH",
        "MEDIUM",
        "HIGH",
    ]


def test_vector_validation_errors(spark):
    vectors = [
        [0.0, 1e308],
        None,
        [],
        [1.0],
        [1.0, None],
        [NAN, 1.0],
        [INF, 1.0],
        [1.0, -INF],
    ]
    errors = apply_column_function(
        spark,
        lambda vector: vector_validation_error(vector, 2),
        vectors,
        "array<double>",
    )
    assert errors == [
        None,
        "no_features",
        "bad_length",
        "bad_length",
        *["bad_value"] * 4,
    ]


def test_doubles_round_trip_through_sql_literals(spark):
    values = [0.1, -1e-320, 1.7976931348623157e308, -INF, None]
    assert (
        spark.range(1).select(build_vector(map(sql_double, values))).first()[0]
        == values
    )


def test_kolmogorov_tail_matches_series_expansion(spark):
    points = [0.05, 0.3, 0.999, 1.0, 1.36, 3.0, 9.0]
    series = [
        2 * sum(-((-1) ** k) * math.exp(-2 * (k * x) ** 2) for k in range(1, 999))
        for x in points
    ]
    expected = [max(p, MIN_P_VALUE) for p in series]
    assert apply_column_function(
        spark, kolmogorov_tail, points, "double"
    ) == pytest.approx(expected, rel=1e-9)
    assert apply_column_function(spark, kolmogorov_tail, [0.0, None], "double") == [
        1.0,
        None,
    ]


@pytest.mark.parametrize(
    ("degrees", "tail"),
    [
        (1, lambda x: math.erfc(math.sqrt(x / 2))),
        (2, lambda x: math.exp(-x / 2)),
        (4, lambda x: math.exp(-x / 2) * (1 + x / 2)),
    ],
)
def test_chi_square_tail_matches_closed_forms(spark, degrees, tail):
    points = [0.0, 0.01, 2.9, 3.84, 6.0, 30.0, 500.0]
    actual = apply_column_function(
        spark, lambda x: chi_square_tail(x, F.lit(degrees)), points, "double"
    )
    assert actual == pytest.approx(
        [max(tail(x), MIN_P_VALUE) for x in points], rel=1e-9
    )


def test_first_tick_rounds_up_unless_on_tick_boundary(spark):
    timestamps = [
        timestamp_at(0),
        timestamp_at(1e-6),
        timestamp_at(30),
        timestamp_at(-1),
    ]
    assert apply_column_function(spark, ticks.first_tick, timestamps, "timestamp") == [
        timestamp_at(0),
        timestamp_at(30),
        timestamp_at(30),
        timestamp_at(0),
    ]


@pytest.mark.parametrize(
    ("latencies", "median"),
    [
        ([0.0, 0.01], 0.005),
        ([0.3, 0.6, 0.7, 1.0], 2 / 3),
        ([60.0], 10.0),
        ([None], None),
    ],
)
def test_histogram_quantile_interpolates_within_bucket(spark, latencies, median):
    observed_df = create_local_df(spark, zip(latencies), "s double").withColumns(
        LATENCY.observe(F.col("s"))
    )
    (actual,) = observed_df.agg(*LATENCY.merge()).select(LATENCY.quantile(0.5)).first()
    assert actual == pytest.approx(median)
