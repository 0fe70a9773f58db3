"""Test salted group operations and connected components against plain Python references."""

import random

import pytest
from pyspark.sql import functions as F

from weirwatch.llm import groups
from weirwatch.llm.components import connected_components
from weirwatch.session import create_local_df


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data where value 0 has half of the rows and other values have one or two."""
    return spark.range(2_000).selectExpr(
        "if(id % 2 = 0, 0, id div 3) AS value", "id AS place"
    )


def test_group_minimum_salts_hot_keys(skewed):
    actual = groups.with_group_minimum(skewed, "value", "place", "first").toPandas()
    assert len(actual) == 2_000
    assert (actual["first"] == actual.groupby("value").place.transform("min")).all()
    salt_counts_df = (
        skewed.where("value = 0")
        .groupBy(groups._salt(skewed, "value", "place"))
        .count()
    )
    assert salt_counts_df.agg(F.max("count")).first()[0] < 200


def test_duplicate_occurrences_match_pandas(skewed):
    pandas_df = skewed.toPandas()
    expected = pandas_df.place[pandas_df.duplicated("value", keep=False)]
    assert 1_000 < len(expected) < 2_000
    assert sorted(groups.find_duplicate_occurrences(skewed).toPandas().place) == sorted(
        expected
    )


@pytest.mark.parametrize("n_rows", [0, 1, 2, 700])
def test_neighbours_span_ranges_and_wrap_around(spark, n_rows):
    keys = sorted(random.Random(0).sample(range(-(2**61), 2**61), n_rows))
    df = create_local_df(spark, zip(keys), "key long").repartition(3)
    result_df = groups.with_neighbours(df, "key", ["key"]).select(
        "key", "previous.key", "following.key"
    )
    expected = [
        (key, keys[i - 1], keys[(i + 1) % n_rows]) for i, key in enumerate(keys)
    ]
    assert sorted(result_df.collect()) == expected


def test_neighbours_plan_size_is_independent_of_range_count(spark):
    def get_optimized_plan(n_rows: int) -> str:
        result_df = groups.with_neighbours(spark.range(n_rows), "id", ["id"])
        return result_df._jdf.queryExecution().optimizedPlan().toString()

    small_input_plan = get_optimized_plan(100)
    large_input_plan = get_optimized_plan(10_000)
    assert len(large_input_plan.splitlines()) == len(small_input_plan.splitlines())
    assert (
        "range_cuts" not in large_input_plan
    ), "the cuts must not be copied into every row"


@pytest.mark.parametrize("n_runs", [1, 40])
def test_finds_neighbours_of_other_kind_across_ranges(spark, n_runs):
    rng = random.Random(0)
    kinds = [
        k
        for k in rng.choices("abc", k=n_runs)
        for _ in range(rng.choice([1, 1, 3, 70]))
    ]
    df = create_local_df(spark, enumerate(kinds), "key long, kind string").repartition(
        3
    )
    result_df = groups.with_neighbours_of_other_kind(df, "key", "kind", ["key"])

    def find_other_kind(i: int, candidates: range) -> int | None:
        return next((j for j in candidates if kinds[j] != kinds[i]), None)

    n = len(kinds)
    expected = [
        (i, find_other_kind(i, range(i)[::-1]), find_other_kind(i, range(i, n)))
        for i in range(n)
    ]
    assert (
        sorted(result_df.select("key", "previous.key", "following.key").collect())
        == expected
    )


def test_connected_components_map_chains_and_stars_to_minimum_node(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    star_edges = [(1_500, leaf) for leaf in range(1_000, 2_000)]
    edges = [*zip(chain, chain[1:]), *star_edges, (5, 5), (7, -7), (-7, 7)]
    result_df = connected_components(
        create_local_df(spark, edges, "node long, other long")
    )
    expected = [
        (7, -7),
        *((n, 100) for n in range(101, 160)),
        *((n, 1_000) for n in range(1_001, 2_000)),
    ]
    assert sorted(result_df.collect()) == expected
