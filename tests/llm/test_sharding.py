"""Test shard balance, data movement during rebalancing and slot map versioning."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    add_conflicting_columns,
    make_documents,
    get_executed_plan,
    is_native,
)
from weirwatch.llm import sharding


@pytest.fixture(scope="module")
def records(spark):
    """Return skewed records: a third share one text, and most other texts appear twice."""
    text_expr = "if(id % 3 = 0, repeat('hot', 99), repeat(concat(id div 3, ' '), 1 + id div 3 % 90))"
    return sharding.with_sharding_columns(
        spark.range(30_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )


def collect_assignments(records, slot_map):
    return sharding.assign_shards(records, slot_map).drop("text").toPandas()


def imbalance_ratio(assignments) -> float:
    shard_sizes = assignments.groupby("shard")["size"].sum()
    return shard_sizes.max() / shard_sizes.min()


def test_shards_are_balanced_and_only_hot_key_is_split(records):
    slot_map = sharding.plan_shards(records, 10)
    assignments = collect_assignments(records, slot_map)
    assert imbalance_ratio(assignments) < 1.001
    assert sorted(assignments.groupby("group").shard.nunique())[-2:] == [1, 10]
    assert slot_map == sharding.plan_shards(records.repartition(3), 10)


@pytest.mark.parametrize(
    ("n_shards", "least_moved"), [(11, 1 / 11), (9, 1 / 10), (10, 0)]
)
def test_rebalance_data_movement_is_near_minimal(records, n_shards, least_moved):
    initial_map = sharding.plan_shards(records, 10)
    rebalanced_map = sharding.rebalance(records, initial_map, n_shards)
    before = collect_assignments(records, initial_map)
    after = collect_assignments(records, rebalanced_map)
    moved_fraction = (
        before["size"][before.shard != after.shard].sum() / before["size"].sum()
    )
    assert moved_fraction == pytest.approx(least_moved, abs=0.002)
    assert (before.virtual_slot == after.virtual_slot).all()
    assert (rebalanced_map.version, after.shard.nunique()) == (2, n_shards)
    assert imbalance_ratio(after) < 1.01


def test_rebalance_removes_skew_after_data_growth(records):
    stale_map = sharding.plan_shards(
        records.where("doc_id < 300 AND doc_id % 3 > 0"), 10
    )
    assert imbalance_ratio(collect_assignments(records, stale_map)) > 2
    assert (
        imbalance_ratio(
            collect_assignments(records, sharding.rebalance(records, stale_map, 10))
        )
        < 1.01
    )


def test_slot_map_versions_are_retained_and_never_overwritten(spark, records, folder):
    with pytest.raises(FileNotFoundError):
        sharding.load_slot_map(spark, folder)
    initial_map = sharding.plan_shards(records, 3)
    rebalanced_map = sharding.rebalance(records, initial_map, 4)
    for slot_map in (initial_map, rebalanced_map):
        sharding.save_slot_map(spark, folder, slot_map)
    with pytest.raises(FileExistsError):
        sharding.save_slot_map(spark, folder, rebalanced_map)
    assert (
        sharding.load_slot_map(spark, folder, 1),
        sharding.load_slot_map(spark, folder),
    ) == (initial_map, rebalanced_map)


def test_positions_are_contiguous_and_use_native_operators(records):
    numbered = sharding.with_positions(
        sharding.assign_shards(records, sharding.plan_shards(records, 7))
    )
    counts = numbered.groupBy("shard").agg(
        F.count("*"), F.count_distinct("position"), F.max("position") + 1
    )
    assert is_native(get_executed_plan(counts))
    assert all(len(set(row[1:])) == 1 for row in counts.collect())


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_writes_all_edge_case_rows(spark, folder, rows):
    records = sharding.with_sharding_columns(
        add_conflicting_columns(make_documents(spark, rows))
    )
    numbered = sharding.with_positions(
        sharding.assign_shards(records, sharding.plan_shards(records, 3))
    )
    sharding.write_shards(numbered, f"{folder}/shards")
    written_df = spark.read.schema(numbered.schema).parquet(f"{folder}/shards")
    expected = [(i, text, len((text or "").encode()) + 16, "mine") for i, text in rows]
    assert to_multiset(
        written_df.select("doc_id", "text", "size", "run").collect()
    ) == to_multiset(expected)
