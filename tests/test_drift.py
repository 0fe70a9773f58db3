"""Tests for drift statistics against brute force, and for the job that updates drift gauges."""

import numpy as np
import pytest

from tests import brute_force
from tests.builders import (
    INF,
    NAN,
    XY_FLOWS_SCHEMA,
    timestamp_at,
    write_micro_batch,
    live_flows,
    stopped_before,
    save_stump_model,
)
from weirwatch.config import DriftParams
from weirwatch.operators import baseline_index, distributions, drift, drift_grid
from weirwatch.operators.baseline_index import BaselineIndex, index_runs
from weirwatch.operators.distributions import build_sorted_runs
from weirwatch.plans.drift_check import check_instances, load_baseline, store_baseline
from weirwatch.session import cut_lineage, create_local_df, session_settings
from weirwatch.sources import store


def sample(seed: int, n_rows: int, shift: float) -> np.ndarray:
    """Generate a matrix with continuous, mostly zero, binary and constant features."""
    rng = np.random.default_rng(seed)
    continuous = rng.normal(shift, 1, n_rows)
    mostly_zero = np.where(rng.random(n_rows) < 0.6, 0, rng.integers(-300, 300, n_rows))
    flag = rng.integers(0, 2, n_rows) + (shift > 0)
    return np.stack([continuous, mostly_zero, flag, np.full(n_rows, 7)], axis=1)


BASELINE = sample(0, 2_000, 0)
CURRENT = {
    "steady": sample(1, 900, 0),
    "shifted": sample(2, 300, 9),
    "idle": sample(3, 4, 9),
}


@pytest.fixture
def baseline(spark):
    rows = BASELINE.tolist() + [[NAN, INF, None, -INF]]
    return create_local_df(spark, zip(rows), "features array<double>")


@pytest.fixture
def current(spark):
    steady_df, shifted_df, idle_df = (
        live_flows(spark, vectors.tolist(), instance, 1_000 * k)
        for k, (instance, vectors) in enumerate(CURRENT.items())
    )
    return steady_df.union(shifted_df).union(idle_df)


@pytest.fixture(params=[150, distributions.RANGE_ENTRIES])
def any_range_size(request, monkeypatch):
    monkeypatch.setattr(distributions, "RANGE_ENTRIES", request.param)


def test_range_partitions_stay_near_target_size(baseline, monkeypatch):
    monkeypatch.setattr(distributions, "RANGE_ENTRIES", 150)
    runs_pdf = distributions.RangePartitions.of(
        build_sorted_runs(baseline)
    ).runs.toPandas()
    sizes = (
        runs_pdf["values"]
        .map(len)
        .groupby([runs_pdf.feature_idx, runs_pdf.range_no])
        .sum()
    )
    assert sizes.max() <= 200
    assert runs_pdf.n.sum() == BASELINE.size


@pytest.mark.usefixtures("any_range_size")
@pytest.mark.parametrize("indexed", [False, True])
def test_group_statistics_match_brute_force(baseline, current, indexed):
    runs_df = build_sorted_runs(baseline)
    reference = (
        BaselineIndex(cut_lineage(index_runs(runs_df, 4))) if indexed else runs_df
    )
    results = drift.feature_tests(reference, current, ["instance"]).collect()
    assert len(results) == 12
    for row in results:
        a = BASELINE[:, row.feature_idx]
        b = CURRENT[row.instance][:, row.feature_idx]
        values, ecdf_diffs = brute_force.ecdf_differences(a, b)
        assert (row.n_baseline, row.n_current) == (len(a), len(b))
        assert row.method == ("chi_square" if len(values) <= 5 else "ks")
        assert row.ks_d == pytest.approx(ecdf_diffs.max())
        assert row.chi_square == pytest.approx(brute_force.chi_square(a, b))
        assert row.drifted == (row.instance == "shifted" and row.feature_idx in (0, 2))


def test_drift_check_does_not_materialise_or_shuffle_indexed_baseline(
    spark, folder, baseline, current, monkeypatch
):
    index_runs(build_sorted_runs(baseline), 4).write.parquet(f"{folder}/index")
    index = BaselineIndex(spark.read.parquet(f"{folder}/index"))
    result_df = drift.feature_tests(index, current, ["instance"])
    expected = sorted(result_df.collect())
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    subplan = plan[plan.index("MapInArrow compare") : plan.index("FileScan parquet")]
    assert "BroadcastHashJoin" in subplan and "Exchange" not in subplan

    monkeypatch.setattr(baseline_index, "MAX_BROADCAST_ENTRIES", 10)
    assert (
        sorted(drift.feature_tests(index, current, ["instance"]).collect()) == expected
    )


def test_empty_index_reports_no_drift(baseline, current):
    index = BaselineIndex(
        cut_lineage(index_runs(build_sorted_runs(baseline.limit(0)), 4))
    )
    result_df = drift.feature_tests(index, current).select(
        "n_baseline", "n_current", "ks_d", "drifted"
    )
    assert result_df.collect() == [(0, 1_204, None, False)] * 4


def test_ks_distances_handle_hot_value_shared_by_all_groups(spark, monkeypatch):
    monkeypatch.setattr(distributions, "RANGE_ENTRIES", 20)
    baseline_df = create_local_df(
        spark, [([0.0],), ([0.0],), ([0.0],), ([1.0],)], "features array<double>"
    )
    current_df = spark.range(100).selectExpr(
        "id AS live_id", "id AS instance", "array(0D) AS features"
    )
    results = drift.ks_distances(
        build_sorted_runs(baseline_df), current_df, ["instance"]
    ).collect()
    assert sorted(results) == [(instance, 0, 4, 1, 0.25) for instance in range(100)]


@pytest.mark.usefixtures("any_range_size")
def test_distances_match_brute_force(baseline, current):
    results = sorted(
        drift.drift_distances(build_sorted_runs(baseline), current).collect()
    )
    assert [row.method for row in results] == ["wasserstein"] * 2 + [
        "jensen_shannon"
    ] * 2
    for row, a, b in zip(
        results[:2], BASELINE.T, np.concatenate(list(CURRENT.values())).T
    ):
        values, ecdf_diffs = brute_force.ecdf_differences(a, b)
        assert row.distance == pytest.approx(
            ecdf_diffs[:-1] @ np.diff(values) / a.std()
        )
    assert (results[3].distance, results[3].drifted) == (0, False)


def test_grid_distances_are_within_tolerance(baseline, current, monkeypatch):
    monkeypatch.setattr(drift_grid, "PART_ROWS", 700)
    results = drift_grid.grid_distances(baseline, current.union(current), 4).collect()
    assert len(results) == 12
    for row in results:
        samples = (
            BASELINE[:, row.feature_idx],
            CURRENT[row.instance][:, row.feature_idx],
        )
        assert row.ks_d == pytest.approx(
            brute_force.ecdf_differences(*samples)[1].max(), abs=0.015
        )
        assert (row.n_baseline, row.n_current) == tuple(map(len, samples))


def test_timestamp_group_keys_are_preserved_in_non_utc_session(
    spark, baseline, current
):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        result_df = drift.ks_distances(
            build_sorted_runs(baseline), current.where("live_id < 2"), ["ts"]
        )
        assert set(result_df.toArrow()["ts"].to_pylist()) == {
            timestamp_at(0),
            timestamp_at(1),
        }


def test_empty_baseline_or_current_reports_no_drift(baseline, current):
    no_current = drift.ks_tests(build_sorted_runs(baseline), current.limit(0)).collect()
    assert {row[1:] for row in no_current} == {(2_000, 0, None, None, False)}
    no_baseline = drift.ks_tests(
        build_sorted_runs(baseline.limit(0)), current
    ).collect()
    assert {row[1:] for row in no_baseline} == {(0, 1_204, None, None, False)}
    assert drift.drift_distances(
        build_sorted_runs(baseline), current.limit(0)
    ).isEmpty()


def test_gauges_update_only_after_completed_checks(spark, folder):
    model = save_stump_model(spark, f"{folder}/model", 5)
    paths = (f"{folder}/baseline", f"{folder}/out")
    train_rows = [(i, float(i), i % 7, "calm") for i in range(100)]
    write_micro_batch(
        create_local_df(spark, train_rows, XY_FLOWS_SCHEMA), f"{folder}/flows"
    )
    drifted_df = live_flows(spark, [[500.0 + i, 50.0] for i in range(20)], "far")
    write_micro_batch(
        drifted_df.union(drifted_df).union(
            live_flows(spark, [[NAN, 1.0]], "broken", 99)
        ),
        f"{folder}/live",
    )

    def run_check():
        return sorted(check_instances(spark, f"{folder}/live", model, *paths).collect())

    def read_gauges():
        return sorted(
            store.read_table(spark, f"{folder}/out/gauges").drop("checked_at").collect()
        )

    assert run_check()[1] == ("far", 20, False, 0, 2, 0.0, "no_baseline")
    store_baseline(
        spark, f"{folder}/flows", model, paths[0], DriftParams(baseline_rows=50)
    )
    assert load_baseline(spark, paths[0]).index.rows.groupBy().sum("n").first() == (
        100,
    )
    with stopped_before("feature_tests"):
        run_check()
    assert read_gauges() == [("broken", False, 0), ("far", False, 0)]
    assert run_check() == [
        ("broken", 0, False, 0, 2, 0.0, "too_few_rows"),
        ("far", 20, True, 2, 2, 1.0, "ok"),
    ]
    assert read_gauges() == [("broken", False, 0), ("far", True, 2)]
