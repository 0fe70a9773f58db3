"""Tests that an indexed drift check sorts and splits flows in one Python worker per task."""

from weirwatch.operators import baseline_index, distributions, drift
from weirwatch.session import cut_lineage


def test_current_flows_are_sorted_and_split_in_single_map_in_arrow(spark, monkeypatch):
    monkeypatch.setattr(distributions, "RANGE_ENTRIES", 100)
    flows_df = spark.range(400).selectExpr(
        "id live_id", "id div 200 period", "array(id / 2) features"
    )
    runs_df = distributions.build_sorted_runs(flows_df)
    index = baseline_index.BaselineIndex(
        cut_lineage(baseline_index.index_runs(runs_df, 1))
    )
    plans = []

    def record_plan_and_cut_lineage(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(baseline_index, "cut_lineage", record_plan_and_cut_lineage)
    result_df = drift.feature_tests(index, flows_df, ["period"]).select(
        "period", "n_current", "ks_d"
    )
    assert sorted(result_df.collect()) == [(0, 200, 0.5), (1, 200, 0.5)]
    assert index.rows.count() > 1
    assert [plan.count("MapInArrow") for plan in plans] == [1]
