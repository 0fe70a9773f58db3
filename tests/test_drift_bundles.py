"""Tests that many groups are joined to a small baseline in bundles of bounded size."""

from weirwatch.operators import baseline_index, distributions
from weirwatch.session import cut_lineage


def test_bundle_size_is_bounded_with_many_instances(spark):
    runs_df = distributions.build_sorted_runs(
        spark.range(50).selectExpr("array(id / 2) AS features")
    )
    index = baseline_index.BaselineIndex(
        cut_lineage(baseline_index.index_runs(runs_df, 1))
    )
    current_df = spark.range(600).selectExpr(
        "id AS instance",
        "0 AS feature_idx",
        "500L AS n",
        "CAST(sequence(1, 500) AS array<double>) AS values",
        "array_repeat(1L, 500) AS counts",
        "0 AS range_no",
    )
    bundles = (
        index._bundles(current_df, ["instance"]).select("current.instance").collect()
    )
    assert sorted(instance for (bundle,) in bundles for instance in bundle) == list(
        range(600)
    )
    assert max(len(bundle) for (bundle,) in bundles) < 200
