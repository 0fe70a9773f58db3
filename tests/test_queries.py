"""Tests that every catalogue query expressible in SQL matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from weirwatch.queries import (
    drift_sql,
    evaluation_sql,
    monitoring_sql,
    preparation_sql,
    serving_sql,
)
from weirwatch.queries.catalogue import QUERIES

SQL_STATEMENTS = {
    name.lower(): sql
    for module in (
        preparation_sql,
        evaluation_sql,
        serving_sql,
        drift_sql,
        monitoring_sql,
    )
    for name, sql in vars(module).items()
    if name.lower() in QUERIES
}


@pytest.fixture(scope="module")
def running(spark, data_dir, request):
    """Yield futures for the selected queries, run concurrently as one leaves most cores idle."""

    def run_query(name: str):
        result_df = QUERIES[name](spark.newSession(), data_dir)
        return result_df, result_df.toArrow()

    selected_tests = [
        test for test in request.session.items if "running" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            test.callspec.id: pool.submit(run_query, test.callspec.id)
            for test in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(running, data_dir, name, capsys):
    result_df, rows = running[name].result()
    assert_same_rows(rows, run_sql(SQL_STATEMENTS[name], data_dir))
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    QUERIES["ab_agreement_matrix"](spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(ab_mode,shadow)" in plan
    assert "latency_s" not in plan and "confidence" not in plan
