"""Tests that large iterables of rows, such as boosted model nodes, are converted incrementally."""

import tracemalloc

from weirwatch.session import create_local_df


def test_create_local_df_does_not_buffer_all_rows_as_python_objects(spark):
    schema = "node_no int, threshold double"
    assert create_local_df(spark, [], schema).collect() == []
    tracemalloc.start()
    try:
        df = create_local_df(spark, ((i, i / 2) for i in range(60_001)), schema)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert df.collect() == [(i, i / 2) for i in range(60_001)]
    assert peak_bytes < 6_000_000
