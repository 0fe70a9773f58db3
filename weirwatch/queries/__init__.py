"""Built-in queries: functions of ``(spark, data_dir)`` over a directory of the standard tables.

A query that runs a job writes the job's output under the shared checkpoint directory and returns
the stored result. The ``*_sql`` modules provide DuckDB reference SQL for the tests.
"""
