"""Saved queries: the library's jobs and reports, run against the tables in a data directory.

Each takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables use a new
warehouse under `spark.checkpoint.dir` and read their results back from it. The `sql` directory
contains plain SQL reference implementations of most queries, for use in tests.
"""
