"""Named queries, each a function of ``(spark, data_dir)`` over a ``Warehouse`` directory.

A query passes tables to operators or jobs and defines the output columns. Queries that write files
use a new directory under ``spark.checkpoint.dir``; call the job directly to choose the path.

Queries that can be expressed in SQL have an independent DuckDB implementation in an adjacent
``.sql`` file.
"""
