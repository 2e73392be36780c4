"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of ``<table>.parquet`` tables.

The input directory is never modified. Queries that run a job use a new working directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules define equivalent queries in DuckDB SQL, and the tests compare the results.
"""
