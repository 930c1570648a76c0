"""Predefined queries over a directory of exports, each a function of ``(spark, data_dir)``.

A query that needs tables runs its job in a new warehouse under the session's shared directory and
returns the data that the job wrote. Each module has a matching ``*_sql`` module with independent
DuckDB reference queries, which the tests use to verify results.
"""
