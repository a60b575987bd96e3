"""Predefined queries that run the operators and jobs on a directory of standard input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Jobs write to a new directory under
the session's checkpoint directory. Constants ending in ``_SQL`` hold the equivalent DuckDB queries,
which run against views named after the tables. The tests compare the two results.
"""
