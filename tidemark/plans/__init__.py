"""Predefined plans for the warehouse described in ``warehouse``.

A plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write
tables use a new database in the shared directory, so they can run without affecting production
history tables.

Each constant ending in ``_SQL`` is the DuckDB reference query for the plan above it, written
against views named after the tables. The tests compare each plan's output with its reference query.
"""
