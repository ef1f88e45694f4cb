"""Predefined queries over the tables in a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also take an
``output_dir``, which defaults to a new directory in the shared scratch space. Where a query can be
expressed in plain SQL, the equivalent DuckDB statement is defined next to it and the tests compare the two.
"""
