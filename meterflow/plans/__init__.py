"""Predefined queries and jobs over the fleet tables.

A query takes ``(spark, data_dir)`` and returns a DataFrame. A job also takes ``output_dir``, writes its
tables there, then reads back and returns the main one; without ``output_dir`` it writes to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference queries for the corresponding module, which the
tests use as an independent check.
"""
