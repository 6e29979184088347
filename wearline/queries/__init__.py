"""Predefined queries over a directory of fleet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files use a scratch
directory that exists for the lifetime of the application; use the jobs in ``wearline.plans`` and
``wearline.streaming`` for persistent output. The ``*_sql`` modules contain the equivalent DuckDB SQL.
"""
