"""Predefined queries over a folder of raw tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a full job write
to a new folder in the shared workspace and return the output read back from it. The ``*_sql``
modules compute the same results in DuckDB SQL as an independent check.
"""
