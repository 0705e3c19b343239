"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, tables)``, where ``tables`` is the directory, and returns a DataFrame.
Queries that write output use a new workspace in the session's shared directory. To set the output
paths, call the underlying job in ``tracksieve.plans`` or ``tracksieve.streaming``. The ``*_sql``
modules contain equivalent DuckDB SQL, which the tests use as a reference.
"""
