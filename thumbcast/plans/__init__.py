"""User-facing Spark jobs.

Every job takes ``(spark, inputs)`` and returns its main result as a DataFrame. ``inputs`` is a directory of tables or a
mapping from table name to a path or DataFrame (see :mod:`thumbcast.sources.tables`). Jobs that write also take
``output``. The ``*_sql`` module next to each job module holds the equivalent DuckDB queries, used as test references.
"""
