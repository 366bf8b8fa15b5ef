"""Queries and jobs: functions of (spark, tables_dir, parameters) returning DataFrames.

``tables_dir`` holds the input tables as ``{name}.parquet``.  Each query
reads only the tables it needs and leaves scan pruning, predicate pushdown
and join strategy to Catalyst.
"""
