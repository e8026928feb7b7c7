"""Built-in queries: functions that take a session and a dataset directory and return a DataFrame.

Each runs a job or an analysis on the Parquet tables described in :mod:`.dataset`. Queries that
write tables use a new warehouse in the session's checkpoint directory. If a query can be expressed
in SQL, its DuckDB equivalent is defined next to it as ``<NAME>_SQL`` and the tests compare the two.
Other SQL constants give exact reference values for approximate results or those that may vary.
"""
