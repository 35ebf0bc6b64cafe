"""Runnable queries and jobs: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the project's tables as ``<name>.parquet``. Where a
query's result can be stated in plain SQL, the SQL sits beside it as a module
constant; the test suite runs it in DuckDB over the same files and compares.
"""
