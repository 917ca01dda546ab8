"""Predefined queries that take a SparkSession and a raw data directory and return a DataFrame.

Queries compose the library's components and use the default settings unless overridden. Those that
write output use a new directory under `spark.checkpoint.dir`; call the underlying job to choose the
path. `sql/` holds independent DuckDB implementations, and the tests compare the results of both.
"""
