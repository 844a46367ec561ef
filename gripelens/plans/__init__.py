"""Named queries. Each takes a SparkSession and the directory containing the input tables.

Queries that write output use a new workspace in the shared scratch space; to keep the output, call
the underlying job with your own workspace. Each module has a companion ``_sql`` module with
equivalent DuckDB SQL, which the tests use as a reference.
"""
