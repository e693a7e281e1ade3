"""Predefined queries: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that run a job use a new temporary lake and the offline stub models.
Each module has a matching `<module>_sql` with equivalent DuckDB SQL, which the tests use as a reference.
"""
