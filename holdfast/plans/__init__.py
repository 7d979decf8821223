"""Predefined queries. Each takes a SparkSession and a directory of tables and returns a DataFrame.

Queries that run a full job write its outputs to a new scratch directory, so the input tables are
never modified. The ``*_sql`` modules define the expected results in DuckDB SQL.
"""
