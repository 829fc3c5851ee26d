"""Predefined queries of the form ``(spark, tables_dir) -> DataFrame`` over a folder of landed Parquet tables.

Queries that run a job write its outputs to a scratch folder. Each module has a companion ``*_sql`` module with an
independent DuckDB SQL reference implementation, which the tests compare results against.
"""
