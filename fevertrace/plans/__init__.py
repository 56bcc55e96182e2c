"""Predefined analyses. Each takes a SparkSession and the directory containing the source tables.

Each module has a companion ``*_sql.py`` with equivalent DuckDB SQL queries, used by the tests.
"""
