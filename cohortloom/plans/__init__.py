"""Predefined queries. Each takes a SparkSession and the directory containing the shop's tables.

Queries that can be expressed in SQL have an accompanying ``*_SQL`` constant with the DuckDB
equivalent, over views named after the tables. Tests compare each query with its reference SQL.
"""
