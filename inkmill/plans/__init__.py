"""Predefined queries: functions that take ``(spark, folder)`` and read a library's tables.

Queries that can be expressed in SQL have an equivalent DuckDB statement, ``<NAME>_SQL``, in the
same module. It is a simple, single-node reference implementation that tests compare results against.
"""
