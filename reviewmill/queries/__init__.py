"""Predefined queries. Each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds the tables described in ``reviewmill.sources.inputs``. A query that writes tables
uses its own warehouse in the shared folder and never modifies its input.

Each module has a companion ``<module>_sql`` with a DuckDB reference implementation of the queries that
can be expressed in SQL. The tests compare the two.
"""
