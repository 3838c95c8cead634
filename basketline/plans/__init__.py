"""Predefined queries. Each takes a session and a directory of tables, and returns a DataFrame.

The input directory is only read. Queries that write do so under the session's shared directory
and return the data read back. Each ``*_sql`` module reimplements its sibling module's queries in
DuckDB SQL, as an independent reference for the tests.
"""
