"""Predefined queries, each a function of (spark, location).

``location`` is a plain database or a store. A query selects the tables and dates and delegates to
the rest of the package. Queries that write use a new store in the shared scratch directory and
never modify ``location``, so they also serve as dry runs on real data.

Each module ``x`` has a companion ``x_sql`` with reference implementations in DuckDB SQL. That SQL
is written for clarity rather than speed, and the tests compare the query results against it.
"""
