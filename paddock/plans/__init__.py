"""Job plans: each takes DataFrames and returns the DataFrame a job publishes.

Modules that can state their result in SQL carry it as a ``*_SQL`` constant
written for DuckDB over the landing tables (``landing_<dataset>``); the tests
run both and compare.
"""
