"""ETL jobs and analyses, with one package per domain.

Modules contain functions that operate on DataFrames. Each package's ``queries`` module exposes them as
``(spark, source)`` entry points over a directory of tables, and its ``sql`` directory holds equivalent DuckDB queries.
"""
