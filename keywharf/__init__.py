"""Spark jobs that turn raw tables and landed JSON into keyed tables, reports and message feeds."""

__version__ = "0.1.0"
