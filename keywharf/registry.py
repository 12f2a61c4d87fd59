"""Discover the built-in queries and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from keywharf.plans.messages import queries as messages
from keywharf.plans.music import queries as music
from keywharf.plans.responses import queries as responses
from keywharf.plans.steps import queries as steps
from keywharf.plans.trips import queries as trips
from keywharf.plans.weather import queries as weather
from keywharf.plans.workflows import queries as workflows
from keywharf.sources.tables import Source

Query = Callable[[SparkSession, Source], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (trips, music, weather, messages, responses, workflows, steps)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_parameter_defaults(query: Query) -> dict[str, object]:
    """Return the default value of each query parameter after ``spark`` and ``source``."""
    _spark, _source, *extra_parameters = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in extra_parameters}


def read_reference_sql(query: Query) -> str | None:
    """Read a query's DuckDB reference SQL from its package's ``sql`` directory, or return ``None`` if it has none."""
    if not (package := inspect.getmodule(query).__package__):
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
