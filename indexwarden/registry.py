"""Registry of query entry points by name, used by the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "day_checks",
    "imports",
    "actions",
    "sectors",
    "master",
    "indexes",
    "streaming",
    "models",
)


def get_area_queries(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the functions defined in an area's `queries` module; each takes `(spark, data_dir)`."""
    module = import_module(f"indexwarden.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
