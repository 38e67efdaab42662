"""Registry for looking up the library's queries and commands by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "storylake.plans.ingest",
    "storylake.plans.reports",
    "storylake.plans.archive",
    "storylake.plans.upkeep",
    "storylake.plans.trends",
    "storylake.plans.threads",
    "storylake.plans.estimates",
    "storylake.streaming",
    "storylake.models",
)


def _get_public_functions(module_name: str) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for name, member in vars(import_module(module_name)).items()
        if inspect.isfunction(member)
        and member.__module__ == module_name
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``(spark, data_dir)`` functions in each package's ``queries`` module, by name."""
    package_queries = (
        _get_public_functions(f"{package}.queries") for package in PACKAGES
    )
    return {
        name: query for queries in package_queries for name, query in queries.items()
    }


def get_all_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the commands that operate on an existing lake, by name."""
    return _get_public_functions("storylake.commands")
