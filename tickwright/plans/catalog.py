"""Discover plans and load their equivalent SQL queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tickwright import plans

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all plans by name. Plans are the public functions of the modules in this package's subpackages."""
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
        if not module_info.ispkg and module_info.name != __name__
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(plan: Plan) -> str | None:
    """Return a plan's self-contained DuckDB query, if it has one. The query reads views named after the tables."""
    sql_file = files(plan.__module__.rpartition(".")[0]) / f"{plan.__name__}.sql"
    return (
        with_cleaned_feeds(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def with_cleaned_feeds(query: str) -> str:
    """Prepend the shared cleaned-feed definitions to a DuckDB query so that it can reference them."""
    cleaned_feeds_sql = (files(plans) / "cleaned_feeds.sql").read_text("utf-8")
    return f"{cleaned_feeds_sql}\nSELECT * FROM (\n{query})"
