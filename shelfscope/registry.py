"""Registry of queries and jobs by name, for the CLI and for tools that enumerate them."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PLAN_PACKAGES = (
    "catalog",
    "audit",
    "listings",
    "options",
    "census",
    "search",
    "intake",
)
STREAM_MODULES = ("catalog", "prices", "options", "census", "results")


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a session and a folder of input tables."""
    return discover_entry_points(
        *(f"plans.{package}.queries" for package in PLAN_PACKAGES), "streaming.queries"
    )


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Each takes a session and its input and output locations."""
    batch_modules = (
        f"plans.{package}.jobs" for package in PLAN_PACKAGES if package != "listings"
    )
    return discover_entry_points(
        *batch_modules, *(f"streaming.{stream}" for stream in STREAM_MODULES)
    )


def discover_entry_points(*module_names: str) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions defined in the modules that are annotated to return a DataFrame."""
    modules = [import_module(f"shelfscope.{name}") for name in module_names]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and member.__annotations__.get("return") == "DataFrame"
        and not name.startswith("_")
    }
