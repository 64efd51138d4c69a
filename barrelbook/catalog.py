"""Registry of named queries: the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "feeds",
    "calendars",
    "prices",
    "volumes",
    "exposure",
    "quality",
    "models",
    "plans",
    "streaming",
)


def get_named_queries(topic: str | None = None) -> dict[str, Callable[..., DataFrame]]:
    """Return the queries for one or all topics. Each takes a session and a snapshot directory."""
    topics = [topic] if topic else TOPICS
    modules = [import_module(f"barrelbook.{name}.queries") for name in topics]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
