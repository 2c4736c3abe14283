"""Catalog of named queries exposed by the CLI."""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "plans",
    "reports",
    "stock",
    "quality",
    "replanning",
    "tracing",
    "sketches",
    "models",
    "jobs",
    "steps",
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a query module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_topic_queries(topic: str) -> dict[str, Query]:
    return get_module_queries(importlib.import_module(f"stockflow.{topic}.queries"))


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and the input data directory."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
