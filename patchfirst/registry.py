"""Discover named queries: public functions taking (spark, data_dir) in each ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = ("plans", "history", "quality", "reports", "models", "streaming")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    modules = (
        import_module(f"patchfirst.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
