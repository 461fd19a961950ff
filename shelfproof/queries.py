"""Every ready-made query by name. Each takes a session and a folder of tables."""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "publish",
    "dismissals",
    "sources",
    "operators",
    "analytics",
    "quality",
    "changes",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of each package's ``queries`` module."""
    modules = [import_module(f"shelfproof.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if getattr(function, "__module__", None) == module.__name__
        and not name.startswith("_")
    }
