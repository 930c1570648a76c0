"""Discovery of predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from changelake.plans import (
    checks,
    decoding,
    history,
    intake,
    learning,
    loads,
    monitoring,
    statistics,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    decoding,
    loads,
    streams,
    statistics,
    history,
    checks,
    monitoring,
    intake,
    upkeep,
    learning,
)


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
