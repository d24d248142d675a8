"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from quayside.queries import (
    analytics,
    files,
    loads,
    merges,
    operations,
    quality,
    schemas,
    views,
)

MODULES = (files, schemas, merges, loads, views, quality, operations, analytics)


def discover_queries(
    modules: Iterable[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
