"""Named queries: functions that take (spark, data_dir) and compose operators over a directory of input tables.

Queries that persist tables take a third argument, ``target``. If it is omitted, they write to scratch space.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "warehouse",
    "dashboard",
    "quality",
    "pages",
    "catalog",
    "market",
    "estimates",
    "learning",
    "incremental",
    "streams",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``AREAS`` modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{area}") for area in AREAS)
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
