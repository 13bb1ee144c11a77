"""Registry of built-in queries by name. Each takes a SparkSession and the shop's data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks.learning import queries as learning
from tillworks.plans import queries as plans
from tillworks.quality import queries as quality
from tillworks.reports import queries as reports
from tillworks.streaming import queries as streaming

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the five `queries` modules, keyed by name."""
    return {
        name: member
        for module in (plans, streaming, quality, reports, learning)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
