"""Predefined queries over a directory of tables, each a function of (spark, data_dir)."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from oddsmill.queries import (
    batters,
    boards,
    health,
    ingest,
    lines,
    markets,
    scores,
    steps,
    storage,
    streams,
)

QUERY_MODULES = (
    boards,
    lines,
    markets,
    scores,
    batters,
    health,
    storage,
    steps,
    ingest,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
