"""Query registry. Each query takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from farehouse.audits import queries as audits
from farehouse.cleaning import queries as cleaning
from farehouse.models import queries as models
from farehouse.plans import fact_queries, lookup_queries, trip_queries
from farehouse.reports import queries as reports
from farehouse.sources import queries as sources
from farehouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES = discover_queries(
    reports,
    audits,
    cleaning,
    sources,
    trip_queries,
    lookup_queries,
    fact_queries,
    streaming,
    models,
)
