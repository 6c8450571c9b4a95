"""Discover and run named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hitloom.queries import (
    end_to_end,
    intake,
    live,
    navigation,
    prediction,
    quality,
    traffic,
    unusual,
    visitors,
)
from hitloom.sources.tables import write_tables

TOPICS = (
    intake,
    quality,
    navigation,
    traffic,
    visitors,
    unusual,
    prediction,
    live,
    end_to_end,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the ``TOPICS`` modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> dict[str, DataFrame]:
    """Run a named query against a data directory and write the result to a table of the same name."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"Unknown query {name!r}; choose from {', '.join(queries)}")
    return write_tables(spark, {name: queries[name](spark, data_dir)}, output)
