"""Registry of named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlayers.queries import (
    behaviour,
    features,
    ingestion,
    medallion,
    monitoring,
    predictions,
    quality,
    state,
    steps,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    state,
    features,
    quality,
    medallion,
    upkeep,
    monitoring,
    behaviour,
    streams,
    predictions,
    steps,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
