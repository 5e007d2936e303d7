"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.queries import (
    audits,
    business,
    customers,
    dashboards,
    incremental,
    medallion,
    model_quality,
    models,
)

_QUERY_MODULES = (
    medallion,
    business,
    dashboards,
    audits,
    customers,
    models,
    model_quality,
    incremental,
)


@dataclass(frozen=True)
class Query:
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
