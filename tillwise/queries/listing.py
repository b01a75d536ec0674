"""Discovery of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.queries import (
    cleaning,
    customers,
    dashboard,
    predictions,
    products,
    quality,
    report_sets,
    sales,
    streams,
    warehouse,
)

_QUERY_MODULES = (
    cleaning,
    quality,
    warehouse,
    report_sets,
    sales,
    customers,
    products,
    dashboard,
    streams,
    predictions,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
