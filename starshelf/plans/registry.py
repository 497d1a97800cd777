"""Query registry used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starshelf.plans import (
    deliveries,
    encodings,
    links,
    models,
    prices,
    products,
    quality,
    ratings,
    reviewers,
)

_QUERY_MODULES = (
    reviewers,
    ratings,
    prices,
    products,
    links,
    quality,
    deliveries,
    encodings,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
