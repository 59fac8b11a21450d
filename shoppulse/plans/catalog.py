"""Catalog of all predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoppulse.plans import (
    feeds,
    items,
    learned,
    logins,
    marketing,
    orders,
    traffic,
    urls,
)


def all_plans() -> list[Callable[..., DataFrame]]:
    """Return all public functions defined in the plan modules."""
    return [
        function
        for module in (items, traffic, urls, marketing, logins, orders, feeds, learned)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]
