"""Catalog of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from geopadron.plans import (
    cleaning,
    geocoding,
    models,
    people,
    quality,
    sections,
    streams,
    workbooks,
    zones,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        workbooks,
        cleaning,
        geocoding,
        zones,
        sections,
        quality,
        people,
        streams,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
