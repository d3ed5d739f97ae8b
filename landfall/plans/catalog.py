"""Looks up the built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from landfall.plans import (
    feeds,
    forecasts,
    history,
    listings,
    loads,
    notifications,
    quality,
    scans,
    streams,
)

JOB_MODULES = (
    streams,
    loads,
    feeds,
    scans,
    notifications,
    listings,
    quality,
    history,
    forecasts,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all job modules, keyed by name and in definition order."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
