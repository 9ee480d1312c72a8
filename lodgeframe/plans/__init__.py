"""Runnable jobs. Each takes ``(spark, data_dir, **params)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Every job by name, for the command line and for scheduling tools."""
    from lodgeframe.plans import changes, dashboard, features, feeds, loads, lookups, reports, stays
    from lodgeframe.streaming import jobs as streams

    jobs: dict[str, Callable[..., DataFrame]] = {}
    for module in (reports, lookups, stays, changes, feeds, loads, features, dashboard, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = list(getattr(fn, "__code__").co_varnames[:2]) if hasattr(fn, "__code__") else []
                if params == ["spark", "data_dir"]:
                    jobs[name] = fn
    return jobs
