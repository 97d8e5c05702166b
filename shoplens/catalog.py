"""Names of every report and job, for the command-line runner."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import (
    attribution,
    clickflow,
    cohorts,
    customers,
    experiments,
    forecast,
    funnels,
    jobs,
    journeys,
    pages,
    paths,
    products,
    reach,
    reconcile,
    seasonality,
    traffic,
    visitors,
)
from shoplens.streaming import daily_traffic, open_carts, pageviews

MODULES = (
    traffic, seasonality, pages, experiments, funnels, paths, products, visitors, reach, jobs, attribution, clickflow,
    cohorts, customers, forecast, journeys, reconcile, daily_traffic, open_carts, pageviews,
)


def runnable() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of (spark, tables_dir) in the report, job and stream modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                    found[name] = fn
    return found
