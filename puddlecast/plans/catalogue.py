"""Discover and run the named queries."""

import inspect
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from puddlecast.plans import (
    conditions,
    features,
    history,
    ingestion,
    monitoring,
    quality,
    service,
    streams,
    training,
)

_QUERY_MODULES = (
    ingestion,
    service,
    history,
    quality,
    features,
    conditions,
    monitoring,
    training,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    run_time: datetime,
    output: str | None = None,
) -> DataFrame:
    """Run a query as of ``run_time``. Date ranges and test holdouts are based on the previous calendar month."""
    query_fn = discover_queries()[name]
    last_month_end = run_time.date() - timedelta(days=run_time.day)
    available_kwargs = {
        "output": output,
        "run_time": run_time,
        "today": run_time.date(),
        "start": last_month_end.replace(day=1),
        "end": last_month_end,
        "test_from": last_month_end.replace(day=1),
    }
    accepted_params = inspect.signature(query_fn).parameters
    return query_fn(
        spark,
        data_dir,
        **{
            key: available_kwargs[key]
            for key in available_kwargs
            if key in accepted_params
        }
    )
