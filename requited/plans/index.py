"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from requited.plans import (
    accounts,
    analytics,
    dashboard,
    graphs,
    lake,
    learning,
    live,
    logs,
    matching,
    streams,
    timelines,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (
        matching,
        logs,
        lake,
        timelines,
        accounts,
        live,
        dashboard,
        streams,
        analytics,
        graphs,
        learning,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
