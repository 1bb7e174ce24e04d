"""Job discovery by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in `plans` that take `(spark, source, ...)`, excluding `read_` helpers."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_job_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "source",
            ]
            if (
                has_job_signature
                and function.__module__ == module.__name__
                and not name.startswith(("_", "read_"))
            ):
                jobs[name] = function
    return jobs
