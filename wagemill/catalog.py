"""Discover the library's jobs and index them by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from wagemill import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in `plans` and `streaming` that require only `spark` and `data_dir`, by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if function.__module__ == module.name and _is_job(function):
                    jobs[name] = function
    return jobs
