"""Discovery of built-in jobs: public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tiffin import models, plans, reports, streaming, warehouse

Job = Callable[[SparkSession, str], DataFrame]

_OPTION_PARSERS = {int: int, date: date.fromisoformat, datetime: datetime.fromisoformat}


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package in (plans, warehouse, streaming, reports, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs |= {
                name: job
                for name, job in functions
                if job.__module__ == module_info.name and _is_job(job)
            }
    return jobs


def summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def parse_options(job: Job, settings: Iterable[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into job keyword arguments, inferring each type from the parameter's default."""
    parameters = inspect.signature(job).parameters.values()
    parsers = {
        param.name: _OPTION_PARSERS[type(param.default)]
        for param in parameters
        if type(param.default) in _OPTION_PARSERS
    }
    options = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in parsers:
            raise ValueError(
                f"{job.__name__} has no option {name}; it has: {', '.join(parsers) or 'none'}"
            )
        options[name] = parsers[name](raw_value)
    return options


def _is_job(func: Callable) -> bool:
    parameters = list(inspect.signature(func).parameters)
    return parameters[:2] == ["spark", "data_dir"] and not func.__name__.startswith("_")
