"""Helpers for creating a SparkSession and working with an externally managed one."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints so they don't accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each application runs a single job, so a class loader per stream would only recompile the same code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression slows down each micro-batch's planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tiffin", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Master and resources come from spark-submit or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting, such as ``10MB``, in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def get_settings_with_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with ``prefix``, with the prefix stripped."""
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark jobs concurrently in the caller's job group and wait for all results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
