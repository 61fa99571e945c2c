"""Utilities for creating and configuring Spark sessions and running concurrent jobs."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8
MAX_SPLIT_BYTES = 16 * 2**20

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A load runs many short streaming queries with similar plans. Let them share generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_settings_lock = Lock()
_previous_conf_values: dict[tuple[int, str], list[str]] = defaultdict(list)


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, by default with the UTC time zone and the Spark UI disabled."""
    builder = SparkSession.builder.appName("farehouse")
    return builder.config(map={**_DEFAULTS, **(overrides or {})}).getOrCreate()


def clone_session(spark: SparkSession, changes: Mapping[str, str]) -> SparkSession:
    """Create a session with the same config, including runtime settings, and apply ``changes``."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **changes,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value.

    If contexts overlap across threads, the original value is restored when the last one exits.
    """
    with _settings_lock:
        _previous_conf_values[id(spark), key].append(spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(key, _previous_conf_values[id(spark), key].pop())


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap input splits at ``MAX_SPLIT_BYTES``, or at the session's limit if lower.

    A task in a partitioned write sorts all its rows, which take about 15 times their Parquet size
    in memory. With Spark's default 128 MB splits, that would require gigabytes per task.
    """
    key = "spark.sql.files.maxPartitionBytes"
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    configured_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return setting(spark, key, str(min(configured_bytes, MAX_SPLIT_BYTES)))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently so that small ones don't leave the cluster idle.

    Waits for all jobs to finish, then raises the first failure in submission order, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
