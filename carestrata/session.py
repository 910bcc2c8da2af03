"""Spark session setup for the CLI, and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Intermediate tables hold patient data, so they should not outlive their job.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Speculative execution would duplicate a task's paid model calls.
    "spark.speculation": "false",
    # Jobs run many similar plans, whose generated classes the default cache of 100 would evict.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every Column operation dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If omitted, `master` comes from spark-submit."""
    builder = SparkSession.builder.appName("carestrata").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that small ones do not leave the cluster idle.

    All actions finish before the first error, if any, is raised.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
    return [future.result() for future in futures]
