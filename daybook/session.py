"""Spark session configuration for the CLI and concurrent execution of independent actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A load uses a few hundred generated classes; the default cache size of 100 would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few months of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder(app_name: str = "daybook") -> SparkSession.Builder:
    """Return a session builder with the library's config. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently so that straggler tasks don't leave the cluster idle.

    Results are returned in input order. An error is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
