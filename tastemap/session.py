"""Spark session setup and concurrent execution of independent jobs."""

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

CONCURRENT_JOBS = 8

# DataFrame debugging records each column's Python call site, costing several JVM calls per column.
SESSION_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}


def start_session() -> SparkSession:
    return (
        SparkSession.builder.appName("tastemap")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def run_concurrently(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions in threads that inherit the caller's job group and context."""
    if len(actions) <= 1:
        return [action() for action in actions]
    spark = SparkSession.active()
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(contextvars.copy_context().run), action
            )
            for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
