"""SparkSession creation, configuration and concurrency utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The batch job has more distinct stages than the default 100 entries, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A single session doesn't need an isolated class loader, which slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("tillwise")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as ``10MB`` in bytes, or 0 if it is negative (disabled)."""
    value = spark.conf.get(key)
    java_utils = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils
    return 0 if value.startswith("-") else java_utils.byteStringAsBytes(value)


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs don't underutilize the cluster.

    Returns results in input order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        thread_targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def for_each_table(
    tables: Mapping[str, DataFrame], action: Callable[[str, DataFrame], T]
) -> dict[str, T]:
    """Run ``action(name, df)`` on all tables concurrently and return the results by table name."""
    spark = next(iter(tables.values())).sparkSession
    table_actions = (partial(action, name, df) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, table_actions)))
