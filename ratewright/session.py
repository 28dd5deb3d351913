"""SparkSession creation, configuration and parallelism helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Fleet accounts and blanket policies skew the join keys. Splitting the skewed partitions
    # is worthwhile even when it introduces an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_STEPS = 8


def build_session(
    app_name: str = "ratewright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str, default: object) -> str:
    """Return the session config value `spark.ratewright.<name>`, used for settings shared by all jobs."""
    return spark.conf.get(f"spark.ratewright.{name}", str(default))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently, based on its default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the number of task slots, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_task_slots(spark)
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent steps in a thread pool so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_STEPS) as pool:
        # Each step gets its own copy of the caller's job group and context variables.
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
