"""SparkSession builders and helpers for running independent actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that costs an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Local mode runs many short jobs, so these settings reduce the fixed overhead per job.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.maxPlanStringLength": "100000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}

# Delete shuffle files as soon as an action completes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    app_name: str = "tillwise", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Master and resources come from `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def local_session(
    cores: int, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for tests and development."""
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    return build_session(settings=LOCAL_SETTINGS | resource_settings | (settings or {}))


def new_session_with_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> SparkSession:
    """Clone the session to isolate a job's configuration, applying `defaults` for any unset keys."""
    # `newSession` would lose configuration set after startup, and not all of it can be set again.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key in defaults.keys() - spark.conf.getAll.keys():
        session.conf.set(key, defaults[key])
    return session


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 16
) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs use capacity left idle by large ones."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class shared_property(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with instance.__dict__.setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
