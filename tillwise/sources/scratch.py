"""Persist intermediate results to shared cluster storage so that they survive executor loss."""

import tempfile
from functools import cache
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import files

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_setup_lock = Lock()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without the setting."""
    context = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        if context.getCheckpointDir() is None:
            if not configured_dir and context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="tillwise-")
            )
        return configured_dir or context.getCheckpointDir()


@cache
def _get_session_dir(spark: SparkSession, parent: str) -> str:
    session_dir = f"{parent.rstrip('/')}/tillwise-{uuid4().hex}"
    files.make_session_folder(spark, session_dir)
    return session_dir


def make_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique temporary path that is cleaned up on application exit."""
    return (
        f"{_get_session_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it can be reused without recomputation.

    This enables column pruning and gives Spark accurate size statistics, so the result is broadcast only if it is small.
    """
    path = make_scratch_path(df.sparkSession)
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release_materialized_tables(*tables: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        file_system, hadoop_path = files.resolve_hadoop_path(
            table.sparkSession, _materialized_paths.pop(table)
        )
        file_system.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage while preserving partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
