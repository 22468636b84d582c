"""Materialization of intermediate tables, and a commit log for incrementally updated stores."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import files
from tillwise.sources.scratch import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as an action ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and read it back, so it survives executor loss."""
    with short_lived_shuffles(df.sparkSession):
        return materialize(df)


class CommitLog:
    """Versioned state log for a single-writer store.

    Data is written to new directories and becomes visible only when a committed state references them. A commit is a
    single rename, so an interrupted write leaves the previous state intact. Nothing is ever overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str, initial: dict):
        self.spark = spark
        self.path = path.rstrip("/")
        self.initial = initial

    def latest(self) -> dict:
        names = files.list_child_names(self.spark, f"{self.path}/log")
        return (
            files.read_json(self.spark, f"{self.path}/log/{names[-1]}")
            if names
            else self.initial | {"version": 0}
        )

    def commit(self, base_state: dict, **updates: object) -> None:
        """Commit `base_state` with `updates` as the next version. Fails if another writer already committed it."""
        version = base_state["version"] + 1
        temp_path = f"{self.path}/log/_{uuid4().hex}.json"
        files.write_json(
            self.spark, temp_path, base_state | updates | {"version": version}
        )
        files.rename(self.spark, temp_path, f"{self.path}/log/{version:012}.json")

    def write(self, prefix: str, df: DataFrame) -> str:
        """Write a DataFrame to a new directory and return its relative path for use in a commit."""
        rel_path = f"{prefix}/{uuid4().hex}"
        with short_lived_shuffles(self.spark):
            df.write.parquet(f"{self.path}/{rel_path}")
        return rel_path

    def read(self, rel_paths: list[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{rel_path}" for rel_path in rel_paths)
        )
