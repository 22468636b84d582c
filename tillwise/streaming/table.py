"""Versioned tables updated by streaming micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwise.sources.versions import TableVersion, VersionedTable


@dataclass(frozen=True)
class StreamedTable:
    """A table that starts empty and gets one version per micro-batch.

    If `key` names a low-cardinality partition column, each batch rewrites only the affected partitions and reuses
    the previous version's files for the rest.
    """

    path: str
    schema: str
    key: str | None = None

    def current(self, table: VersionedTable) -> TableVersion:
        return (
            table.version()
            if table.exists
            else TableVersion((), StructType.fromDDL(self.schema), keyed=True)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.current(VersionedTable(spark, self.path)).read(spark)


class BatchTransaction:
    """One micro-batch's update to a table. Staged writes are visible only to this transaction until published.

    The batch ID is committed in the same manifest as the data, so `is_published` can detect a replayed batch.
    """

    def __init__(self, spark: SparkSession, table: StreamedTable, batch_id: int):
        self.spark = spark
        self.key = table.key
        self.batch_id = batch_id
        self.stored = VersionedTable(spark, table.path)
        self.version = table.current(self.stored)
        last_batch_id = self.stored.manifest()["batch"] if self.stored.exists else -1
        if batch_id < last_batch_id:
            raise ValueError(
                f"{table.path} holds batch {last_batch_id}, so batch {batch_id} is from another checkpoint"
            )
        self.is_published = batch_id == last_batch_id

    def rows(self) -> DataFrame:
        return self.version.read(self.spark)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose partition key appears in `keys_df`, without scanning other partitions."""
        partition_values = (
            keys_df.select(col(self.key).cast("string")).distinct().collect()
        )
        return self.version.only(value for (value,) in partition_values).read(
            self.spark
        )

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage an overwrite (of matching partitions only, if keyed) and return its rows, keeping extra columns."""
        staged_version = (
            self.stored.stage_by_key(df, self.key)
            if self.key
            else self.stored.stage(df)
        )
        self.version = replace(
            staged_version.over(self.version) if self.key else staged_version,
            schema=self.version.schema,
        )
        return staged_version.read(self.spark)

    def publish(self) -> None:
        self.stored.publish(self.version, batch=self.batch_id)


def process_available_batches(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> None:
    """Process every file that has arrived since the checkpoint, then stop."""
    writer = stream_df.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.trigger(availableNow=True).start().awaitTermination()
