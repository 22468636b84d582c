"""Hash-bucketed Parquet tables. Matching bucketing allows joins and aggregations on the bucket keys without a shuffle."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import files
from tillwise.sources.versions import TableVersion, VersionedTable

# Let Spark skip the shuffle when the join keys are a superset of the bucket keys, and use the bucket files' sort order.
BUCKETED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table, as bucketing requires the catalog. On exit, drop the table but keep its files."""
    name = f"tillwise_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths against the warehouse directory."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` buckets hashed on `keys`. Files are sorted by `order` (declared to readers), or by `keys` if unset."""

    count: int
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()

    def _write(self, partitioned_df: DataFrame, path: str) -> None:
        writer = partitioned_df.write.bucketBy(self.count, *self.keys).sortBy(
            *(self.order or self.keys)
        )
        with _temporary_table_name(partitioned_df.sparkSession) as name:
            writer.saveAsTable(name, "parquet", path=path)

    def publish(self, df: DataFrame, table: VersionedTable) -> None:
        """Publish a new table version with one sorted file per bucket, for `read_bucketed_table` or any other reader."""
        version_path = table.unused_path()
        self._write(
            df.repartition(self.count, *self.keys),
            _qualify_path(table.spark, version_path),
        )
        table.publish(TableVersion((version_path,), df.schema), bucketing=vars(self))

    def write_distinct(self, df: DataFrame, path: str) -> None:
        """Deduplicate and write one sorted file per bucket to a new directory, using a single shuffle."""
        self._write(df.repartition(self.count, *self.keys).distinct(), path)

    def read(
        self, spark: SparkSession, parent: str, folders: Sequence[str], schema: str
    ) -> DataFrame:
        """Read directories with this bucketing as a single table, regardless of which session wrote them."""
        pattern = parent + "/{" + ",".join(folders) + "}"
        location = pattern.replace("\\", "\\\\").replace("'", "\\'")
        sort_clause = f"SORTED BY ({', '.join(self.order)})" if self.order else ""
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet "
                f"CLUSTERED BY ({', '.join(self.keys)}) {sort_clause} INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(name)


def read_bucketed_table(table: VersionedTable) -> DataFrame:
    """Read the current version of a table, preserving any bucketing it was published with."""
    manifest = table.manifest()
    version = table.version()
    if not (layout := manifest.get("bucketing")):
        return version.read(table.spark)
    bucket_spec = BucketSpec(
        layout["count"], tuple(layout["keys"]), tuple(layout["order"])
    )
    schema = version.schema.toNullable().toDDL()
    return bucket_spec.read(
        table.spark, _qualify_path(table.spark, table.path), manifest["folders"], schema
    )
