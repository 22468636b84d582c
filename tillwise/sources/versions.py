"""Tables stored as immutable versions, each published by an atomic manifest commit.

Data is written once, to a new directory that is not yet visible to readers. The version is then committed by renaming
a small manifest, `_versions/<number>.json`, which lists its directories and schema. A failed write leaves the previous
version intact, readers keep the snapshot they opened, and nothing is ever overwritten or deleted.
"""

import posixpath
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from tillwise.operators.rows import union_all
from tillwise.sources import files

PARTITION_COLUMN = "of_key"

# Spark's placeholder for a null or empty value in a partition directory name.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _parse_partition_value(folder: str) -> str:
    return unquote(posixpath.basename(folder).removeprefix(f"{PARTITION_COLUMN}="))


@dataclass(frozen=True)
class TableVersion:
    """The Parquet directories that make up a table version. If `keyed`, each is the partition for one key value."""

    folders: tuple[str, ...]
    schema: StructType
    keyed: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read this version, preserving the original column order even if it has no rows."""
        path_groups = (
            [self.folders] if self.keyed else [[folder] for folder in self.folders]
        )
        return union_all(
            spark.read.schema(self.schema).parquet(*paths).to(self.schema.toNullable())
            for paths in path_groups
        )

    def after(self, previous: Self | None) -> Self:
        """Return a version that appends this version's data to `previous`, if any."""
        return (
            replace(self, folders=(*previous.folders, *self.folders))
            if previous
            else self
        )

    def over(self, previous: Self) -> Self:
        """Return a version that replaces the matching partitions of the keyed `previous` and keeps the rest."""
        folders_by_key = {
            _parse_partition_value(folder): folder
            for folder in (*previous.folders, *self.folders)
        }
        return replace(self, folders=tuple(folders_by_key.values()))

    def only(self, keys: Iterable[str | None]) -> Self:
        """Prune a keyed version to the given partition values, formatted as Spark casts them to strings."""
        partition_values = {key or HIVE_DEFAULT_PARTITION for key in keys}
        return replace(
            self,
            folders=tuple(
                folder
                for folder in self.folders
                if _parse_partition_value(folder) in partition_values
            ),
        )


class VersionedFolder:
    """A snapshot of a versioned directory, taken when it is opened and used as the base for the next commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = files.normalised(spark, path)
        manifest_names = files.list_child_names(spark, f"{self.path}/_versions")
        self.number = (
            int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
        )

    def _manifest_path(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:012}.json"

    @property
    def exists(self) -> bool:
        return self.number > 0

    def unused_path(self) -> str:
        return f"{self.path}/data-{uuid4().hex}"

    def manifest(self, version_number: int | None = None) -> dict:
        """Read the current manifest, or an earlier one by its 1-based version number."""
        manifest = files.read_json(
            self.spark, self._manifest_path(version_number or self.number)
        )
        if manifest is None:
            raise FileNotFoundError(f"no complete table or model at {self.path}")
        return manifest

    def switch_to(self, manifest: dict) -> None:
        """Commit the next manifest. Fails if another writer has committed since this handle was opened."""
        temp_path = f"{self.path}/_versions/_{uuid4().hex}.json"
        files.write_json(self.spark, temp_path, manifest)
        files.rename(self.spark, temp_path, self._manifest_path(self.number + 1))
        self.number += 1


class VersionedTable(VersionedFolder):
    """A versioned directory in which each manifest describes one version of a table."""

    def version(self, version_number: int | None = None) -> TableVersion:
        """Return the current version, or an earlier one by its 1-based version number."""
        manifest = self.manifest(version_number)
        folders = (
            files.normalised(self.spark, f"{self.path}/{folder}")
            for folder in manifest["folders"]
        )
        return TableVersion(
            tuple(folders),
            StructType.fromJson(manifest["schema"]),
            manifest.get("keyed", False),
        )

    def stage(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        row_id_col: str | None = None,
        skip_rebalance: bool = False,
    ) -> TableVersion:
        """Write rows to a new directory, where they can be validated before being published.

        Partitioned data is rebalanced first, so small partitions get one file each and large ones are split across
        tasks. Set `skip_rebalance` if the data is already distributed that way.

        `row_id_col` names a column of unique IDs to add. They are generated after the last shuffle, so task retries
        cannot produce duplicates.
        """
        if partition_by and not skip_rebalance:
            df = df.hint("rebalance", *partition_by)
        if row_id_col:
            df = df.select(monotonically_increasing_id().alias(row_id_col), "*")
        folder = self.unused_path()
        df.write.partitionBy(*partition_by).parquet(folder)
        return TableVersion((folder,), df.schema)

    def stage_by_key(self, df: DataFrame, key_col: str) -> TableVersion:
        """Stage a version partitioned by `key_col`, so later versions can keep or replace individual partitions.

        The key column is kept in the data files, so partitions from multiple writes can be read in a single scan.
        """
        (parent_dir,) = self.stage(
            df.withColumn(PARTITION_COLUMN, col(key_col).cast("string")),
            [PARTITION_COLUMN],
        ).folders
        return TableVersion(
            tuple(
                f"{parent_dir}/{name}"
                for name in files.list_child_names(self.spark, parent_dir)
            ),
            df.schema,
            True,
        )

    def publish(self, version: TableVersion, **metadata: object) -> None:
        """Commit `version` as the current version, recording any `metadata` in its manifest.

        Publishing an earlier version rolls the table back; publishing another table's version makes a shallow clone.
        Paths are stored relative to the table, so a directory tree of tables can be moved as a whole.
        """
        relative_paths = [
            posixpath.relpath(folder, self.path) for folder in version.folders
        ]
        self.switch_to(
            metadata
            | {
                "folders": relative_paths,
                "schema": version.schema.jsonValue(),
                "keyed": version.keyed,
            }
        )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> DataFrame:
    """Publish `df` as a table's next version and read it back. `mode` is `overwrite`, `append` or `errorifexists`."""
    table = VersionedTable(df.sparkSession, path)
    if table.exists and mode not in ("overwrite", "append"):
        raise FileExistsError(f"{path} holds a table already")
    version = table.stage(df, partition_by).after(
        table.version() if table.exists and mode == "append" else None
    )
    table.publish(version)
    return version.read(df.sparkSession)


def read_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Read the current version of a table, or an earlier one by its version number."""
    return VersionedTable(spark, path).version(version).read(spark)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table, falling back to plain Parquet if the path has no manifest."""
    table = VersionedTable(spark, path)
    return table.version().read(spark) if table.exists else spark.read.parquet(path)
