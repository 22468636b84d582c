"""Publish and read the tables, files and metrics in a run's output directory."""

import posixpath
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import DEFAULTS, RunConfig
from tillwise.session import run_in_parallel
from tillwise.sources import files
from tillwise.sources.delimited import CSV
from tillwise.sources.scratch import make_scratch_path
from tillwise.sources.versions import (
    TableVersion,
    VersionedFolder,
    VersionedTable,
    read_table,
    write_table,
)

SUPERSEDED = "superseded"


class Outputs:
    """The outputs of a single run, addressed by name under `config.output_dir`."""

    def __init__(self, spark: SparkSession, config: RunConfig = DEFAULTS):
        self.spark = spark
        self.config = config
        self.root = (config.output_dir or make_scratch_path(spark, "output")).rstrip(
            "/"
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def open(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    def has_table(self, name: str) -> bool:
        return self.open(name).exists

    def versions(self, name: str) -> list[str]:
        """Return the names of the committed tables in a directory, in ascending order."""
        children = files.list_child_names(self.spark, self.path(name))
        return [child for child in children if self.has_table(f"{name}/{child}")]

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))

    def table(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Publish a new version of a Parquet table and return a DataFrame that reads it."""
        return write_table(df, self.path(name), partition_by)

    def table_set(self, name: str, tables: Mapping[str, DataFrame]) -> None:
        """Publish a set of related tables, then commit a single manifest that pins the version of each."""

        def publish_table(table_name: str) -> int:
            table = self.open(f"{name}/{table_name}")
            table.publish(table.stage(tables[table_name]))
            return table.number

        versioned_folder = VersionedFolder(self.spark, self.path(name))
        versions = run_in_parallel(
            self.spark, *(partial(publish_table, table_name) for table_name in tables)
        )
        versioned_folder.switch_to({"tables": dict(zip(tables, versions))})

    def read_table_set(self, name: str) -> dict[str, DataFrame]:
        """Read the tables of the last committed `table_set`, ignoring any later incomplete write."""
        versions = VersionedFolder(self.spark, self.path(name)).manifest()["tables"]
        return {
            table_name: read_table(
                self.spark, self.path(f"{name}/{table_name}"), version
            )
            for table_name, version in versions.items()
        }

    def artifact(self, name: str, save: Callable[[str], None]) -> None:
        """Publish a new version of an artifact, such as an MLlib pipeline, by calling `save` with an unused path."""
        versioned_folder = VersionedFolder(self.spark, self.path(name))
        save(version_path := versioned_folder.unused_path())
        versioned_folder.switch_to({"folders": [posixpath.basename(version_path)]})

    def artifact_path(self, name: str) -> str:
        """Return the directory of the last committed `artifact`."""
        (folder,) = VersionedFolder(self.spark, self.path(name)).manifest()["folders"]
        return self.path(f"{name}/{folder}")

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Stage CSV files, swap them into place and read them back. Any previous output is kept under `SUPERSEDED`."""
        with files.draft_folder(self.spark, self.root) as staging_dir:
            CSV.write(df, staged_path := f"{staging_dir}/rows")
            files.replace_folder(
                self.spark,
                staged_path,
                self.path(name),
                self.path(f"{SUPERSEDED}/{name}/{uuid4().hex}"),
            )
        return CSV.read(self.spark, self.path(name), df.schema)

    def append_partitions(
        self, name: str, df: DataFrame, partition_col: str
    ) -> DataFrame:
        """Append new partitions and return the full table. Raises `FileExistsError` if a partition already exists."""
        table = self.open(name)
        version = table.stage(df, [partition_col])
        if table.exists:
            new_partitions, existing_partitions = (
                v.read(self.spark).select(partition_col).distinct()
                for v in (version, table.version())
            )
            if conflict := new_partitions.join(
                existing_partitions, partition_col
            ).first():
                raise FileExistsError(
                    f"{self.path(name)} already holds {partition_col} {conflict[0]}"
                )
            version = version.after(table.version())
        table.publish(version)
        return version.read(self.spark)

    def archive(self, name: str, version: TableVersion | None = None) -> None:
        """Archive a table version (the current one by default) under the as-of date by reference, without copying data."""
        self.open(f"archive/{self.config.as_of}/{name}").publish(
            version or self.open(name).version()
        )

    def document(self, name: str, content: Any) -> None:
        """Write a small JSON document, such as settings or metrics."""
        files.write_json(self.spark, self.path(f"{name}.json"), content)

    def read_document(self, name: str) -> Any:
        return files.read_json(self.spark, self.path(f"{name}.json"))

    def protect(self, name: str) -> None:
        """Raise `FileExistsError` if a completed output would be overwritten, unless `config.force` is set."""
        if not self.config.force and files.is_complete(self.spark, self.path(name)):
            raise FileExistsError(
                f"{self.path(name)} exists; run with force to replace it"
            )
