"""LSM-style levels of sorted runs, stored as bucketed Parquet tables."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.common.storage import short_lived_shuffles
from tillwise.operators.rows import union_all

Levels = list[list[str]]


@dataclass(frozen=True)
class SortedRuns:
    """Immutable tables in one directory, all identically bucketed and sorted by `key`.

    Any two runs can be sort-merge joined bucket by bucket without a shuffle. Spark reads bucketing metadata only
    from its catalog, so a run is temporarily registered as an external table while it is written or opened.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    buckets: int

    def write(self, df: DataFrame) -> str:
        """Write `df` as a new run with one file per bucket, and return the run's name."""
        name = f"run_{uuid4().hex}"
        writer = (
            df.repartition(self.buckets, self.key)
            .write.bucketBy(self.buckets, self.key)
            .sortBy(self.key)
        )
        with short_lived_shuffles(self.spark):
            writer.saveAsTable(name, format="parquet", path=f"{self.path}/{name}")
        self.spark.sql(f"DROP TABLE {name}")
        return name

    def read(self, name: str) -> DataFrame:
        table = f"run_{uuid4().hex}"
        location = f"{self.path}/{name}".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} ({self.schema}) USING parquet "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        run_df = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return run_df

    def insert(
        self,
        levels: Levels,
        name: str,
        fanout: int,
        merge: Callable[[DataFrame], DataFrame],
    ) -> Levels:
        """Add a run to the first level, compacting any level that reaches `fanout` runs into one next-level run.

        Both the number of runs and write amplification are logarithmic in the number of insertions.
        """
        first_level, *deeper_levels = levels or [[]]
        if len(first_level) + 1 < fanout:
            return [[*first_level, name], *deeper_levels]
        compacted_run = self.write(
            merge(union_all(map(self.read, [*first_level, name])))
        )
        return [[], *self.insert(deeper_levels, compacted_run, fanout, merge)]
