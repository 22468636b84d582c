"""Read single-week snapshots from a stored panel."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.codes import WEEK_COL
from tillwise.functions.text import pad_card_number
from tillwise.functions.weeks import week_end_date
from tillwise.sources import files
from tillwise.sources.versions import VersionedTable


def select_conformed_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the requested columns that exist, matching case-insensitively, and zero-pad card numbers."""
    source_names = {column.lower(): column for column in df.columns}
    matched_names = dict.fromkeys(
        name.lower() for name in columns if name.lower() in source_names
    )
    selected = df.select(
        *(col(source_names[name]).alias(name) for name in matched_names)
    )
    return (
        selected.withColumn("mbrshp_nbr", pad_card_number())
        if "mbrshp_nbr" in matched_names
        else selected
    )


class StoredPanel:
    """A table partitioned by week, such as the member cube."""

    def __init__(self, spark: SparkSession, path: str):
        version = VersionedTable(spark, path).version()
        self.table = version.read(spark)
        partition_names = (
            name
            for folder in version.folders
            for name in files.list_child_names(spark, folder)
        )
        self.last_week = max(
            (
                date.fromisoformat(name.removeprefix(f"{WEEK_COL}="))
                for name in partition_names
            ),
            default=date.max,
        )

    def as_of(self, day: date, columns: Sequence[str]) -> DataFrame:
        """Read only the partition for the week containing `day`, or the latest stored week if that is earlier."""
        week = min(week_end_date(day), self.last_week)
        return select_conformed_columns(
            self.table.where(col(WEEK_COL) == week), columns
        )
