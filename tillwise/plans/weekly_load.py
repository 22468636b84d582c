"""Weekly ingestion pipeline that loads delimited extracts into validated, persisted and archived tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tillwise.codes import WEEK_COL
from tillwise.config import DEFAULTS, RunConfig
from tillwise.loading import stages
from tillwise.operators.rows import union_labelled
from tillwise.plans.resume import Progress
from tillwise.session import run_in_parallel, new_session_with_defaults
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import Tables
from tillwise.sources.versions import read_table

BASE_STAGES = {
    "receipts": stages.load_receipts,
    "items": stages.load_items,
    "members": stages.load_members,
    "history": stages.load_history,
    "awards": stages.load_awards,
}

# Downstream stages, each mapped to its loader and the persisted tables it depends on.
DEPENDENT_STAGES = {
    "lines": (stages.load_lines, ("receipts", "items")),
    "payments": (stages.load_payments, ("receipts",)),
    "emails": (stages.load_emails, ("members",)),
    "clips": (stages.load_clips, ("accounts",)),
    "spine": (stages.load_spine, ("receipts", "members")),
}


def _describe(table: DataFrame) -> DataFrame:
    week = col(WEEK_COL) if WEEK_COL in table.columns else lit(None).cast("date")
    return table.agg(
        count("*").alias("row_count"),
        count_distinct(week).alias("week_count"),
        F.min(week).alias("first_week"),
        F.max(week).alias("last_week"),
    )


def weekly_load_run(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Run or resume the weekly load, and return the row count and week coverage of each output table.

    Downstream jobs read the output by setting `config.loaded_dir`.
    """
    session = new_session_with_defaults(spark, stages.WRITE_SETTINGS)
    tables = Tables(session, data_dir, config)
    out = Outputs(session, config)

    def run_stage(
        name: str,
        loader: Callable[[Tables, Outputs], DataFrame],
        dependencies: tuple[str, ...] = (),
    ) -> None:
        for dependency in dependencies:
            tables.use_stored(dependency, out.read(dependency))
        loader(tables, out)

    Progress(out, "weekly_load", data_dir=data_dir).in_order(
        {
            name: partial(run_stage, name, loader)
            for name, loader in BASE_STAGES.items()
        },
        {
            name: partial(run_stage, name, *stage)
            for name, stage in DEPENDENT_STAGES.items()
        },
    )
    stage_names = [*BASE_STAGES, *DEPENDENT_STAGES]
    output_dfs = run_in_parallel(
        spark, *(partial(read_table, spark, out.path(name)) for name in stage_names)
    )
    return union_labelled("stage", dict(zip(stage_names, map(_describe, output_dfs))))
