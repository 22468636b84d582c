"""Helpers for building small test DataFrames from only the values a test needs."""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from tillwise.config import DEFAULTS, RunConfig
from tillwise.operators.rows import create_literal_table
from tillwise.sources.schemas import RAW_TABLE_SCHEMAS
from tillwise.sources.tables import Tables

AS_OF = DEFAULTS.as_of


def days_ago(days: int) -> date:
    return AS_OF - timedelta(days=days)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    fields = StructType.fromDDL(schema).fields

    def convert_row(row: Mapping | tuple) -> list:
        raw_values = (
            [row.get(field.name) for field in fields]
            if isinstance(row, Mapping)
            else row
        )
        return [
            (
                Decimal(str(value))
                if value is not None and isinstance(field.dataType, DecimalType)
                else value
            )
            for field, value in zip(fields, raw_values, strict=True)
        ]

    return create_literal_table(spark, map(convert_row, rows), schema)


def build_tables(
    spark: SparkSession, config: RunConfig = DEFAULTS, **rows: list[Mapping]
) -> Tables:
    """Build the raw tables from the given rows. Unspecified tables are empty."""
    return Tables(
        spark,
        "",
        config,
        {
            name: table(spark, schema, rows.get(name, []))
            for name, schema in RAW_TABLE_SCHEMAS.items()
        },
    )


def header(
    receipt: int, day: date | None = AS_OF, member: int | None = 1, **values: object
) -> dict:
    defaults = {
        "extract_dt": AS_OF,
        "site_nbr": 31,
        "sales_channel_id": "10",
        "tot_sales_amt": 10,
    }
    return (
        defaults
        | {"purch_hdr_id": receipt, "purch_dt": day, "mbrshp_sid": member}
        | values
    )


def line(
    receipt: int, day: date | None = AS_OF, number: int = 1, **values: object
) -> dict:
    defaults = {
        "gtin_cd": "g1",
        "article_nbr": "a1",
        "mc_cd": "100",
        "extended_prc_amt": 10,
        "extended_unit_prc_amt": 10,
        "sales_qty": 1,
        "qty_in_units": 1,
        "sales_ctgry_cd": "03",
    }
    return (
        defaults
        | {"purch_hdr_id": receipt, "purch_dt": day, "purch_dtl_id": number}
        | values
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
