"""Campaign audience selection and mailing eligibility."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit

from tillwise.codes import MEMBER_COL
from tillwise.functions.members import (
    trip_decile,
    mail_piece_count,
    trip_probability,
    tenure_days,
)
from tillwise.functions.text import pad_card_number
from tillwise.operators.rows import union_all
from tillwise.sources.delimited import CSV
from tillwise.sources.tables import Tables


def read_id_lists(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    return [CSV.read(spark, path, f"{MEMBER_COL} bigint") for path in paths]


def filter_mailable_members(
    members: DataFrame, include_lists: Sequence[DataFrame] = ()
) -> DataFrame:
    """Return members who are mailable or on an include list, excluding cards in the global control group.

    The control group is matched by card number, because mail sent to a shared number reaches both holders.
    """
    is_included = col("mail_status") == "Y"
    candidates = members
    if include_lists:
        included_ids = union_all(
            id_list.select(MEMBER_COL, lit(True).alias("_listed"))
            for id_list in include_lists
        ).distinct()
        candidates = members.join(included_ids, MEMBER_COL, "left")
        is_included = is_included | col("_listed")
    control_cards = members.where(col("mail_status") == "C").select("mbrshp_nbr")
    eligible = candidates.where(is_included & col("mbrshp_nbr").isNotNull())
    return eligible.join(control_cards, "mbrshp_nbr", "left_anti").select(
        *members.columns
    )


def with_mailing_attributes(members: DataFrame, tables: Tables) -> DataFrame:
    """Add the derived member columns used for ranking, segmentation and sampling."""
    return members.withColumns(
        {
            "tenure": tenure_days(tables.as_of),
            "days_to_expiry": datediff("mbrshp_exp_dt", lit(tables.as_of)),
            "probability": trip_probability(),
            "decile": trip_decile(),
            "pieces": mail_piece_count(),
        }
    )


def select_audience(
    tables: Tables, include_lists: Sequence[DataFrame] = ()
) -> DataFrame:
    return with_mailing_attributes(
        filter_mailable_members(tables.members, include_lists), tables
    )


def build_mailing_list(audience: DataFrame) -> DataFrame:
    return audience.select(
        MEMBER_COL,
        pad_card_number().alias("mbrshp_nbr"),
        col("probability").alias("score"),
        "decile",
        "pieces",
    )
