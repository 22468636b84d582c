"""Offer feeds for the app's coupon partner and the email provider."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    format_string,
    lit,
)

from tillwise.codes import CAMPAIGN_COL, MEMBER_COL, OFFER_COL, PLACEMENT_KEY
from tillwise.functions.text import (
    pad_card_number,
    parse_sheet_amount,
    parse_sheet_date,
)
from tillwise.operators.ordering import with_global_row_number


def get_partner_codes(offers: DataFrame) -> DataFrame:
    """Return the partner-facing `offer_code` for each offer."""
    offer_class = coalesce(col("cpn_class_id").cast("string"), lit("*"))
    offer_code = concat_ws(
        "-", col(CAMPAIGN_COL).cast("string"), OFFER_COL, offer_class
    )
    return offers.select(CAMPAIGN_COL, OFFER_COL, offer_code.alias("offer_code"))


def build_app_feed(
    assignments: DataFrame,
    partner_codes: DataFrame,
    members: DataFrame,
    accounts: DataFrame,
    prefix: str,
) -> DataFrame:
    """Build one row per app user and sent offer, with an `association_code` that is deterministic across reruns."""
    key_columns = [CAMPAIGN_COL, MEMBER_COL, OFFER_COL]
    app_users = (
        members.join(accounts, MEMBER_COL, "left_semi")
        .select(MEMBER_COL, col("mbrshp_nbr").alias("identifier"))
        .dropna()
    )
    mailed_assignments = assignments.where(col("mail_flag") == 1)
    sent_offers = (
        mailed_assignments.join(partner_codes, [CAMPAIGN_COL, OFFER_COL])
        .select(*key_columns, "offer_code")
        .distinct()
    )
    association_code = concat(lit(prefix), format_string("%09d", "position"))
    numbered_offers = with_global_row_number(
        sent_offers.join(app_users, MEMBER_COL), key_columns
    )
    return numbered_offers.select(
        *key_columns,
        "identifier",
        "offer_code",
        association_code.alias("association_code"),
    )


def build_email_feed(
    assignments: DataFrame, offers: DataFrame, members: DataFrame, emails: DataFrame
) -> DataFrame:
    """Return mailed slots with their offer terms for members who have been emailed and have never unsubscribed."""
    subscriptions = emails.groupBy(MEMBER_COL).agg(
        count_if(col("unsub_total") > 0).alias("unsubscribed")
    )
    subscribers = members.join(
        subscriptions.where("unsubscribed = 0"), MEMBER_COL, "left_semi"
    )
    slots = (
        assignments.where(col("mail_flag") == 1)
        .join(offers, [CAMPAIGN_COL, OFFER_COL])
        .join(subscribers, MEMBER_COL)
    )
    return slots.select(
        *PLACEMENT_KEY,
        pad_card_number().alias("mbrshp_nbr"),
        "slot_nbr",
        OFFER_COL,
        "cpn_desc",
        parse_sheet_amount("cpn_dollar_off").alias("dollar_off"),
        parse_sheet_date("cpn_end").alias("end_date"),
    )
