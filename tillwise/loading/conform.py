"""Conform raw extracts into clean tables by handling duplicates, corrections and orphaned records."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    asc_nulls_last,
    col,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    inline,
    length,
    lit,
    row_number,
    upper,
    when,
)

from tillwise import codes
from tillwise.codes import (
    CAMPAIGN_COL,
    PURCHASE_DATE_COL,
    MEMBER_COL,
    OFFER_COL,
    PLACEMENT_KEY,
    RECEIPT_COL,
    WEEK_COL,
)
from tillwise.functions.lines import has_discount, is_in_store, is_purchase_line
from tillwise.functions.numbers import flag
from tillwise.functions.weeks import week_end
from tillwise.operators.ordering import with_global_row_number
from tillwise.operators.rows import first_per_key, winning_rows

# The point-of-sale system has no usable receipts or lines, respectively, before these dates.
FIRST_RECEIPT_DAY = date(2012, 9, 1)
FIRST_LINE_DAY = date(2016, 1, 1)

ITEM_KEY = ["gtin_cd", "article_nbr"]

# The raw member table has three nested arrays; each is flattened into its own extract.
MEMBER_EXTRACTS = {
    "member_master": lambda raw: raw.drop("usercodes", "tracts", "awards"),
    "member_tracts": lambda raw: raw.select(
        MEMBER_COL, inline(array_compact("tracts"))
    ),
    "member_usercodes": lambda raw: raw.select(
        MEMBER_COL, explode("usercodes").alias("usercode")
    ),
    "member_awards": lambda raw: raw.select(
        MEMBER_COL, inline(array_compact("awards"))
    ),
}


def filter_valid_receipt_dates(latest_headers: DataFrame, as_of: date) -> DataFrame:
    """Filter deduplicated receipt headers to valid purchase dates and add their fiscal week."""
    return latest_headers.where(
        col(PURCHASE_DATE_COL).between(FIRST_RECEIPT_DAY, as_of)
    ).withColumns(
        {
            "week_start": date_sub(week_end(PURCHASE_DATE_COL), 6),
            WEEK_COL: week_end(PURCHASE_DATE_COL),
        }
    )


def receipts(headers: DataFrame, as_of: date) -> DataFrame:
    """Return one row per receipt. The latest extract takes precedence, so a correction can also remove a receipt."""
    return filter_valid_receipt_dates(
        winning_rows(headers.where(col(RECEIPT_COL).isNotNull()), [RECEIPT_COL]), as_of
    )


def line_amount() -> Column:
    """Return a line's extended price, or 0 for an in-store line that only records an e-commerce coupon."""
    amount = when(has_discount(codes.ECOMMERCE_DISCOUNT) & is_in_store(), 0).otherwise(
        col("extended_prc_amt")
    )
    return amount.cast("decimal(11,2)")


def join_items(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Left-join item attributes to receipt lines, and add the fiscal week and `amount`."""
    item_attrs = items.withColumnsRenamed(
        {name: f"item_{name}" for name in ("mc_cd", "eff_dt", "exp_dt")}
    )
    return lines.join(item_attrs, ITEM_KEY, "left").withColumns(
        {WEEK_COL: week_end(PURCHASE_DATE_COL), "amount": line_amount()}
    )


def join_lines_to_receipts(
    raw_lines: DataFrame, receipts: DataFrame, items: DataFrame, *extra_keys: str
) -> DataFrame:
    """Enrich lines with their receipt's member, site and channel, and with item attributes where available.

    Lines are inner-joined to receipts on receipt id, purchase date and any `extra_keys`.
    """
    receipt_attrs = receipts.select(
        RECEIPT_COL,
        PURCHASE_DATE_COL,
        *extra_keys,
        MEMBER_COL,
        "site_nbr",
        "sales_channel_id",
    )
    return join_items(
        raw_lines.where(col(PURCHASE_DATE_COL) >= FIRST_LINE_DAY).join(
            receipt_attrs, [RECEIPT_COL, PURCHASE_DATE_COL, *extra_keys]
        ),
        items,
    )


def lines(raw_lines: DataFrame, receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Drop exact duplicate lines and join to receipts and items. Distinct lines sharing a line number are all kept."""
    return join_lines_to_receipts(raw_lines.distinct(), receipts, items)


def purchases(lines: DataFrame) -> DataFrame:
    """Return members' purchase lines, with the columns used by product profiles, scores and offers."""
    return lines.where(is_purchase_line() & col(MEMBER_COL).isNotNull()).select(
        MEMBER_COL,
        RECEIPT_COL,
        PURCHASE_DATE_COL,
        WEEK_COL,
        *codes.LEVELS.values(),
        "ah4_desc",
        "ah5_desc",
        "discount_type_cd",
        "amount",
        "normal_prc_amt",
        "sales_qty",
        "qty_in_units",
    )


def join_payments_to_receipts(
    tenders: DataFrame, receipts: DataFrame, *extra_keys: str
) -> DataFrame:
    """Enrich payments with their receipt's date, week, site and member, joining on receipt id and any `extra_keys`."""
    receipt_attrs = receipts.select(
        RECEIPT_COL,
        *extra_keys,
        PURCHASE_DATE_COL,
        WEEK_COL,
        "site_nbr",
        col(MEMBER_COL).alias("receipt_mbrshp_sid"),
    )
    return tenders.join(receipt_attrs, [RECEIPT_COL, *extra_keys])


def payments(raw_payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Drop exact duplicate payments and join to receipts. The payer may differ from the receipt's member."""
    return join_payments_to_receipts(raw_payments.distinct(), receipts)


def items(item_master: DataFrame) -> DataFrame:
    return winning_rows(item_master, ITEM_KEY)


def _latest_item_order() -> list[Column]:
    return [desc_nulls_last("exp_dt"), desc("gtin_cd")]


def current_items(items: DataFrame) -> DataFrame:
    """Return the latest item per article, which defines the article's current position in the product hierarchy."""
    return first_per_key(items, ["article_nbr"], _latest_item_order())


def build_brand_lookup(items: DataFrame) -> DataFrame:
    """Number distinct brands from 1 in code-point order. Brand names are case- and whitespace-sensitive."""
    brands = items.where(col("brand") != "").select("brand").distinct()
    return with_global_row_number(brands, ["brand"]).select(
        "brand", col("position").cast("int").alias("brand_cd")
    )


def enrich_items(items: DataFrame, brands: DataFrame) -> DataFrame:
    """Add the brand code to items and flag each article's current item."""
    recency_rank = row_number().over(
        Window.partitionBy("article_nbr").orderBy(*_latest_item_order())
    )
    return items.join(brands, "brand", "left").select(
        *items.columns, "brand_cd", flag(recency_rank == 1).alias("is_current")
    )


def members(member_master: DataFrame) -> DataFrame:
    return winning_rows(member_master.where(col(MEMBER_COL).isNotNull()), [MEMBER_COL])


def geography(tracts: DataFrame) -> DataFrame:
    """Return each member's most recently updated census tract, with its distances to the nearest stores."""
    order = [
        desc_nulls_last("updated"),
        *map(asc_nulls_last, ("tract", "club_distance", "rival_distance")),
    ]
    return first_per_key(tracts, [MEMBER_COL], order)


def accounts(usercodes: DataFrame) -> DataFrame:
    """Return the mapping of members to app accounts. Members may share an account."""
    return usercodes.where(col("usercode").isNotNull()).distinct()


def with_account_flag(df: DataFrame, accounts: DataFrame) -> DataFrame:
    account_holders = (
        accounts.select(MEMBER_COL).distinct().withColumn("has_account", lit(1))
    )
    return df.join(account_holders, MEMBER_COL, "left").fillna(0, "has_account")


def history(raw_history: DataFrame) -> DataFrame:
    """Return the latest version per member and effective date, provided it is valid for at least one day."""
    latest = first_per_key(
        raw_history, [MEMBER_COL, "eff_dt"], [desc("mbrshp_hist_sid")]
    )
    valid = latest.where(col("exp_dt") > col("eff_dt"))
    return valid.select(
        MEMBER_COL,
        "eff_dt",
        "exp_dt",
        week_end("eff_dt").alias(WEEK_COL),
        "mbrshp_stat_cd",
        "mbrshp_exp_dt",
        "mbrshp_rnwl_dt",
        "mbrshp_fee_inc",
        "rwds_mbr_ind",
        "club_of_frequency",
    )


def awards(raw_awards: DataFrame, as_of: date) -> DataFrame:
    """Return distinct reward certificates with the fiscal week in which they were issued."""
    return (
        raw_awards.where(col("issue_dt") <= as_of)
        .distinct()
        .withColumn(WEEK_COL, week_end("issue_dt"))
    )


def emails(events: DataFrame, members: DataFrame) -> DataFrame:
    """Join email events to every member with the card number, and add the fiscal week of the first open.

    The feed has no primary key, so duplicate rows are separate sends and are all kept.
    """
    valid_events = events.where(length("mbrshp_nbr") == codes.CARD_NUMBER_LENGTH)
    member_events = valid_events.join(
        members.select(MEMBER_COL, "mbrshp_nbr"), "mbrshp_nbr"
    )
    return member_events.select(
        MEMBER_COL, *events.columns, week_end("first_open_date").alias(WEEK_COL)
    )


def clips(events: DataFrame, accounts: DataFrame, as_of: date) -> DataFrame:
    """Join app coupon events to every member with the user code. The feed has no key, so duplicates are kept."""
    valid_events = events.withColumn(
        "event_date", col("eventdatetime").cast("date")
    ).where(col("event_date") <= as_of)
    return valid_events.join(accounts, "usercode").withColumn(
        WEEK_COL, week_end("event_date")
    )


def offers(sheets: DataFrame) -> DataFrame:
    """Return the latest row per campaign and offer number, since later sheet rows correct earlier ones."""
    return first_per_key(
        sheets.where(col(OFFER_COL).isNotNull()),
        [CAMPAIGN_COL, OFFER_COL],
        [desc("row_id")],
    )


def campaigns(cells: DataFrame) -> DataFrame:
    """Return one in-home date and channel per campaign, as its manually maintained cells can be inconsistent."""
    return cells.groupBy(CAMPAIGN_COL).agg(
        F.min("inhome_date").alias("inhome_date"),
        upper(F.min("channel")).alias("channel"),
    )


def placements(assignments: DataFrame) -> DataFrame:
    """Return one row per member assigned to a campaign cell; `mailed` is 1 if any of their slots was mailed."""
    return assignments.groupBy(*PLACEMENT_KEY).agg(
        F.max(flag(col("mail_flag") == 1)).alias("mailed")
    )
