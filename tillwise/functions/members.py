"""Business rule predicates and derived columns for the member master table."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from tillwise import codes
from tillwise.functions.numbers import first_match

# Industry and affiliation codes that identify the retailer's own staff.
STAFF_INDUSTRIES = (9991, 9992, 1055)
STAFF_AFFILIATIONS = ("9992", "9993", "9994", "9995", "9997", "1055")

# Maps each yearly fee to the rewards tiers that pay it.
FEE_TIERS = {55: ("P", "D", "N"), 110: ("Y", "E")}

WORST_DECILE = 10


def tenure_days(as_of: date | Column) -> Column:
    """Return the number of days from enrolment to `as_of`."""
    return datediff(lit(as_of), "mbrshp_enr_dt")


def is_new(as_of: date) -> Column:
    return tenure_days(as_of) < codes.NEW_MEMBER_DAYS


def is_tenured(as_of: date) -> Column:
    return tenure_days(as_of) >= codes.NEW_MEMBER_DAYS


def is_trial() -> Column:
    return col("mkt_cd").startswith("Z") & (col("mbrshp_fee_inc") == 0)


def is_staff() -> Column:
    return col("sic_cd").isin(*STAFF_INDUSTRIES) | col("grp_affil_id").isin(
        *STAFF_AFFILIATIONS
    )


def is_house_account() -> Column:
    return col("mbrshp_nbr").startswith(codes.HOUSE_ACCOUNT_PREFIX)


def has_rewards_tier(*tiers: str) -> Column:
    return col("rwds_mbr_ind").isin(*tiers)


def fee_tier() -> Column:
    return first_match(
        *((has_rewards_tier(*tiers), fee) for fee, tiers in FEE_TIERS.items())
    )


def trip_probability() -> Column:
    """Return the external model's trip probability, defaulting to 0 for unscored members."""
    return coalesce("mail_score", lit(0).cast("decimal(5,4)"))


def trip_decile() -> Column:
    """Return the external model's decile (1 is best), defaulting to the worst for unscored members."""
    return coalesce("mail_decile", lit(WORST_DECILE))


def mail_piece_count() -> Column:
    """Return the number of mail pieces: 2 for a household with a free second card, otherwise 1."""
    return when(col("fhh_ind") == "Y", 2).otherwise(1)
