"""Allocate closure offers: quota-limited coupons for members who do not buy from a category."""

from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta
from itertools import product
from math import floor

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_max,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    desc,
    explode,
    flatten,
    inline,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
)

from tillwise.codes import (
    CAMPAIGN_COL,
    PURCHASE_DATE_COL,
    MEMBER_COL,
    OFFER_COL,
    RECEIPT_COL,
)
from tillwise.functions.hashing import tiebreak_hash
from tillwise.functions.numbers import first_match, flag
from tillwise.functions.text import parse_comma_separated
from tillwise.functions.weeks import in_date_range
from tillwise.loading.conform import FIRST_LINE_DAY
from tillwise.operators.fanout import repartition_for_fanout
from tillwise.operators.ordering import global_top_n
from tillwise.operators.rows import create_literal_table, collect_settings_rows
from tillwise.sources.scratch import checkpoint

CELL_MEMBER_KEY = ["cell_id", MEMBER_COL]

# Slots that a closure offer may overwrite even when they hold a frontfill offer.
SPARE_SLOTS = (11, 12)

# Number of leading hex digits of the tiebreak hash used to bucket candidates for counting.
HASH_PREFIX_LENGTH = 3


def collect_closure_offers(offers: DataFrame) -> list[Row]:
    """Collect one campaign's closure offers in priority order."""
    closures = offers.dropna(subset="closure_priority").withColumn(
        "categories", parse_comma_separated("closure_ah5_list")
    )
    return collect_settings_rows(closures.orderBy("closure_priority", OFFER_COL))


def eligibility(
    audience: DataFrame,
    closures: list[Row],
    lines: DataFrame,
    current_items: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per member and closure offer, with an `eligible` flag.

    A member is eligible if they have no positive net units in any of the offer's categories in its lookback window.
    """

    def get_window_start(offer: Row) -> date:
        days = min(
            7 * max(offer.closure_window or 0, 0), (as_of - FIRST_LINE_DAY).days + 1
        )
        return as_of - timedelta(days=days - 1)

    windows = [
        (offer[OFFER_COL], code, get_window_start(offer))
        for offer in closures
        for code in offer.categories
    ]
    category_windows = create_literal_table(
        audience.sparkSession, windows, f"{OFFER_COL} string, ah5_cd string, since date"
    )
    article_windows = current_items.select("article_nbr", "ah5_cd").join(
        category_windows, "ah5_cd"
    )
    category_items = current_items.where(
        col("ah5_cd").isin([code for _, code, _ in windows])
    )
    category_lines = (
        lines.where(
            in_date_range(min(map(get_window_start, closures), default=as_of), as_of)
        )
        .join(category_items, "article_nbr", "left_semi")
        .select(
            MEMBER_COL, RECEIPT_COL, PURCHASE_DATE_COL, "article_nbr", "qty_in_units"
        )
    )
    per_category = (
        category_lines.join(article_windows, "article_nbr")
        .where(col(PURCHASE_DATE_COL) >= col("since"))
        .groupBy(MEMBER_COL, OFFER_COL, "ah5_cd")
        .agg(
            F.sum("qty_in_units").alias("units"),
            count_distinct(RECEIPT_COL).alias("trips"),
        )
    )
    per_offer = per_category.groupBy(MEMBER_COL, OFFER_COL).agg(
        F.sum("units").alias("units"),
        F.sum("trips").alias("trips"),
        F.max("units").alias("most_kept"),
    )
    offer_ids = explode(
        lit([offer[OFFER_COL] for offer in closures]).cast("array<string>")
    )
    pairs = (
        audience.select(MEMBER_COL, offer_ids.alias(OFFER_COL))
        .join(per_offer, [MEMBER_COL, OFFER_COL], "left")
        .fillna(0)
    )
    return pairs.select(
        MEMBER_COL,
        OFFER_COL,
        "units",
        "trips",
        flag(col("most_kept") <= 0).alias("eligible"),
    )


@dataclass(frozen=True)
class AllocationPass:
    """One pass that allocates each closure offer to free slots, up to its `minimum` or `maximum` quota.

    A swap pass replaces the equivalent offer in frontfill or backfill; other passes use a spare or backfill slot.
    A `relaxed` pass allows multiple closure offers for the same category.
    """

    method: str
    up_to: str
    swaps_backfill: int | None = None
    relaxed: bool = False

    def suits(self, slot: Column, offer: Row) -> Column:
        if self.swaps_backfill is None:
            return slot["slot_nbr"].isin(*SPARE_SLOTS) | (slot["is_backfill"] == 1)
        return (slot[OFFER_COL] == lit(offer.equivalent_cpn_nbr)) & (
            slot["is_backfill"] == self.swaps_backfill
        )


ALLOCATION_PASSES = (
    AllocationPass("SWAP", "maximum", swaps_backfill=0),
    AllocationPass("HIT_MIN", "minimum"),
    AllocationPass("SWAP_BF", "maximum", swaps_backfill=1),
    AllocationPass("HIT_MAX", "maximum"),
)


@dataclass
class Quota:
    """An offer's minimum and maximum slot counts, and the number allocated so far."""

    minimum: int
    maximum: int
    placed: int


def _find_cutoff(candidates: DataFrame, limit: int) -> tuple[int, Column | None]:
    """Return the number of candidates selected and the lowest selected sort key.

    The cutoff is None if there are fewer than `limit` candidates. Only the bucket containing the cutoff is sorted.
    """
    bucket = struct(
        "claim.height", substring("claim.lot", 1, HASH_PREFIX_LENGTH).alias("lots")
    )
    selected_count = 0
    for (slot_priority, prefix), count in sorted(
        candidates.groupBy(bucket).count().collect(), reverse=True
    ):
        if selected_count + count >= limit:
            bucket_rows = candidates.where(
                (col("claim.height") == slot_priority)
                & col("claim.lot").startswith(prefix)
            )
            cutoff = (
                global_top_n(bucket_rows, [desc("claim")], limit - selected_count)
                .agg(F.min("claim"))
                .first()[0]
            )
            return limit, struct(*map(lit, cutoff)).cast(
                candidates.schema["claim"].dataType
            )
        selected_count += count
    return selected_count, None


class ClosureAllocation:
    """Allocates one campaign's closure offers to its mailed slots until their quotas are met.

    Each step depends on the slots allocated before it. The state has one row per candidate placement (cell and
    member), holding its free slots, its remaining eligible offers and its changes so far. A step only needs to find
    the cutoff at which its quota is reached, using counts per hash bucket; applying it needs no shuffle or join.

    With `one_per_category`, a placement gets no closure offer that shares a category with one it already has. If
    `relax` is also set, each non-swap pass is repeated without that constraint to fill any unmet quotas.
    """

    def __init__(
        self,
        assignments: DataFrame,
        offers: DataFrame,
        eligible: DataFrame,
        one_per_category: bool = False,
        relax: bool = False,
    ):
        self.assignments = assignments
        self.one_per_category = one_per_category
        self.relax = relax and one_per_category
        self.closures = collect_closure_offers(offers)
        self.is_natural = col(OFFER_COL).isin(
            [offer[OFFER_COL] for offer in self.closures]
        )
        self.state = checkpoint(self._bidders(offers, eligible))

        mailed_count = (
            assignments.where(col("mail_flag") == 1)
            .select(*CELL_MEMBER_KEY)
            .distinct()
            .count()
        )
        existing_counts = dict(
            assignments.where(self.is_natural).groupBy(OFFER_COL).count().collect()
        )
        self.quotas = {
            offer[OFFER_COL]: Quota(
                minimum=floor((offer.min_share or 0) * mailed_count),
                maximum=floor((offer.max_share or 0) * mailed_count),
                placed=existing_counts.get(offer[OFFER_COL], 0),
            )
            for offer in self.closures
        }

    def run(self) -> DataFrame:
        """Run all passes and return the assignments with each slot's `original_cpn_nbr` and `closure_method`."""
        for strict_pass in ALLOCATION_PASSES:
            relaxed_passes = (
                [replace(strict_pass, relaxed=True)]
                if self.relax and strict_pass.swaps_backfill is None
                else []
            )
            for allocation_pass, offer in product(
                [strict_pass, *relaxed_passes], self.closures
            ):
                self._take_turn(allocation_pass, offer)
        changes = self.state.select(*CELL_MEMBER_KEY, inline("changes"))
        output_cols = {
            OFFER_COL: coalesce("closure", OFFER_COL),
            "original_cpn_nbr": col(OFFER_COL),
            "closure_method": coalesce(
                "closure_method", when(self.is_natural, "NATURAL").otherwise("NONE")
            ),
        }
        return (
            self.assignments.join(changes, [*CELL_MEMBER_KEY, "slot_nbr"], "left")
            .withColumns(output_cols)
            .drop("closure")
        )

    def report(self) -> list[dict]:
        """Return each offer's quota and its shortfall against the minimum (`short`)."""
        return [
            {
                OFFER_COL: offer_id,
                **asdict(quota),
                "short": max(quota.minimum - quota.placed, 0),
            }
            for offer_id, quota in self.quotas.items()
        ]

    def _ruled_out_by(self, offer: Row) -> Column:
        """Return the closure offers that a placement cannot receive once it has this one."""
        categories = set(offer.categories) if self.one_per_category else set()
        return lit(
            [
                other[OFFER_COL]
                for other in self.closures
                if other is offer or categories & set(other.categories)
            ]
        )

    def _bidders(self, offers: DataFrame, eligible: DataFrame) -> DataFrame:
        regular_offers = offers.where(
            (col("cpn_type") == "article") & col("closure_priority").isNull()
        )
        slots = self.assignments.join(
            regular_offers.select(OFFER_COL, lit(True).alias("_ordinary")),
            OFFER_COL,
            "left",
        )
        equivalent_ids = [
            offer.equivalent_cpn_nbr
            for offer in self.closures
            if offer.equivalent_cpn_nbr is not None
        ]
        is_replaceable = (
            col("slot_nbr").isin(*SPARE_SLOTS)
            | (col("is_backfill") == 1)
            | col(OFFER_COL).isin(equivalent_ids)
        )
        is_free = (col("mail_flag") == 1) & col("_ordinary") & is_replaceable
        placements = slots.groupBy(*CELL_MEMBER_KEY).agg(
            collect_list(
                when(is_free, struct("slot_nbr", OFFER_COL, "is_backfill"))
            ).alias("free"),
            collect_set(when(self.is_natural, col(OFFER_COL))).alias("held"),
        )
        eligible_offers = (
            eligible.where(col("eligible") == 1)
            .groupBy(MEMBER_COL)
            .agg(collect_list(OFFER_COL).alias("open"))
        )

        def get_conflicting_offers(offer_id: Column) -> Column:
            cases = (
                (offer_id == offer[OFFER_COL], self._ruled_out_by(offer))
                for offer in self.closures
            )
            return first_match(*cases, otherwise=array(offer_id))

        candidates = (
            repartition_for_fanout(placements.where(size("free") > 0), MEMBER_COL)
            .join(eligible_offers, MEMBER_COL)
            .select(
                *CELL_MEMBER_KEY,
                "free",
                array_except("open", "held").alias("open"),
                flatten(transform("held", get_conflicting_offers)).alias("barred"),
                array()
                .cast(
                    "array<struct<slot_nbr int, closure string, closure_method string>>"
                )
                .alias("changes"),
            )
        )
        return candidates.where(size("open") > 0)

    def _take_turn(self, allocation_pass: AllocationPass, offer: Row) -> None:
        """Allocate an offer to the top-ranked placements, up to its quota, using each one's last matching slot."""
        offer_id = offer[OFFER_COL]
        is_swap = allocation_pass.swaps_backfill is not None
        quota = self.quotas[offer_id]
        remaining_quota = getattr(quota, allocation_pass.up_to) - quota.placed
        if remaining_quota <= 0 or (is_swap and offer.equivalent_cpn_nbr is None):
            return

        max_slot = array_max(
            F.filter("free", lambda slot: allocation_pass.suits(slot, offer))[
                "slot_nbr"
            ]
        )
        is_eligible = array_contains("open", offer_id) & (
            lit(allocation_pass.relaxed) | ~array_contains("barred", offer_id)
        )
        candidates = self.state.withColumn("slot", when(is_eligible, max_slot))
        slot = col("slot")
        sort_key = struct(
            (lit(0) if is_swap else slot).alias("height"),
            tiebreak_hash(lit(offer[CAMPAIGN_COL]), lit(offer_id)).alias("lot"),
            (-col("cell_id")).alias("precedence"),
        )
        selected_count, cutoff = _find_cutoff(
            candidates.dropna(subset="slot").select(sort_key.alias("claim")),
            remaining_quota,
        )
        if not selected_count:
            return

        is_selected = (
            slot.isNotNull()
            if cutoff is None
            else slot.isNotNull() & (sort_key >= cutoff)
        )
        change = struct(
            slot.alias("slot_nbr"),
            lit(offer_id).alias("closure"),
            lit(allocation_pass.method).alias("closure_method"),
        )
        next_state = {
            "free": F.filter("free", lambda free_slot: free_slot["slot_nbr"] != slot),
            "open": array_remove("open", offer_id),
            "barred": array_union("barred", self._ruled_out_by(offer)),
            "changes": concat("changes", array(change)),
        }
        updates = (
            when(col("wins"), value).otherwise(col(name)).alias(name)
            for name, value in next_state.items()
        )
        self.state = checkpoint(
            candidates.withColumn("wins", is_selected).select(
                *CELL_MEMBER_KEY, *updates
            )
        )
        quota.placed += selected_count
