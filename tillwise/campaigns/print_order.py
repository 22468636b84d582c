"""Reorder assigned slots for print."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tillwise.codes import OFFER_COL, PLACEMENT_KEY
from tillwise.functions.numbers import first_match

# Codes indicating that a member is not enrolled in auto-renewal.
NON_AUTO_RENEW_CODES = ("N", "O", "Q")


def permuted_slot_number(permutation: Mapping[int, int]) -> Column:
    """Return the slot number after applying `permutation`. Unmapped slots are unchanged."""
    slot_map = {int(old): new for old, new in permutation.items()}
    if sorted(slot_map) != sorted(slot_map.values()):
        raise ValueError(
            f"not a permutation, so two offers would share a slot: {permutation}"
        )
    return first_match(
        *((col("slot_nbr") == old, new) for old, new in slot_map.items()),
        otherwise=col("slot_nbr"),
    )


def sorted_slot_number(order: Sequence[Column]) -> Column:
    """Return each slot's 1-based row number within its placement, sorted by `order`."""
    return row_number().over(Window.partitionBy(*PLACEMENT_KEY).orderBy(*order))


def apply_print_order(
    slots: DataFrame,
    offers: DataFrame,
    positions: Mapping[int, int],
    sort_by: Sequence[str],
) -> DataFrame:
    """Renumber slots by a permutation, and then by offer columns, where a leading `-` means descending."""
    permuted = slots.withColumn("slot_nbr", permuted_slot_number(positions))
    if not sort_by:
        return permuted
    sort_cols = (
        (
            desc_nulls_last(f"_offer.{name[1:]}")
            if name.startswith("-")
            else asc_nulls_last(f"_offer.{name}")
        )
        for name in sort_by
    )
    enriched = permuted.join(
        offers.select(OFFER_COL, struct("*").alias("_offer")), OFFER_COL, "left"
    )
    return enriched.withColumn(
        "slot_nbr", sorted_slot_number([*sort_cols, asc("slot_nbr")])
    ).select(*slots.columns)


def closing_message(cell_messages: Mapping[int, str]) -> Column:
    """Return the cell's custom message if set, else a neutral one for control cells, else one by auto-renewal status."""
    return first_match(
        *(
            (col("cell_id") == int(cell_id), message)
            for cell_id, message in cell_messages.items()
        ),
        (col("ctrl_flag") == 1, "MSG_PLAIN"),
        (col("auto_rnwl_ind").isin(*NON_AUTO_RENEW_CODES), "MSG_RENEW"),
        otherwise="MSG_THANKS",
    )


def append_message(slots: DataFrame, message: Column) -> DataFrame:
    """Append a message row to each placement, after its last `sorted_slot`."""
    slot_row = struct("sorted_slot", "mapped_slot", OFFER_COL)
    message_row = struct(
        (col("sorted_slot") + 1).alias("sorted_slot"),
        lit(None).cast("int").alias("mapped_slot"),
        message.alias(OFFER_COL),
    )
    flagged = slots.withColumn(
        "_last",
        col("sorted_slot") == count("*").over(Window.partitionBy(*PLACEMENT_KEY)),
    )
    return flagged.select(
        *PLACEMENT_KEY,
        inline(
            when(col("_last"), array(slot_row, message_row)).otherwise(array(slot_row))
        ),
    )
