"""Mail file export for the print vendor, and reconciliation of the records the vendor returns."""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    get,
    length,
    lit,
    size,
    split,
    trim,
    when,
)

from tillwise.codes import CAMPAIGN_COL, MEMBER_COL, OFFER_COL, PLACEMENT_KEY
from tillwise.functions.numbers import first_match, zero_if_null
from tillwise.session import run_in_parallel
from tillwise.sources import files
from tillwise.sources.delimited import SPLITTABLE_CSV
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import Tables

MAIL_FILES_DIR = "mail_files"
SUPERSEDED_FILES_DIR = "superseded_mail_files"

# Offer slots on the print vendor's standard form. A campaign with longer layouts gets a wider file.
PRINTED_SLOTS = 12

# The print vendor returns the member, the cell and the first seven offers, with 0 for any non-numeric offer.
RETURNED_SLOTS = 7
MISSING_NUMBER_PLACEHOLDER = "0"


def _offer_in_slot(slot_number: int, condition: Column) -> Column:
    return F.max(when((col("slot_nbr") == slot_number) & condition, col(OFFER_COL)))


def mail_records(tables: Tables, assignments: DataFrame, num_slots: int) -> DataFrame:
    """Pivot assignments to one row per placement, with a column per slot. A one-character offer is a print version."""
    offer_columns = {
        f"cpn{slot}": _offer_in_slot(slot, length(OFFER_COL) > 1)
        for slot in range(1, num_slots + 1)
    }
    pivoted_df = assignments.groupBy(*PLACEMENT_KEY).agg(
        when(bool_or(col("mail_flag") == 1), "CIRC")
        .otherwise("NO MAIL")
        .alias("mail_flag"),
        F.min(when(length(OFFER_COL) == 1, col(OFFER_COL))).alias("version"),
        *(offer.alias(name) for name, offer in offer_columns.items()),
    )
    enriched = tables.today(pivoted_df).with_attributes(
        tables.members, "mbrshp_nbr", "mail_decile"
    )
    return enriched.roll(tables.shopping, trips=[52], store_spend=[52]).select(
        *PLACEMENT_KEY,
        "mbrshp_nbr",
        "mail_flag",
        "version",
        *offer_columns,
        col("mail_decile").alias("decile"),
        "trips_52w",
        "store_spend_52w",
    )


def check_mail_file_overwrite(outputs: Outputs, campaigns: Iterable[int]) -> None:
    """Raise `FileExistsError` if any of the campaigns already has a mail file, unless `force` is set."""
    for campaign in () if outputs.config.force else campaigns:
        if files.exists(
            outputs.spark,
            partition_dir := outputs.path(
                f"{MAIL_FILES_DIR}/{CAMPAIGN_COL}={campaign}"
            ),
        ):
            raise FileExistsError(
                f"{partition_dir} exists; run with force to replace it"
            )


def write_mail_files(
    outputs: Outputs, records: DataFrame, campaigns: list[int], max_files: int = 1
) -> DataFrame:
    """Write the given campaigns' records as CSV, leaving other campaigns untouched, and return the written rows.

    Each task writes its own part files, without a shuffle. The file system then concatenates a header and each
    campaign's part files into one file, or up to `max_files` if the vendor accepts several, and the staged directory
    is moved into place. Any directory it replaces is archived under `SUPERSEDED_FILES_DIR`.
    """
    spark, run_id = outputs.spark, uuid4().hex
    header = SPLITTABLE_CSV.sep.join(records.drop(CAMPAIGN_COL).columns) + "\n"

    def merge_and_publish(staging_dir: str, partition: str) -> None:
        parts_dir = f"{staging_dir}/pieces/{partition}"
        merged_dir = f"{staging_dir}/{partition}"
        target_dir = outputs.path(f"{MAIL_FILES_DIR}/{partition}")
        part_files = [
            f"{parts_dir}/{part_name}"
            for part_name in files.list_child_names(spark, parts_dir)
        ]
        for file_index in range(max(min(max_files, len(part_files)), 1)):
            file_name = f"mail-{file_index:05}-{run_id}.csv"
            files.write_text(spark, f"{parts_dir}/header", header)
            files.concatenate(
                spark,
                [f"{parts_dir}/header", *part_files[file_index::max_files]],
                f"{parts_dir}/{file_name}",
            )
            files.rename(spark, f"{parts_dir}/{file_name}", f"{merged_dir}/{file_name}")
        files.replace_folder(
            spark,
            merged_dir,
            target_dir,
            outputs.path(f"{SUPERSEDED_FILES_DIR}/{run_id}/{partition}"),
        )

    with files.draft_folder(spark, outputs.path(MAIL_FILES_DIR)) as staging_dir:
        replace(SPLITTABLE_CSV, header=False).write(
            records, f"{staging_dir}/pieces", [CAMPAIGN_COL]
        )
        partitions = (
            f"{CAMPAIGN_COL}={campaign}"
            for campaign in campaigns
            if campaign is not None
        )
        run_in_parallel(
            spark,
            *(
                partial(merge_and_publish, staging_dir, partition)
                for partition in partitions
            ),
        )
    written_df = SPLITTABLE_CSV.read(
        outputs.spark, outputs.path(MAIL_FILES_DIR), records.schema
    )
    return written_df.where(col(CAMPAIGN_COL).isin(campaigns)).select(*records.columns)


def build_sent_records(assignments: DataFrame) -> DataFrame:
    """Build the record the print vendor is expected to return for each mailed placement, with `offers` as an array."""
    is_numeric = col(OFFER_COL).rlike(r"\A[0-9]+\z")
    offer_columns = (
        coalesce(_offer_in_slot(slot, is_numeric), lit(MISSING_NUMBER_PLACEHOLDER))
        for slot in range(1, RETURNED_SLOTS + 1)
    )
    placements = assignments.groupBy("cell_id", MEMBER_COL).agg(
        array(*offer_columns).alias("offers"),
        bool_or(col("mail_flag") == 1).alias("mailed"),
    )
    return placements.where("mailed").drop("mailed")


def parse_returned_records(raw_lines: DataFrame) -> DataFrame:
    """Split the returned lines into fields; `parsed` is false if the field count is wrong or an ID is not an integer."""
    fields = split(trim("value"), " +")
    ids = {
        MEMBER_COL: get(fields, 0).try_cast("bigint"),
        "cell_id": get(fields, 1).try_cast("bigint"),
    }
    is_valid = (
        (size(fields) == len(ids) + RETURNED_SLOTS)
        & ids[MEMBER_COL].isNotNull()
        & ids["cell_id"].isNotNull()
    )
    return raw_lines.withColumns(
        ids
        | {"offers": F.slice(fields, len(ids) + 1, RETURNED_SLOTS), "parsed": is_valid}
    )


def reconcile_returned_records(
    sent_records: DataFrame, returned_records: DataFrame
) -> DataFrame:
    """Count the returned `records` for each sent placement and set its `status`: missing, repeated, different or ok."""
    returned_summary = (
        returned_records.where("parsed")
        .groupBy("cell_id", MEMBER_COL)
        .agg(count("*").alias("records"), F.max("offers").alias("returned_offers"))
    )
    record_count = zero_if_null("records")
    status = first_match(
        (record_count == 0, "missing"),
        (record_count > 1, "repeated"),
        (col("offers") != col("returned_offers"), "different"),
        otherwise="ok",
    )
    joined_df = sent_records.join(returned_summary, ["cell_id", MEMBER_COL], "left")
    return joined_df.select(
        "cell_id", MEMBER_COL, record_count.alias("records"), status.alias("status")
    )
