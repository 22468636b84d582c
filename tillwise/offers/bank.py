"""The offer bank shared by all campaigns, with an audit log of replaced rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwise.codes import CAMPAIGN_COL, OFFER_COL
from tillwise.functions.numbers import first_match
from tillwise.operators.rows import union_labelled
from tillwise.sources.outputs import Outputs


def _status_columns(
    state: str,
    replaced_by: int | None = None,
    run_name: str | None = None,
    run_date: date | None = None,
) -> dict[str, Column]:
    """Build the audit columns that record a row's state and which load, if any, replaced it."""
    return {
        "state": lit(state),
        "replaced_by": lit(replaced_by).cast("bigint"),
        "run_name": lit(run_name).cast("string"),
        "run_date": lit(run_date).cast("date"),
    }


def _merge(
    existing: DataFrame,
    incoming: DataFrame,
    campaign: int | None,
    displaced_status: dict[str, Column],
) -> DataFrame:
    """Merge incoming and existing offers, resolving each row's state with a window partitioned by offer number."""
    is_incoming = col("_incoming")
    has_incoming = col("_brought")
    is_same_campaign = col(CAMPAIGN_COL) == campaign
    is_current = col("state") == "current"
    offer_window = Window.partitionBy(OFFER_COL)
    combined = union_labelled(
        "_incoming", {False: existing, True: incoming}
    ).withColumns(
        {
            "_brought": F.max(is_incoming).over(offer_window),
            "_held": F.max(is_same_campaign & is_current).over(offer_window),
        }
    )

    is_superseded = is_same_campaign & ~is_incoming & (is_current | has_incoming)
    is_displaced = has_incoming & is_current & ~is_incoming
    is_restored = col("_held") & ~has_incoming & (col("replaced_by") == campaign)
    status_updates = {
        name: first_match(
            (is_displaced, displaced_status[name]),
            (is_restored, restored_value),
            otherwise=col(name),
        )
        for name, restored_value in _status_columns("current").items()
    }
    return (
        combined.where(~is_superseded)
        .withColumns(status_updates)
        .drop("_incoming", "_brought", "_held")
    )


class OfferBank:
    """Stores one `current` row per offer number, plus each `displaced` row and the load that replaced it.

    Each load writes the bank and its audit log together as a new numbered version, and readers use the latest
    complete one. An interrupted load therefore leaves the bank unchanged and is safe to retry.
    """

    def __init__(self, out: Outputs, name: str = "offer_bank"):
        self.out = out
        self.name = name

    def _version(self) -> int:
        return max(map(int, self.out.versions(self.name)), default=0)

    def read(self) -> DataFrame:
        """Read the current offers and the audit log, distinguished by `state`."""
        return self.out.read(f"{self.name}/{self._version():08}")

    def current(self) -> DataFrame:
        return self.read().where(col("state") == "current")

    def audit_log(self) -> DataFrame:
        return self.read().where(col("state") == "displaced")

    def load(self, offers: DataFrame, campaign: int | None, run_name: str) -> None:
        """Upsert one campaign's offers, which must be unique by offer number. Missing columns become null.

        Reloading a campaign replaces its previous load. Withdrawn offers are deleted from the bank; if another
        campaign uses the same offer number, its row is restored as current.
        """
        version = self._version()
        snapshot = offers.withColumns(_status_columns("current"))
        if version:
            displaced_status = _status_columns(
                "displaced", campaign, run_name, self.out.config.as_of
            )
            snapshot = _merge(self.read(), snapshot, campaign, displaced_status)
        self.out.table(f"{self.name}/{version + 1:08}", snapshot)
