"""Settings that every job shares."""

from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import Self

SATURDAY = 5


@dataclass(frozen=True)
class RunConfig:
    """When a run takes place, where it writes and how strict it is.

    as_of: the Saturday that closes the data. No job reads the clock.
    panel_weeks: weeks in the member panel, ending on `as_of`.
    seed: drives every draw, split and model fit.
    extract_dir: a folder with one subfolder of delimited files per feed. A feed found there is read
        in place of its raw Parquet table.
    output_dir: where results are written. Unset, they go to scratch space and last for the session.
    loaded_dir: output folder of a weekly load. Set, jobs read its conformed tables instead of
        cleaning the raw ones again.
    store_dir: output folder of `store_receipts` and `append_receipts`. Set, jobs read receipts, lines and payments
        from its buckets, whatever `loaded_dir` holds.
    scores_dir: output folder of `recommender_end_to_end` or `cf_recommend`. Set, its model scores are ranked and
        judged instead of the exact baseline's.
    campaign: the campaign to plan or audit. Unset, the newest one is taken.
    force: allows protected outputs to be replaced and finished stages to run again.
    stop_on_failure: makes a failed data check raise instead of being only reported.
    """

    as_of: date = date(2026, 2, 28)
    panel_weeks: int = 61
    seed: int = 42
    extract_dir: str | None = None
    output_dir: str | None = None
    loaded_dir: str | None = None
    store_dir: str | None = None
    scores_dir: str | None = None
    campaign: int | None = None
    force: bool = False
    stop_on_failure: bool = False

    def __post_init__(self) -> None:
        if self.as_of.weekday() != SATURDAY:
            raise ValueError(
                f"as_of must be a Saturday, the end of a fiscal week; got {self.as_of}"
            )
        if self.panel_weeks < 1:
            raise ValueError("panel_weeks must be at least 1")

    @property
    def first_week(self) -> date:
        """The first Saturday of the member panel."""
        return self.as_of - timedelta(weeks=self.panel_weeks - 1)

    def covering(
        self, first_week: date | str | None, last_week: date | str | None
    ) -> Self:
        """These settings for the weeks that end within a range, either end of which may be left as it is."""
        last = date.fromisoformat(str(last_week or self.as_of))
        weeks = (
            (last - date.fromisoformat(str(first_week))).days // 7 + 1
            if first_week
            else self.panel_weeks
        )
        return replace(self, as_of=last, panel_weeks=weeks)

    def days_ago(self, days: int) -> date:
        return self.as_of - timedelta(days=days)


DEFAULTS = RunConfig()
