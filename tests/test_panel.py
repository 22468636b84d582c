"""Tests comparing Panel window calculations with brute-force results for every member and week."""

import random

import pytest
from pyspark.sql.functions import col

from tests.builders import AS_OF, days_ago, table, collect_sorted_rows
from tillwise.functions.weeks import week_end_date
from tillwise.operators.panel import Panel

MEMBERS = [1, 2, 5_000_000_000, 4]
SCHEMA = "mbrshp_sid bigint, week_end date, site string, spend decimal(11,2)"


@pytest.fixture(scope="module")
def events():
    """Generate events dated before, within and after the panel's date range.

    Member 1 has the most events, member 4 has none, and some events have an unknown or null member ID.
    """
    rng = random.Random(5)
    members = [1] * 6 + [2, 5_000_000_000, 99, None]
    return [
        (
            rng.choice(members),
            days_ago(7 * rng.randint(-2, 30)),
            rng.choice(["a", "b", "c", None]),
            rng.choice([None, -3, 0, 5, 8]),
        )
        for _ in range(150)
    ]


@pytest.fixture(params=[1, 9], ids=["one week", "nine weeks"])
def weeks(request):
    return [days_ago(7 * n) for n in reversed(range(request.param))]


@pytest.fixture
def panel(unmerged, weeks):
    return Panel(table(unmerged, "mbrshp_sid bigint", zip(MEMBERS)), weeks[0], AS_OF)


def filter_events_in_window(events, member, week, window_weeks):
    return [
        event
        for event in events
        if event[0] == member and 0 <= (week - event[1]).days < 7 * window_weeks
    ]


def test_trailing_sums_and_latest_values(unmerged, panel, weeks, events):
    df = table(unmerged, SCHEMA, events).withColumn("seen", col("week_end"))
    expected = [
        (
            member,
            week,
            *(
                sum(
                    event[3] or 0
                    for event in filter_events_in_window(
                        events, member, week, window_weeks
                    )
                )
                for window_weeks in (1, 4, 12)
            ),
            max(
                (
                    event[1]
                    for event in filter_events_in_window(events, member, week, 999)
                ),
                default=None,
            ),
        )
        for member in sorted(MEMBERS)
        for week in weeks
    ]
    rolling_df = panel.roll(df, ["seen"], spend=[1, 4, 12])
    assert rolling_df.columns == [
        "mbrshp_sid",
        "week_end",
        "spend",
        "spend_4w",
        "spend_12w",
        "seen",
    ]
    assert collect_sorted_rows(rolling_df) == expected


def test_trailing_sums_per_key_omit_empty_windows(unmerged, panel, weeks, events):
    expected = {}
    for member in {event[0] for event in events}:
        for week in weeks:
            for *_, site, spend in filter_events_in_window(events, member, week, 4):
                expected[member, week, site] = expected.get((member, week, site), 0) + (
                    spend or 0
                )
    actual = collect_sorted_rows(
        panel.roll_by(table(unmerged, SCHEMA, events), "site", "spend", 4)
    )
    assert len(actual) == len(expected)
    assert {row[:3]: row[3] or 0 for row in actual} == expected


def test_trailing_distinct_counts(unmerged, panel, weeks, events):
    expected = [
        (
            member,
            week,
            len(
                {event[2] for event in filter_events_in_window(events, member, week, 3)}
                - {None}
            ),
        )
        for member in sorted(MEMBERS)
        for week in weeks
    ]
    assert (
        collect_sorted_rows(
            panel.roll_distinct(table(unmerged, SCHEMA, events), 3, sites=col("site"))
        )
        == expected
    )


def test_point_in_time_lookup_preserves_nulls_in_effective_version(
    unmerged, panel, weeks
):
    versions = [
        (1, days_ago(400), "old"),
        (1, days_ago(18), "overtaken"),
        (1, days_ago(16), None),
        (2, AS_OF, "new"),
        (2, days_ago(-1), "next"),
    ]
    schema = "mbrshp_sid bigint, eff_dt date, status string, week_end date"
    df = table(
        unmerged,
        schema,
        [(*version, week_end_date(version[1])) for version in versions],
    )
    expected = [
        (
            member,
            week,
            *max(
                (v[1:] for v in versions if v[0] == member and v[1] <= week),
                default=(None, None),
            ),
        )
        for member in sorted(MEMBERS)
        for week in weeks
    ]
    assert collect_sorted_rows(panel.in_force(df, "eff_dt")) == expected
