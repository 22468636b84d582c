"""Test that receipt line subsets are written without an additional shuffle."""

from tests.builders import AS_OF, days_ago, header, line, table, collect_sorted_rows
from tests.running import TRACKED_JOB_PROPERTY, watched_writer, captured_plans
from tillwise.loading.jobs import qualifying_lines
from tillwise.sources.schemas import RAW_TABLE_SCHEMAS


def test_line_subsets_are_written_without_additional_shuffle(
    unmerged, tmp_path, monkeypatch
):
    raw_tables = {
        "receipt_headers": [header(1), header(2, days_ago(7))],
        "receipt_lines": [
            line(1),
            line(1),
            line(2, days_ago(7), sales_ctgry_cd="01"),
            line(3),
        ],
        "item_master": [{"gtin_cd": "g1", "article_nbr": "a1"}],
    }
    for name, rows in raw_tables.items():
        table(unmerged, RAW_TABLE_SCHEMAS[name], rows).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    monkeypatch.setattr(type(unmerged.range(0)), "write", property(watched_writer))
    unmerged.sparkContext.setLocalProperty(TRACKED_JOB_PROPERTY, "line subsets")
    try:
        report = qualifying_lines(unmerged, str(tmp_path))
    finally:
        unmerged.sparkContext.setLocalProperty(TRACKED_JOB_PROPERTY, None)
    assert collect_sorted_rows(report, "kind", "week_end", "line_count") == [
        ("purchase", AS_OF, 1),
        ("store", AS_OF, 1),
        ("with_fuel", days_ago(7), 1),
        ("with_fuel", AS_OF, 1),
    ]
    join_plan, *subset_plans = captured_plans["line subsets"]
    assert (
        "BroadcastHashJoin" in join_plan
        and ["Exchange" in plan for plan in subset_plans] == [False] * 3
    )
