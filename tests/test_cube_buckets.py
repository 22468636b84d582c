"""The cube's feature families share a bucketing scheme, so they are joined without a shuffle."""

from tests.builders import header
from tillwise.session import new_session_with_defaults


def compute_weekly_spend(tables, panel):
    return panel.roll(tables.lines, amount=[1])


def test_job_session_inherits_parent_config_without_modifying_it(spark):
    parent_session = spark.newSession()
    parent_session.conf.set("spark.sql.files.maxRecordsPerFile", "5")
    job_session = new_session_with_defaults(
        parent_session,
        {
            "spark.sql.files.maxRecordsPerFile": "9",
            "spark.tillwise.maxSettingsRows": "7",
        },
    )
    assert [
        job_session.conf.get(f"spark.{name}")
        for name in ("sql.files.maxRecordsPerFile", "tillwise.maxSettingsRows")
    ] == ["5", "7"]
    assert parent_session.conf.get("spark.tillwise.maxSettingsRows", None) is None
