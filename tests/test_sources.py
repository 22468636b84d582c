import random
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from types import SimpleNamespace

import pytest

from tests.builders import AS_OF, table, collect_sorted_rows
from tillwise.config import RunConfig
from tillwise.features.snapshot import StoredPanel
from tillwise.sources.delimited import CSV, FEEDS, POS_DIALECT
from tillwise.sources.outputs import Outputs
from tillwise.sources.scratch import get_checkpoint_dir

DIALECTS = sorted({feed.dialect for feed in FEEDS.values()}, key=repr)


@pytest.fixture
def out(spark, tmp_path):
    return Outputs(spark, RunConfig(output_dir=str(tmp_path)))


@pytest.mark.parametrize("dialect", DIALECTS, ids=repr)
def test_arbitrary_text_round_trips(spark, tmp_path, dialect):
    rng = random.Random(1)
    # Synthetic edge cases for quoting, escaping and encoding.
    fragments = [
        *"\"'\\,| #a0é🛒\t",
        "null",
        "\\N",
        "\\012",
        "\\134",
        "\n",
        "\r",
        "\r\n",
    ]
    texts = [
        None,
        "",
        *fragments,
        "x" * 50_000,
        *("".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(1500)),
    ]
    rows = [(text, rng.choice(texts), rng.choice(texts)) for text in texts] + [
        (None, None, None),
        ("", "", ""),
    ]
    df = table(spark, "first string, middle string, last string", rows)
    dialect.write(df, str(tmp_path / "feed"))
    assert Counter(
        collect_sorted_rows(dialect.read(spark, str(tmp_path / "feed"), df.schema))
    ) == Counter(rows)


def test_numeric_and_datetime_values_round_trip(spark, out):
    schema = (
        "id bigint, amount decimal(11,2), share double, day date, moment timestamp_ntz"
    )
    df = table(
        spark,
        schema,
        [
            (
                2**62,
                -0.01,
                1 / 3,
                date(2199, 12, 31),
                datetime(2025, 3, 9, 2, 30, 0, 123456),
            ),
            (None,) * 5,
        ],
    )
    assert collect_sorted_rows(out.csv("values", df)) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    "text",
    ["id|amount\n1|lots\n", "amount|id\n1|2\n"],
    ids=["bad value", "swapped columns"],
)
def test_malformed_extract_fails_instead_of_dropping_values(spark, tmp_path, text):
    (tmp_path / "extract.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        POS_DIALECT.read(spark, str(tmp_path), "id int, amount int").collect()


def test_files_with_windows_line_endings_are_read(spark, tmp_path):
    (tmp_path / "sheet.csv").write_bytes(b'id,note\r\n1,"a, b"\r\n2,plain\r\n')
    assert collect_sorted_rows(
        CSV.read(spark, str(tmp_path), "id int, note string")
    ) == [(1, "a, b"), (2, "plain")]


def test_empty_partitioned_table_preserves_schema(spark, out):
    out.table("empty", table(spark, "week_end date, id int", []), "week_end")
    assert out.read("empty").dtypes == [("week_end", "date"), ("id", "int")]
    assert out.read("empty").isEmpty()


def test_append_partitions_rejects_existing_partition(spark, out):
    out.append_partitions(
        "cells", table(spark, "cell_id bigint, id int", [(1, 1)]), "cell_id"
    )
    combined_df = out.append_partitions(
        "cells", table(spark, "cell_id bigint, id int", [(2, 2)]), "cell_id"
    )
    assert collect_sorted_rows(combined_df) == [(1, 1), (2, 2)]
    with pytest.raises(FileExistsError, match="cell_id 2"):
        out.append_partitions(
            "cells", table(spark, "cell_id bigint, id int", [(3, 3), (2, 4)]), "cell_id"
        )
    assert out.read("cells").count() == 2


def test_overwriting_protected_output_requires_force(spark, out):
    out.protect("list")
    out.csv("list", spark.range(2))
    with pytest.raises(FileExistsError):
        out.protect("list")
    Outputs(spark, replace(out.config, force=True)).protect("list")


def test_snapshot_reads_single_week_and_ignores_unknown_columns(spark, out):
    rows = [(date(2026, 2, 21), "61", 1), (AS_OF, "61", 2)]
    out.table(
        "cube",
        table(spark, "week_end date, mbrshp_nbr string, Trips int", rows),
        "week_end",
    )
    stored_panel = StoredPanel(spark, out.path("cube"))
    snapshot_df = stored_panel.as_of(
        date(2026, 2, 15), ["TRIPS", "unheard_of", "Mbrshp_Nbr"]
    )
    assert (snapshot_df.columns, collect_sorted_rows(snapshot_df)) == (
        ["trips", "mbrshp_nbr"],
        [(1, "00000000061")],
    )
    assert collect_sorted_rows(
        stored_panel.as_of(date(2030, 1, 1), ["week_end", "trips"])
    ) == [(AS_OF, 2)]


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
