import shutil

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from tests.builders import (
    AS_OF,
    days_ago,
    header,
    table,
    build_tables,
    collect_sorted_rows,
)
from tests.running import get_physical_plan, stopping_at
from tillwise.config import RunConfig
from tillwise.loading import stages
from tillwise.recommender.model import FactorModel
from tillwise.sources import files
from tillwise.sources.outputs import Outputs
from tillwise.sources.versions import VersionedTable, read_table, write_table


@pytest.fixture
def out(spark, tmp_path):
    return Outputs(spark, RunConfig(output_dir=str(tmp_path)))


def numbers(spark, *values):
    return table(spark, "n int", zip(values))


def test_reads_are_snapshot_isolated_and_versions_can_be_restored(spark, tmp_path):
    path = str(tmp_path)
    first_version_df = write_table(numbers(spark, 1), path)
    write_table(first_version_df.selectExpr("n + 1 as n"), path)
    write_table(numbers(spark, 3), path, mode="append")
    assert [
        collect_sorted_rows(df) for df in (first_version_df, read_table(spark, path, 2))
    ] == [[(1,)], [(2,)]]
    assert collect_sorted_rows(read_table(spark, path)) == [(2,), (3,)]
    versioned_table = VersionedTable(spark, path)
    versioned_table.publish(versioned_table.version(1))
    assert collect_sorted_rows(read_table(spark, path)) == [(1,)]
    with pytest.raises(FileExistsError):
        write_table(first_version_df, path, mode="errorifexists")


def test_failed_write_publishes_nothing(spark, tmp_path):
    with pytest.raises(Exception, match="made to fail"):
        write_table(
            spark.range(1).selectExpr("int(raise_error('made to fail')) as n"),
            str(tmp_path),
        )
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, f"file:{tmp_path}") for _ in range(2)
    )
    first_writer.publish(first_writer.stage(numbers(spark, 1)))
    with pytest.raises(FileExistsError):
        second_writer.publish(second_writer.stage(numbers(spark, 2)))
    assert collect_sorted_rows(read_table(spark, f"file://{tmp_path}/")) == [(1,)]


def load_receipts(spark, output_dir, as_of, receipt_count):
    config = RunConfig(as_of=as_of, output_dir=str(output_dir))
    tables = build_tables(
        spark,
        config,
        receipt_headers=[
            header(receipt_id, days_ago(7)) for receipt_id in range(receipt_count)
        ],
    )
    stages.load_receipts(tables, Outputs(spark, config))


@pytest.mark.parametrize("step", ["write_json", "rename"])
def test_interrupted_publish_leaves_previous_version_readable(
    spark, tmp_path, monkeypatch, step
):
    def fail_on_manifest(session, path, *args):
        if "_versions" in path:
            raise InterruptedError
        original_fn(session, path, *args)

    load_receipts(spark, tmp_path, days_ago(7), 2)
    original_fn = getattr(files, step)
    # The module is shared with background jobs, so only inject the failure for paths in this test's directory.
    monkeypatch.setattr(
        files,
        step,
        lambda *args: (fail_on_manifest if str(tmp_path) in args[1] else original_fn)(
            *args
        ),
    )
    with pytest.raises(InterruptedError):
        load_receipts(spark, tmp_path, AS_OF, 3)
    assert read_table(spark, f"{tmp_path}/receipts").count() == 2


def test_load_writes_data_once_and_archive_references_survive_relocation(
    spark, tmp_path
):
    for as_of, receipt_count in ((days_ago(7), 2), (AS_OF, 3)):
        load_receipts(spark, tmp_path / "here", as_of, receipt_count)
    assert [
        path.relative_to(tmp_path).parts[1] for path in tmp_path.rglob("*.parquet")
    ] == ["receipts"] * 2
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    archived_dfs = [
        read_table(spark, f"{tmp_path}/there/archive/{day}/receipts")
        for day in (days_ago(7), AS_OF)
    ]
    assert [df.count() for df in archived_dfs] == [2, 3]
    assert all(
        "/there/receipts/" in path for df in archived_dfs for path in df.inputFiles()
    )


def test_keyed_version_overwrites_only_its_keys_and_reads_in_one_scan(spark, tmp_path):
    def stage_rows(*rows):
        return VersionedTable(spark, str(tmp_path)).stage_by_key(
            table(spark, "key string, n int", rows), "key"
        )

    merged_version = stage_rows(("a/b=*", 4), ("new", 5)).over(
        stage_rows(("a/b=*", 1), ("kept", 2), (None, 3))
    )
    assert collect_sorted_rows(merged_version.read(spark)) == [
        ("a/b=*", 4),
        ("kept", 2),
        ("new", 5),
        (None, 3),
    ]
    assert collect_sorted_rows(
        merged_version.only(["a/b=*", None, "absent"]).read(spark), "n"
    ) == [(3,), (4,)]
    assert get_physical_plan(merged_version.read(spark)).count("FileScan") == 1


def test_csv_output_is_preserved_until_replacement_is_published(spark, out, tmp_path):
    def read_values(pattern):
        return {
            value
            for path in tmp_path.glob(pattern)
            for value in path.read_text().split()
        }

    out.csv("feed", numbers(spark, 1))
    with pytest.raises(Exception, match="made to fail"):
        out.csv(
            "feed", spark.range(1).selectExpr("int(raise_error('made to fail')) as n")
        )
    with stopping_at(out.path("feed")):
        out.csv("feed", numbers(spark, 2))
    assert read_values("**/*.csv") == read_values("feed/*.csv") == {"n", "1"}
    assert collect_sorted_rows(out.csv("feed", numbers(spark, 3))) == [(3,)]
    assert read_values("superseded/feed/*/*.csv") == {"n", "1"}


def test_factor_model_save_is_atomic(spark, out):
    def save_model(factor):
        member_factors_df = table(
            spark, "mbrshp_sid bigint, taste array<float>", [(1, [factor])]
        )
        FactorModel(member_factors_df, ["tea"], np.array([[factor]], np.float32)).save(
            out, "model"
        )

    def load_factors():
        model = FactorModel.load(out, "model")
        return [model.tastes.first().taste, *model.traits.tolist()]

    save_model(1.0)
    with stopping_at(out.path("model/categories")):
        save_model(2.0)
    assert load_factors() == [[1], [1]]
    save_model(3.0)
    assert load_factors() == [[3], [3]]


def test_interrupted_save_preserves_previous_pipeline(out):
    def save_pipeline(statement):
        out.artifact(
            "pipeline", PipelineModel([SQLTransformer(statement=statement)]).save
        )

    save_pipeline("select 1 from __THIS__")
    with stopping_at(out.path("pipeline")):
        save_pipeline("select 2 from __THIS__")
    assert (
        PipelineModel.load(out.artifact_path("pipeline")).stages[0].getStatement()
        == "select 1 from __THIS__"
    )
