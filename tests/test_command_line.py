import pytest

from tests.builders import collect_sorted_rows
from tillwise import __main__ as command_line
from tillwise.jobs import JOBS
from tillwise.sources.versions import read_table


def test_lists_all_jobs_with_descriptions(capsys):
    command_line.main([])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_runs_job_with_job_specific_options(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    arguments = [
        "rank_random_offers",
        "--data",
        f"{data_root}/sf0.001",
        "--campaign",
        "705",
        "--options",
        '{"k": 2}',
    ]
    command_line.main(
        [*arguments, "--as-of", "2026-02-28", "--result", str(tmp_path / "result")]
    )
    assert set(
        collect_sorted_rows(read_table(spark, str(tmp_path / "result")), "rank")
    ) == {(1,), (2,)}
