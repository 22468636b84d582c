import pyarrow.parquet as pq
import pytest

from tillwise.llm import queries

JOBS = (
    queries.near_duplicate_components,
    queries.benchmark_contamination,
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.piece_round_trips,
    queries.predicted_languages,
)


@pytest.mark.parametrize("query", JOBS)
def test_returns_no_rows_for_empty_input_tables(session, corpus_dir, tmp_path, query):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{corpus_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(session, str(tmp_path)).collect() == []
