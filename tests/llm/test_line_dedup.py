import duckdb
import pytest

from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_documents_df
from tillwise.definitions import Definitions
from tillwise.llm.line_dedup import LineStore, remove_repeated_lines
from tillwise.llm.queries import deduplicated_lines

NOTICE = "All rights reserved by the author."


def test_line_deduplication_matches_sql_definition(session, corpus_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
    )
    expected = connection.sql(
        Definitions().statement("deduplicated_lines")
    ).to_arrow_table()
    assert_same_rows(deduplicated_lines(session, corpus_dir).toArrow(), expected)


def test_line_keys_are_trimmed_lowercased_and_measured_in_code_points(session):
    short_line = "é" * 19
    long_line = "é" * 20
    two_doc_line = "a long line that only two hold"
    large_text = "\n".join(
        f"line number {i} of a very long text" for i in range(20_000)
    )
    corpus = (
        EDGE_CASE_TEXTS
        | {
            1: f"{NOTICE}\nown\n{short_line}\n{long_line}\n{two_doc_line}\n{two_doc_line}\n{NOTICE}\n",
            2: f" \t{NOTICE.upper()}\r\n{short_line}\n{long_line}\n{long_line.upper()}\n{two_doc_line}",
            3: f"{short_line}\n{long_line}\n\xa0{NOTICE}",
            4: NOTICE,
            5: f"{NOTICE}\n{NOTICE}",
        }
        | dict.fromkeys((6, 7, 8), large_text)
    )
    docs_df = make_documents_df(
        session, [*corpus.items(), (2, corpus[2]), (None, two_doc_line)]
    )
    actual = collect_by_id(remove_repeated_lines(docs_df, batches=2))
    assert (actual[1].text, actual[1].n_lines, actual[1].n_dropped) == (
        f"own\n{short_line}\n{two_doc_line}\n{two_doc_line}\n",
        8,
        3,
    )
    assert [actual[doc_id].text for doc_id in (4, 5, -5)] == ["", corpus[5], ""]
    expected = {
        doc_id: ("\n".join(lines), len(lines))
        for doc_id, lines in brute_force.deduplicate_lines(corpus).items()
    }
    assert {
        doc_id: (row.text, row.n_lines - row.n_dropped)
        for doc_id, row in actual.items()
    } == expected


def test_smallest_ids_are_counted_despite_double_precision_rounding(session):
    ids = [2**60 + 200, 2**60 + 201, 2**60 + 1000]
    actual = collect_by_id(
        remove_repeated_lines(make_documents_df(session, dict.fromkeys(ids, NOTICE)))
    )
    assert [actual[doc_id].text for doc_id in ids] == ["", "", NOTICE]


def test_line_store_handles_out_of_order_batches_replays_reopening_and_compaction(
    session, tmp_path
):
    def add_batch(doc_id: int) -> LineStore:
        line_store = LineStore(session, str(tmp_path), fanout=2, buckets=2)
        line_store.add(
            f"batch {doc_id}",
            line_store.hash_lines(
                make_documents_df(session, {doc_id: f"{NOTICE}\n{doc_id:030}"})
            ),
        )
        return line_store

    retained_doc_ids = [
        [row.keeper for row in add_batch(doc_id).keepers().collect()]
        for doc_id in (5, 2, 2, 3, 9, 1)
    ]
    assert retained_doc_ids == [[], [], [], [5], [9], [9]]
    store = add_batch(1)
    levels = store.log.latest()["levels"]
    assert list(map(len, levels)) == [1, 0, 1]

    unmatched_df = store.runs.read(levels[0][0]).join(
        store.runs.read(levels[2][0]), "line_hash", "left_anti"
    )
    plan = unmatched_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "SortMergeJoin" in plan and "Exchange" not in plan and unmatched_df.count() == 1
    )
    with pytest.raises(ValueError, match="was built with"):
        LineStore(session, str(tmp_path), min_docs=2)
