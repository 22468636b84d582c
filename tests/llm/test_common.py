from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import collect_by_id, make_documents_df
from tillwise.llm.common.arrays import TextBatch, hash_values
from tillwise.llm.common.components import connected_components
from tillwise.llm.common.joins import (
    join_annotations,
    deduplicate_by_id,
    only,
    anti_join_by_id,
)
from tillwise.llm.common.storage import CommitLog
from tillwise.operators.rows import create_literal_table


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text(" \t\n\x0b\x00aAé東😀\xa0"), min_size=2))
def test_batch_word_splitting_matches_per_text_splitting(texts):
    batch = TextBatch.of(pa.array(texts, pa.string())[1:])
    spans = batch.words()
    actual = [
        batch.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]
    assert actual == [word for text in texts[1:] for word in brute_force.words(text)]
    assert spans.counts.tolist() == [len(brute_force.words(text)) for text in texts[1:]]


def test_hashes_are_sensitive_to_padding_and_chunk_order():
    a, b, x = b"a" * 8, b"b" * 8, b"x" * 8
    values = [b"", b"\0", b"a", b"a\0", a, a + b"a", x + a + b, x + b + a]
    hashes = hash_values(pa.array(values + values[::-1])).tolist()
    assert len(set(hashes)) == len(values) and hashes == hashes[::-1]


def test_prefiltered_joins_are_exact_and_preserve_columns(session):
    docs = make_documents_df(
        session, [(doc_id, "text") for doc_id in (*range(10), None)]
    )
    notes_df = create_literal_table(
        session, [(2, "two"), (5, "five"), (99, "none")], "doc_id long, note string"
    )
    assert collect_by_id(only(docs, notes_df)).keys() == {2, 5}
    assert collect_by_id(anti_join_by_id(docs, notes_df)) == {
        key: row for key, row in collect_by_id(docs).items() if key not in (2, 5)
    }
    notes_by_id = {
        key: row.note
        for key, row in collect_by_id(join_annotations(docs, notes_df)).items()
    }
    assert notes_by_id == dict.fromkeys((*range(10), None)) | {2: "two", 5: "five"}


def test_deduplicate_by_id_keeps_max_text(session):
    docs = make_documents_df(
        session,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c"), (3, "d")],
    )
    assert {
        key: row.text for key, row in collect_by_id(deduplicate_by_id(docs)).items()
    } == {1: "b", 2: None, 3: "d"}


def test_connected_components_on_shuffled_path_and_star_graphs(session):
    path = Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (900, 900),
        (500, 100),
    ]
    actual = dict(
        connected_components(
            create_literal_table(session, edges, "a long, b long")
        ).collect()
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert actual == {node: label for node, label in expected.items() if node != label}


def test_commit_rejects_stale_state(session, tmp_path):
    log = CommitLog(session, str(tmp_path), {"value": 0})
    initial_state = log.latest()
    log.commit(initial_state, value=1)
    with pytest.raises(FileExistsError):
        log.commit(initial_state, value=2)
    assert log.latest() == {"value": 1, "version": 1}
