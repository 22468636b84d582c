import pickle
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_documents_df
from tillwise.llm import pieces
from tillwise.llm.queries import PIECE_MODEL, piece_round_trips
from tillwise.llm.tokenizer_files import read_vocabulary
from tillwise.operators.rows import create_literal_table


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))


def test_corpus_round_trip_matches_sentencepiece(session, corpus_dir, corpus, library):
    def summarise_round_trip(text: str) -> tuple:
        ids = library.encode(text)
        return len(ids), *(
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), library.decode(ids))
        )

    actual = collect_by_id(piece_round_trips(session, corpus_dir))
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        doc_id: summarise_round_trip(text) for doc_id, text in corpus.items()
    }


@pytest.mark.parametrize("frequent_bytes", [0, 300, pieces.MAX_FREQUENT_CHUNK_BYTES])
def test_irregular_whitespace_matches_sentencepiece_for_any_frequent_chunk_limit(
    session, library, frequent_bytes
):
    rng = Random(0)
    parts = [
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "a",
        "the",
        "é",
        "😀",
        "\x00",
        "<s>",
        "12",
        "ﬁ",
    ]
    corpus = EDGE_CASE_TEXTS | {
        doc_id: "".join(rng.choices(parts, k=doc_id % 12)) for doc_id in range(300)
    }
    docs_df = make_documents_df(
        session, [*corpus.items(), (5, corpus[5]), (None, "no id")]
    )
    actual = collect_by_id(
        pieces.encode(
            docs_df,
            read_vocabulary(PIECE_MODEL),
            with_decoded=True,
            frequent_bytes=frequent_bytes,
        )
    )
    expected = {doc_id: library.encode(text or "") for doc_id, text in corpus.items()}
    assert {doc_id: row.ids for doc_id, row in actual.items()} == expected
    assert all(row.decoded == library.decode(row.ids) for row in actual.values())


def test_frequent_chunks_are_collected_at_a_fraction_of_raw_size(
    session, library, monkeypatch
):
    words = [f"article{i}" for i in range(30_000)]
    collected_sizes = []
    dataframe_cls = type(session.range(0))
    collect = dataframe_cls.collect
    to_arrow = dataframe_cls.toArrow

    def record_size(result: list | pa.Table) -> list | pa.Table:
        collected_sizes.append(len(pickle.dumps(result)))
        return result

    text = " ".join(words)
    with monkeypatch.context() as patch:
        patch.setattr(dataframe_cls, "collect", lambda df: record_size(collect(df)))
        patch.setattr(dataframe_cls, "toArrow", lambda df: record_size(to_arrow(df)))
        encoded_df = pieces.encode(
            make_documents_df(session, [(1, text), (2, text)]),
            read_vocabulary(PIECE_MODEL),
        )
    ids = library.encode(text)
    assert len(words) / 10 < sum(collected_sizes) < (len(text) + 4 * len(ids)) / 3
    assert [row.ids for row in encoded_df.collect()] == [ids, ids]


def test_decode_handles_nulls_and_empty_arrays(session, library):
    rows = [
        (1, library.encode("Grüße  😀\n")),
        (2, []),
        (3, None),
        (4, [None, *library.encode("a")]),
    ]
    decoded_df = pieces.decode(
        create_literal_table(session, rows, "doc_id long, ids array<int>"),
        read_vocabulary(PIECE_MODEL),
    )
    assert dict(decoded_df.collect()) == {1: "Grüße  😀\n", 2: "", 3: "", 4: "a"}
