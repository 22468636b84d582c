import os
from collections import Counter
from dataclasses import replace
from random import Random

import pyarrow as pa
import pytest
import tokenizers

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df
from tillwise.llm import token_counts
from tillwise.llm.common.storage import CommitLog
from tillwise.llm.queries import read_input, compute_ledger_totals
from tillwise.llm.token_counts import WORD_TOKENIZER, Tokenizer, count_tokens
from tillwise.llm.token_ledger import TokenLedger
from tillwise.operators.rows import create_literal_table


def make_snapshot_df(session, *rows):
    return create_literal_table(
        session, rows, "doc_id long, source string, lang string, text string"
    )


def totals(ledger: TokenLedger) -> dict:
    return {
        (row.source, row.lang): (row.n_docs, row.n_tokens)
        for row in ledger.totals().collect()
    }


def test_corpus_totals_match_reference_tokenizers(session, corpus_dir):
    docs_df = read_input(session, corpus_dir, "documents")
    expected = Counter()
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    for row in docs_df.collect():
        expected[row.source, row.lang, "words"] += len(brute_force.words(row.text))
        expected[row.source, row.lang, "byte_bpe_50k"] += len(
            reference_tokenizer.encode(row.text, add_special_tokens=False)
        )
    actual = compute_ledger_totals(docs_df).collect()
    assert {
        (row.source, row.lang, row.tokenizer.split("@")[0]): row.n_tokens
        for row in actual
    } == expected


def test_upserts_and_deletes_apply_exactly_once_after_failed_commit(
    session, tmp_path, monkeypatch
):
    ledger = TokenLedger(session, str(tmp_path))
    initial_df = make_snapshot_df(
        session,
        (1, "web", "en", "a b c"),
        (2, "web", "en", "d"),
        (3, "news", None, "e f"),
    )
    assert ledger.commit("first", count_tokens(initial_df, [WORD_TOKENIZER]))
    initial_totals = {("web", "en"): (2, 4), ("news", None): (1, 2)}
    assert totals(ledger) == initial_totals

    upserts_df = count_tokens(
        make_snapshot_df(session, (1, "web", "de", "a b c d"), (4, "web", "en", None)),
        [WORD_TOKENIZER],
    )
    deletes_df = create_literal_table(
        session, [(1,), (3,), (3,), (99,), (None,)], "doc_id long"
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "commit", lambda *_, **__: 1 / 0)
        ledger.commit("second", upserts_df, deletes_df)
    assert totals(ledger) == initial_totals

    reopened_ledger = TokenLedger(session, str(tmp_path))
    assert reopened_ledger.commit("second", upserts_df, deletes_df)
    reopened_ledger.compact()
    assert not reopened_ledger.commit(
        "first", count_tokens(initial_df, [WORD_TOKENIZER])
    )
    assert totals(reopened_ledger) == {("web", "en"): (2, 1), ("web", "de"): (1, 4)}
    assert reopened_ledger.entries().count() == 3


def test_snapshot_sync_records_only_changed_rows(session, tmp_path):
    ledger = TokenLedger(session, str(tmp_path))
    initial_rows = [*EDGE_CASE_TEXTS.items(), (1, "a"), (1, "a"), (2, "b"), (None, "c")]
    ledger.follow("monday", make_documents_df(session, initial_rows), [WORD_TOKENIZER])
    ledger.follow(
        "tuesday",
        make_documents_df(session, EDGE_CASE_TEXTS | {1: "a b c", 3: "d e"}),
        [WORD_TOKENIZER],
    )
    edge_case_word_count = sum(
        len(brute_force.words(text)) for text in EDGE_CASE_TEXTS.values()
    )
    assert totals(ledger) == {
        (None, None): (len(EDGE_CASE_TEXTS) + 2, edge_case_word_count + 5)
    }
    assert Counter(row.sign for row in ledger.entries().collect()) == {
        1: len(EDGE_CASE_TEXTS) + 4,
        -1: 2,
    }
    ledger.follow("wednesday", make_documents_df(session, {}), [WORD_TOKENIZER])
    assert totals(ledger) == {}


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_all_tokenizer_formats_count_special_tokens_as_plain_text(name):
    plain, special, empty, null = Tokenizer.from_file(name).load()(
        pa.array(["Hello world", "<|endoftext|>", "", None])
    )
    assert (plain, empty, null) == (2, 0, 0) and special > 1


def test_totals_match_full_recount_after_random_changes(session, tmp_path):
    ledger, rng, corpus = TokenLedger(session, str(tmp_path)), Random(1), {}
    for day in range(3):
        corpus = {doc_id: row for doc_id, row in corpus.items() if rng.random() < 0.8}
        for doc_id in rng.sample(range(60), 25):
            corpus[doc_id] = (
                rng.choice(["web", None]),
                rng.choice(["en", "de"]),
                "word " * rng.randint(0, 3),
            )
        ledger.follow(
            str(day),
            make_snapshot_df(
                session, *((doc_id, *row) for doc_id, row in corpus.items())
            ),
            [WORD_TOKENIZER],
        )
        n_docs = Counter(row[:2] for row in corpus.values())
        n_words = Counter(row[:2] for row in corpus.values() for _ in row[2].split())
        assert totals(ledger) == {
            group: (n_docs[group], n_words[group]) for group in n_docs
        }


def test_inactive_tokenizer_retains_totals_until_resynced(session, tmp_path):
    def sync_snapshot(batch_id: str, tokenizer: Tokenizer, texts: dict) -> dict:
        ledger.follow(
            batch_id,
            make_snapshot_df(
                session,
                *((doc_id, "web", "en", text) for doc_id, text in texts.items()),
            ),
            [tokenizer],
        )
        return {
            row.tokenizer: (row.n_docs, row.n_tokens)
            for row in ledger.totals().collect()
        }

    ledger = TokenLedger(session, str(tmp_path))
    updated_texts = {1: "a b c d", 3: "f g h i"}
    sync_snapshot("monday", WORD_TOKENIZER, {1: "a b c", 2: "d e"})
    assert sync_snapshot(
        "tuesday", replace(WORD_TOKENIZER, version="new"), updated_texts
    ) == {"words": (2, 5), "new": (2, 8)}
    assert sync_snapshot("wednesday", WORD_TOKENIZER, updated_texts) == {
        "words": (2, 8),
        "new": (2, 8),
    }


def test_token_counts_are_exact_for_multi_megabyte_character_runs(monkeypatch):
    token_counter = Tokenizer.from_file("byte_bpe_50k.tiktoken").load()
    # The vocabulary has tokens for "\n\n" and "aaaa", but none for two spaces.
    texts = [
        " " * 3_000_000,
        " " * 3_000_000 + "a",
        "a" + "\n" * 2_000_001 + "a",
        "a" * 2_000_000,
    ]
    assert token_counter(pa.array(texts)) == [3_000_000, 3_000_000, 1_000_003, 500_000]

    whitespace_texts = [
        f"it{space * 10_001}{suffix}"
        for space in (" ", "\n", " \t\u2003")
        for suffix in ("", "'s", " 1", "\x1c", "\n!")
    ]
    chunked_counts = token_counter(pa.array(whitespace_texts))
    monkeypatch.setattr(token_counts, "_in_parts", lambda text: [text])
    assert chunked_counts == token_counter(pa.array(whitespace_texts))
