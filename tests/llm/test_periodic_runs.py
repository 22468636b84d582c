from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_documents_df
from tillwise.llm import periodic_runs
from tillwise.llm.periodic_runs import RunSettings, find_runs, find_symbol_runs
from tillwise.llm.queries import periodic_run_report
from tillwise.llm.suffixes import build_lcp_array, build_suffix_array


def generate_nested_repeats(rng: Random, depth: int = 3) -> list[int]:
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 2))
    parts = (
        generate_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
        for _ in range(rng.randint(1, 2))
    )
    return [symbol for part in parts for symbol in part] + rng.choices(
        range(3), k=rng.randint(0, 2)
    )


def detect_runs(symbols, settings: RunSettings) -> list[tuple]:
    return list(
        map(tuple, find_symbol_runs(np.array(symbols, np.int64), settings).tolist())
    )


def test_suffix_and_lcp_arrays_match_brute_force():
    for seed in range(60):
        symbols = [*generate_nested_repeats(Random(seed), 2), -1]
        suffix_array = sorted(range(len(symbols)), key=lambda i: symbols[i:])
        match_masks = (
            [a == b for a, b in zip(symbols[i:], symbols[j:])]
            for i, j in zip(suffix_array, suffix_array[1:])
        )
        assert build_suffix_array(np.array(symbols)).tolist() == suffix_array
        assert build_lcp_array(np.array(symbols), np.array(suffix_array)).tolist() == [
            mask.index(False) for mask in match_masks
        ]


def test_runs_match_brute_force_for_all_short_binary_sequences():
    for symbols in (
        symbols for size in range(11) for symbols in product(range(2), repeat=size)
    ):
        assert detect_runs(
            symbols, RunSettings(2, 2)
        ) == brute_force.find_periodic_runs(symbols, 2, 2)


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (20, 3)])
@pytest.mark.parametrize("block", [2, 1024])
def test_nested_and_overlapping_runs_match_brute_force(limits, block, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BLOCK_POSITIONS", block)
    for symbols in (generate_nested_repeats(Random(seed)) for seed in range(60)):
        assert detect_runs(
            symbols, RunSettings(*limits)
        ) == brute_force.find_periodic_runs(symbols, *limits)


def test_runs_do_not_cross_document_boundaries(session):
    texts = {
        seed: " \n".join(
            "aÄa"[n] * (n + 1) for n in generate_nested_repeats(Random(seed), 2)
        )
        for seed in range(150)
    }
    for doc_id, row in collect_by_id(
        find_runs(make_documents_df(session, texts))
    ).items():
        words = brute_force.words(texts[doc_id])
        runs = brute_force.find_periodic_runs(words)
        assert (row.n_words, row.runs, row.collapsed) == (
            len(words),
            runs,
            brute_force.collapsed(words, runs),
        )


def test_handles_edge_cases_long_texts_duplicate_rows_and_empty_input(session):
    long_text = "go " * 100_000 + "stop " + "go " * 100_000
    actual = collect_by_id(
        find_runs(
            make_documents_df(
                session, EDGE_CASE_TEXTS | {1: long_text, None: "a A a A a A a"}
            )
        )
    )
    assert (actual[1].runs, actual[1].collapsed) == (
        [(0, 100_000, 1), (100_001, 100_000, 1)],
        "go stop go",
    )
    assert actual[None].runs == []
    for doc_id, text in EDGE_CASE_TEXTS.items():
        assert (actual[doc_id].runs, actual[doc_id].collapsed) == (
            [],
            " ".join(brute_force.words(text)),
        )
    assert [
        row.collapsed
        for row in find_runs(make_documents_df(session, [(1, "a " * 6)] * 2)).collect()
    ] == ["a", "a"]
    assert periodic_run_report(make_documents_df(session, {})).isEmpty()


def test_report_selects_earliest_run_with_most_repetitions(session):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    texts = {1: "a b " * 4 + "c d e " * 6 + "c " + "x y z " * 6 + "x", 2: None}
    actual = collect_by_id(periodic_run_report(make_documents_df(session, texts)))
    assert actual[1] == (
        1,
        3,
        8,
        19,
        3,
        6333,
        sha256_hex("0,8,2\n8,19,3\n27,19,3\n"),
        sha256_hex("a b c d e x y z"),
    )
    assert actual[2] == (2, 0, None, None, None, None, sha256_hex(""), sha256_hex(""))
