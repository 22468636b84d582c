from collections import Counter
from itertools import combinations, combinations_with_replacement
from random import Random

import numpy as np
import pytest

from tests.builders import table, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, prose
from tests.running import get_shuffle_row_counts
from tillwise.llm.common.batches import stream_groups
from tillwise.llm.jaccard.frequencies import (
    COMMON_MIN_DOC_FREQ,
    COMMON_LEVEL,
    KEY_BITS,
    iter_postings_with_counts,
)
from tillwise.llm.jaccard.join import JaccardJoin
from tillwise.llm.jaccard.prefixes import FREQUENT_LEVEL, signatures
from tillwise.llm.jaccard.verification import find_candidate_block_pairs
from tillwise.llm.queries import near_duplicate_components

SIGNATURE_BLOCK_SCHEMA = "signature long, block long, lowest long, highest long"


def make_random_ranks(rng: Random, count: int, levels: list[int]) -> list[int]:
    return [
        rng.choice(levels) << KEY_BITS | rng.getrandbits(KEY_BITS) for _ in range(count)
    ]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for position in Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def assert_components(actual: dict, corpus: dict, expected_edges: set) -> None:
    assert {
        key: row.component_id for key, row in actual.items()
    } == brute_force.components(corpus, expected_edges)
    assert all(
        row.n_shingles == len(brute_force.shingles(corpus[key]))
        for key, row in actual.items()
    )


@pytest.mark.parametrize("percent", [30, 50, 80, 100])
def test_sets_at_similarity_threshold_share_a_signature(percent):
    rng = Random(percent)
    for _ in range(1500):
        levels = rng.sample(
            [1, 2, FREQUENT_LEVEL, FREQUENT_LEVEL + 3, COMMON_LEVEL], rng.randint(1, 3)
        )
        union = sorted(make_random_ranks(rng, rng.randint(1, 70), levels))
        if rng.random() < 0.5:
            rng.shuffle(union)
        n_unshared = len(union) * (100 - percent) // 100
        split_index = rng.choice([0, rng.randint(0, n_unshared)])
        a = sorted(union[:split_index] + union[n_unshared:])
        b = sorted(union[split_index:])
        assert set(signatures(a, len(a), percent)) & set(signatures(b, len(b), percent))


def test_combining_frequent_shingles_reduces_candidate_pairs():
    def count_candidates(level: int) -> int:
        rng = Random(0)
        rank_pool = make_random_ranks(rng, 1000, [level])
        signature_sets = [
            set(signatures(sorted(rng.sample(rank_pool, 60)), 60, 80))
            for _ in range(100)
        ]
        return sum(bool(a & b) for a, b in combinations(signature_sets, 2))

    assert (
        count_candidates(1)
        > 3 * count_candidates(FREQUENT_LEVEL)
        > 9 * count_candidates(COMMON_LEVEL)
    )


def test_corpus_components_match_brute_force(session, corpus_dir, corpus):
    assert_components(
        collect_by_id(near_duplicate_components(session, corpus_dir)),
        corpus,
        brute_force.links(corpus),
    )


def test_finds_all_edges_at_threshold_along_chains_and_across_blocks(session):
    base_words = prose(3, 104).split()
    chain_words = prose(4, 400).split()
    corpus = EDGE_CASE_TEXTS | {
        1: " ".join(base_words),
        2: " ".join(base_words[:84]).upper(),
        3: "\n".join(base_words[21:]),
    }
    corpus |= {
        4: "Two Words",
        5: "two\twords",
        6: "two words more",
        7: "É",
        8: "é",
        9: EDGE_CASE_TEXTS[2**63 - 1] + " end",
    }
    corpus |= {
        100 - step: " ".join(chain_words[10 * step : 10 * step + 104])
        for step in range(20)
    }
    corpus |= {
        200 + seed: apply_random_edits(prose(5, 120), seed % 4, seed)
        for seed in range(60)
    }
    dirty_rows = [(4, "Two Words"), (6, "a smaller text"), (None, "two words")]
    join = JaccardJoin(
        make_documents_df(session, [*corpus.items(), *dirty_rows]), block_places=4
    )

    actual = collect_by_id(join.components())
    expected_edges = brute_force.links(corpus)
    assert [actual[key].component_id for key in range(1, 9)] == [1, 1, 3, 4, 4, 6, 7, 8]
    assert_components(actual, corpus, expected_edges)
    representatives = {row.representative_id for row in actual.values()}
    representative_edges = sorted(
        edge for edge in expected_edges if representatives.issuperset(edge[:2])
    )
    assert sorted(map(tuple, join.links().collect())) == representative_edges


def test_skewed_cluster_forms_a_single_component(session):
    original = prose(6, 80)
    n_copies = 2 * COMMON_MIN_DOC_FREQ
    corpus = {
        seed: apply_random_edits(original, seed % 2, seed)
        for seed in range(1, n_copies)
    }
    corpus |= {
        n_copies + seed: apply_random_edits(original, 12, seed) for seed in range(5)
    }
    actual = collect_by_id(JaccardJoin(make_documents_df(session, corpus)).components())
    assert {key: row.component_id for key, row in actual.items()} == {
        key: 1 if key < n_copies else key for key in corpus
    }


def test_counts_hot_key_postings_with_bounded_buffering():
    rng = np.random.default_rng(1)
    input_postings = []
    actual = []

    def generate_batches():
        for start in range(0, 20_000, 50):
            assert len(input_postings) - len(actual) < 1000
            keys = np.where(rng.random(50) < 0.98, 7, rng.integers(0, 60, 50)).astype(
                np.uint32
            )
            input_postings.extend(zip(keys.tolist(), range(start, start + 50)))
            yield keys, np.arange(start, start + 50)

    for columns in iter_postings_with_counts(generate_batches(), most=8, room=100):
        actual.extend(zip(*(column.tolist() for column in columns)))
    doc_freqs = Counter(key for key, _ in input_postings)
    assert sorted(actual) == sorted(
        (key, doc_id, min(doc_freqs[key], 8)) for key, doc_id in input_postings
    )
    assert not list(iter_postings_with_counts([]))


def test_large_group_is_streamed_to_python_in_batches(session):
    isolated_session = session.newSession()
    isolated_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")

    def get_batch_sizes(key, batches):
        return ({"key": key, "size": [batch.num_rows]} for batch in batches)

    groups = isolated_session.range(100).selectExpr("id", "5L as key").groupBy("key")
    assert collect_sorted_rows(
        stream_groups(groups, get_batch_sizes, "key long, size long")
    ) == [(5, 20), (5, 40), (5, 40)]


def test_finds_all_candidate_block_pairs_with_bounded_grid_cells(session):
    rng = Random(2)
    blocks = [(1, block, block, block) for block in range(120)] + [
        (2, 0, 3, 3),
        (3, 0, 3, 4),
        (4, 0, 5, 5),
        (4, 1, 5, 5),
    ]
    blocks += [
        (key, block, *sorted(rng.choices([1, 1, 1, 2, 3], k=2)))
        for key in range(5, 40)
        for block in range(9)
    ]
    expected = {
        (left[0], left[1], right[1])
        for left, right in combinations_with_replacement(blocks, 2)
        if left[0] == right[0] and len({*left[2:], *right[2:]}) > 1
    }
    pairs = find_candidate_block_pairs(
        table(session, SIGNATURE_BLOCK_SCHEMA, blocks), cell_blocks=4
    ).collect()
    assert {
        (row.signature, *sorted((row.block, row.other_block))) for row in pairs
    } == expected
    assert (
        max(
            Counter(
                (row.signature, row.grid_row, row.grid_column) for row in pairs
            ).values()
        )
        < 200
    )


def test_block_outside_component_adds_one_candidate_pair_per_block(session):
    blocks = [(1, block, 9, 9) for block in range(6399)] + [(1, -1, 2, 2)]
    pairs_df = find_candidate_block_pairs(
        table(session, SIGNATURE_BLOCK_SCHEMA, blocks), cell_blocks=64
    )
    assert sorted(get_shuffle_row_counts(pairs_df, "grid_row")) == [100, 6400]
    assert collect_sorted_rows(pairs_df, "block", "other_block") == [
        (-1, block) for block in range(6399)
    ]
