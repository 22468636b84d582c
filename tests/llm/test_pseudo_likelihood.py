from collections import Counter
from dataclasses import replace
from math import isclose, isfinite, log
from random import Random
from statistics import median

import numpy as np
import pyarrow as pa

from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, prose
from tillwise.llm import pseudo_likelihood as masked
from tillwise.llm.queries import pseudo_likelihood_scores
from tillwise.llm.window_network import WindowNetwork

NETWORK = WindowNetwork(inputs=5, classes=3, reach=2, embedding=3, hidden=4)
ROWS = np.array([0, 0, 1, 2, 3, 0, 0, 4, 2, 0, 0])
CLASSES = np.array([-1, -1, 0, 1, 2, -1, -1, 0, 1, -1, -1])


def random_weights() -> np.ndarray:
    return np.random.default_rng(0).normal(
        size=len(NETWORK.initial_weights(np.ones(3), 0))
    )


def make_cyclic_text(seed: int) -> str:
    return " ".join(f"w{(seed + step) % 20}" for step in range(100))


def test_gradient_matches_finite_differences():
    weights = random_weights()

    def loss(delta: np.ndarray) -> float:
        return -NETWORK.log_probabilities(weights + delta, ROWS, CLASSES).sum()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in np.eye(len(weights)) * 1e-6
    ]
    assert np.allclose(
        NETWORK.gradient(weights, ROWS, CLASSES), numerical_gradient, atol=1e-5
    )


def test_hierarchical_softmax_has_correct_gradient_and_sums_to_one():
    network = replace(NETWORK, member_bounds=(0, 3, 5, 6))
    members = np.array([-1, -1, 2, 3, 5, -1, -1, 0, 4, -1, -1])
    weights = np.random.default_rng(0).normal(
        size=len(network.initial_weights(np.ones(3), 0, np.ones(6)))
    )

    def loss(delta: np.ndarray) -> float:
        return -network.log_probabilities(weights + delta, ROWS, CLASSES, members).sum()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in np.eye(len(weights)) * 1e-6
    ]
    assert np.allclose(
        network.gradient(weights, ROWS, CLASSES, members), numerical_gradient, atol=1e-5
    )
    targets = [
        (np.full(11, class_id), np.full(11, member_id))
        for member_id, class_id in enumerate([0, 0, 0, 1, 1, 2])
    ]
    assert isclose(
        sum(
            np.exp(network.log_probabilities(weights, ROWS, *target)[3])
            for target in targets
        ),
        1,
    )


def test_context_distinguishes_equally_frequent_words_in_same_class(session):
    texts = ["singing", "dogs barking loud"] * 10_000 + ["barking", "dogs singing loud"]
    settings = masked.ModelSettings(own_classes=0, learning_rate=0.05)
    actual = collect_by_id(
        masked.score_documents(
            make_documents_df(session, [*enumerate(texts)]), settings
        )
    )
    assert actual[0].log_likelihood - actual[20_000].log_likelihood > log(20)


def test_prediction_uses_bidirectional_context_and_masks_target_token():
    def predict(changed_index: int | None) -> float:
        return NETWORK.log_probabilities(
            random_weights(), np.where(np.arange(11) == changed_index, 4, ROWS), CLASSES
        )[3]

    assert [predict(i) != predict(None) for i in range(7)] == [
        False,
        True,
        True,
        False,
        True,
        True,
        False,
    ]


def test_model_is_partition_invariant_and_prefers_fluent_to_shuffled_text(session):
    settings = masked.ModelSettings(shard_tokens=60_000, learning_rate=0.05)
    docs_df = make_documents_df(
        session, {seed: make_cyclic_text(seed) for seed in range(1700)}
    )
    vocabulary = masked.build_vocabulary(docs_df, settings)
    model, single_partition_model = (
        masked.train_model(masked.encode_tokens(df, vocabulary), vocabulary, settings)
        for df in (docs_df, docs_df.coalesce(1))
    )
    assert np.allclose(model.weights, single_partition_model.weights, atol=1e-5)

    words = make_cyclic_text(3).split()[:60]
    unseen_df = make_documents_df(
        session,
        {1: " ".join(words), 2: " ".join(Random(0).sample(words, 60)), 3: "never seen"},
    )
    actual = collect_by_id(
        masked.score(masked.encode_tokens(unseen_df, vocabulary), model)
    )
    assert (
        actual[1].pseudo_perplexity < 2
        and 20 < actual[2].pseudo_perplexity
        and isfinite(actual[3].log_likelihood)
    )


def test_within_class_probabilities_sum_to_one(session):
    vocabulary = masked.build_vocabulary(
        make_documents_df(session, {1: "a a a b b c, d"}),
        masked.ModelSettings(own_classes=1),
    )
    assert np.allclose(
        np.bincount(vocabulary.classes, np.exp(vocabulary.log_shares)), 1
    )


def test_scores_are_independent_of_vocabulary_cache_size(session):
    input_rows = [
        (
            doc_id,
            f"{prose(doc_id % 7, 30)} {prose(doc_id % 3, 9)} {prose(doc_id, 40 + doc_id)}",
        )
        for doc_id in range(30)
    ]
    docs_df = make_documents_df(
        session,
        [
            *input_rows,
            input_rows[0],
            (0, input_rows[1][1]),
            (None, input_rows[2][1]),
            (None, input_rows[3][1]),
            (40, ""),
        ],
    )
    settings = masked.ModelSettings(own_embeddings=8, own_classes=3, shard_tokens=2000)

    def compute_scores(cache_size: int) -> list[float]:
        scored_df = masked.score_documents(
            docs_df, replace(settings, vocabulary=cache_size)
        )
        return [
            row.log_likelihood
            for row in scored_df.orderBy("doc_id", "n_tokens").collect()
        ]

    expected = compute_scores(masked.MAX_VOCABULARY)
    assert len(expected) == 35 and all(
        np.allclose(compute_scores(cache_size), expected, rtol=1e-7)
        for cache_size in (0, 50)
    )


def test_uncached_token_probability_is_proportional_to_its_count(session):
    frequent_text = " ".join(f"w{i}" for i in range(masked.MAX_VOCABULARY))
    texts = (
        dict.fromkeys(range(4), frequent_text)
        | dict.fromkeys((4, 5, 6), "walking")
        | {7: "qzxjng"}
    )
    actual = collect_by_id(masked.score_documents(make_documents_df(session, texts)))
    assert isclose(
        actual[4].log_likelihood - actual[7].log_likelihood, log(3), abs_tol=1e-4
    )


def test_scoring_handles_edge_case_rows_and_empty_input(session):
    input_rows = [
        *EDGE_CASE_TEXTS.items(),
        (1, "One, two!!"),
        (1, "One, two!!"),
        (None, "one , TWO !!"),
    ]
    rows = masked.score_documents(
        make_documents_df(session, input_rows), masked.ModelSettings(vocabulary=100)
    ).collect()
    actual = {row.doc_id: row for row in rows}
    assert (
        len(rows) == len(input_rows)
        and [actual[doc_id][1:] for doc_id in (-5, -4, -3)] == [(0, 0, None)] * 3
    )
    assert (actual[1].n_tokens, actual[2**63 - 1].n_tokens) == (4, 40_000)
    assert isclose(actual[1].log_likelihood, actual[None].log_likelihood, rel_tol=1e-5)
    assert masked.score_documents(make_documents_df(session, {})).count() == 0


def test_scores_every_document_with_median_perplexity_below_uniform_baseline(
    session, corpus_dir, corpus
):
    actual = collect_by_id(pseudo_likelihood_scores(session, corpus_dir))
    vocabulary_size = len(
        {word for text in corpus.values() for word in text.lower().split()}
    )
    assert (
        actual.keys() == corpus.keys()
        and 1
        < median(row.pseudo_perplexity for row in actual.values())
        < vocabulary_size / 20
    )


def test_document_score_equals_sum_of_token_log_probabilities(session):
    texts = {
        doc_id: " ".join(Random(doc_id).choices(prose(1, 30).split(), k=3 * doc_id))
        for doc_id in range(9)
    }
    settings = masked.ModelSettings(
        vocabulary=12, own_embeddings=6, own_classes=2, ending_classes=3
    )
    vocabulary = masked.build_vocabulary(make_documents_df(session, texts), settings)
    encoded_df = masked.encode_tokens(make_documents_df(session, texts), vocabulary)
    model = masked.train_model(encoded_df, vocabulary, settings)
    model = replace(
        model, weights=np.random.default_rng(0).normal(0, 0.3, len(model.weights))
    )

    counts = Counter(" ".join(texts.values()).split())
    codes = masked._token_codes(pa.array(list(counts)))[0]
    ranks = vocabulary.codes.get_indexer(codes)
    token_ids = dict(
        zip(
            counts,
            np.where(
                ranks >= 0, masked.SUFFIX_BUCKETS + ranks, codes % masked.SUFFIX_BUCKETS
            ),
        )
    )
    (
        embeddings,
        hidden_weights,
        hidden_bias,
        class_weights,
        class_bias,
        member_weights,
        member_bias,
    ) = model.network._layers(model.weights)

    def compute_probability(words: list[str], position: int) -> float:
        context_positions = (position - 2, position - 1, position + 1, position + 2)
        embedding_rows = [
            vocabulary.rows[token_ids[words[i]]] if 0 <= i < len(words) else 0
            for i in context_positions
        ]
        hidden = np.tanh(
            hidden_weights @ embeddings[embedding_rows].ravel() + hidden_bias[:, 0]
        )
        class_id, member_id = (
            lookup[token_ids[words[position]]]
            for lookup in (vocabulary.classes, vocabulary.members)
        )
        class_scores = np.exp(class_weights @ hidden + class_bias[:, 0])
        member_scores = np.exp(member_weights @ hidden + member_bias[:, 0])
        in_class_scores = member_scores[
            slice(*vocabulary.member_bounds[class_id : class_id + 2])
        ]
        member_frequency = sum(
            count
            for word, count in counts.items()
            if vocabulary.members[token_ids[word]] == member_id
        )
        # Each suffix bucket reserves one pseudo-count for unseen tokens.
        member_frequency += member_id in vocabulary.members[: masked.SUFFIX_BUCKETS]
        return (
            class_scores[class_id]
            / class_scores.sum()
            * member_scores[member_id]
            / in_class_scores.sum()
            * counts[words[position]]
            / member_frequency
        )

    for doc_id, row in collect_by_id(masked.score(encoded_df, model)).items():
        words = texts[doc_id].split()
        assert isclose(
            row.log_likelihood,
            sum(log(compute_probability(words, i)) for i in range(len(words))),
            rel_tol=1e-6,
        )
