from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, prose
from tillwise.llm.isolation_forest import IsolationForest, expected_path_length
from tillwise.llm.quality import SCORE_STEPS, evaluate_quality
from tillwise.llm.queries import quality_verdicts, read_input
from tillwise.operators.rows import create_literal_table


def test_corpus_rule_counts_match_brute_force(session, corpus_dir, corpus):
    actual = collect_by_id(quality_verdicts(session, corpus_dir))
    assert {doc_id: row[1:6] for doc_id, row in actual.items()} == {
        k: brute_force.quality_rule_counts(t) for k, t in corpus.items()
    }
    for row in actual.values():
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.kept and row.base_failed)


def test_model_outperforms_base_rules_on_held_out_labels(session, data_root):
    docs_df, labels_df = (
        read_input(session, f"{data_root}/sf0.1", table)
        for table in ("documents", "labels")
    )
    rows = (
        evaluate_quality(docs_df, labels_df.where("doc_id % 2 = 0"))
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert (
        np.mean([row.kept for row in rows if row.quality and not row.base_failed])
        > 0.995
    )
    assert (
        np.mean([row.kept for row in rows if not row.quality and not row.base_failed])
        < 0.1
    )


def test_falls_back_to_base_rules_without_usable_labels(session):
    repeated_phrase = prose(7, 9)
    corpus = EDGE_CASE_TEXTS | {
        1: prose(3, 19),
        2: prose(3, 20),
        3: f"{repeated_phrase} {prose(4, 42)} {repeated_phrase}",
        4: f"{repeated_phrase} {prose(4, 41)} {repeated_phrase}",
        5: "a#\n \n \na#\na# \nA#\na#\n<|>",
        6: "b " * 9,
    }
    labels_df = create_literal_table(
        session, [(2, None), (None, 1), (77, 0)], "doc_id long, quality int"
    )
    input_rows = [*corpus.items(), (2, corpus[2]), (None, corpus[2])]
    rows = evaluate_quality(make_documents_df(session, input_rows), labels_df).collect()
    assert Counter(row[:6] for row in rows) == Counter(
        (doc_id, *brute_force.quality_rule_counts(text)) for doc_id, text in input_rows
    )
    assert {row.doc_id for row in rows if row.kept} == {-(2**63), 2**63 - 1, 2, 3, None}


def test_isolation_forest_detects_unseen_outliers_in_both_tails():
    points = np.random.default_rng(0).normal(size=(1000, 2))
    forest = IsolationForest.fit(
        points, np.ones(1000, bool), trees=50, points_per_tree=128, seed=1
    )
    centre, high, low = forest.scores(np.array([[0.0, 0], [6, 6], [-6, -6]]))
    assert centre < 0.5 < 0.65 < min(high, low)
    single_point_forest = IsolationForest.fit(
        np.zeros((1, 2)), np.ones(1, bool), trees=3, points_per_tree=128, seed=1
    )
    assert np.isfinite(single_point_forest.scores(points)).all()


def test_anomaly_scores_match_naive_tree_traversal():
    points = np.random.default_rng(1).integers(0, 6, (40, 3)).astype(float)
    forest = IsolationForest.fit(
        points, np.ones(40, bool), trees=7, points_per_tree=40, seed=1
    )

    def path_length(point: np.ndarray, tree: int) -> float:
        node, node_points, depth = 1, points, 0
        while (
            node < forest.thresholds.shape[1]
            and (threshold := forest.thresholds[tree, node]) < np.inf
        ):
            feature = forest.features[tree, node]
            go_right = point[feature] > threshold
            node = 2 * node + go_right
            node_points = node_points[(node_points[:, feature] > threshold) == go_right]
            depth = depth + 1
        return depth + expected_path_length(len(node_points))

    query_points = np.vstack([points, [[99, -99, 2.5]]])
    mean_path_lengths = np.array(
        [
            np.mean([path_length(point, tree) for tree in range(7)])
            for point in query_points
        ]
    )
    assert forest.scores(query_points) == pytest.approx(
        2 ** (-mean_path_lengths / expected_path_length(40))
    )


def test_threshold_minimises_errors_on_labelled_rows(session, corpus_dir):
    labels_df = read_input(session, corpus_dir, "labels")
    labelled_pdf = (
        quality_verdicts(session, corpus_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    errors = [
        (
            (labelled_pdf.anomaly_score < step / SCORE_STEPS) != labelled_pdf.quality
        ).sum()
        for step in range(SCORE_STEPS + 2)
    ]
    assert (labelled_pdf.kept != labelled_pdf.quality).sum() == min(errors)


def test_identical_texts_with_conflicting_labels_get_same_prediction(session):
    docs_df = make_documents_df(session, dict.fromkeys(range(4), prose(1, 50)))
    for quality_labels, expected_kept in (([1, 1, 0, 0], True), ([1, 0, 0, 0], False)):
        labels_df = create_literal_table(
            session, [*enumerate(quality_labels), (3, 1)], "doc_id long, quality int"
        )
        assert {row.kept for row in evaluate_quality(docs_df, labels_df).collect()} == {
            expected_kept
        }
