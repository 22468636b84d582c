from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, prose
from tillwise.llm import context_trees
from tillwise.llm.language_id import (
    LanguageSettings,
    identify_languages,
    train_language_model,
    sample_training_data,
)
from tillwise.llm.queries import predicted_languages, read_input
from tillwise.operators.rows import create_literal_table

# Synthetic test languages.
TRAINING = {
    "aa": ["abracadabra abra", "cadabra", "a"],
    "uu": ["überüber übel", prose(1, 60), "東京 東"],
}


def make_training_df(session, texts_by_lang=TRAINING):
    rows = [(lang, text) for lang, texts in texts_by_lang.items() for text in texts]
    return create_literal_table(
        session,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, lang string, text string",
    )


@pytest.mark.parametrize("order", [0, 2, 4, 6])
def test_code_lengths_match_brute_force_regardless_of_chunk_size(
    session, order, monkeypatch
):
    model = train_language_model(make_training_df(session), LanguageSettings(order))
    rng = Random(order)
    texts = [
        "".join(rng.choices(["abra", "cad", "über", " ", "z", "東", "\x00"], k=n % 9))
        for n in range(40)
    ]
    expected = [
        [brute_force.ppm_code_length(TRAINING[lang], text, order) for lang in TRAINING]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(
        np.array(expected), rel=1e-12
    )
    monkeypatch.setattr(context_trees, "STRETCH_BYTES", 5)
    assert model.code_lengths(pa.array(texts)) == pytest.approx(
        np.array(expected), rel=1e-12
    )


def test_byte_probabilities_sum_to_one_in_any_context(session):
    for tree in train_language_model(make_training_df(session)).trees:
        for context in (b"", b"a", b"abra", b"zzra", b"zzzz", "übe".encode()):
            ngrams = (int.from_bytes(b"\x01" + context) << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_held_out_documents_are_classified_accurately_without_label_leakage(
    session, corpus_dir, tmp_path
):
    docs = read_input(session, corpus_dir, "documents")
    predictions = collect_by_id(predicted_languages(session, corpus_dir))
    labels = {row.doc_id: row.lang for row in docs.collect()}
    held_out = [key for key in labels if crc32(str(key).encode()) % 4 == 2]
    assert {key: row.held_out for key, row in predictions.items()} == {
        key: key in held_out for key in labels
    }
    assert (
        np.mean([predictions[key].lang_pred == labels[key] for key in held_out]) > 0.95
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())

    relabelled_df = docs.withColumn(
        "lang", when(col("doc_id").isin(held_out), "xx").otherwise(col("lang"))
    )
    relabelled_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    relabelled_predictions = collect_by_id(predicted_languages(session, str(tmp_path)))
    assert all(
        tuple(relabelled_predictions[key]) == pytest.approx(tuple(row))
        for key, row in predictions.items()
    )


def test_training_sample_is_bounded_and_keeps_rare_languages_under_skew(session):
    training_df = make_training_df(
        session,
        {
            "hot": [f"{n:050}" for n in range(3000)],
            "rare": ["x" * 5000],
            None: ["y"],
            "no": [""],
        },
    )
    sample_df = sample_training_data(training_df, LanguageSettings(sample_bytes=2000))
    assert dict(sample_df.groupBy("lang").agg(F.sum(length("text"))).collect()) == {
        "hot": 1000,
        "rare": 5000,
    }


def test_handles_edge_case_rows_ties_and_empty_tables(session):
    model = train_language_model(
        make_training_df(session, {"b": ["same", None], "a": ["same"], None: ["other"]})
    )
    texts = EDGE_CASE_TEXTS | {1: "12 + 3 = 15 😀", 2: "東"}
    predictions = identify_languages(
        make_documents_df(session, [*texts.items(), (2, "東"), (None, "same")]), model
    ).collect()
    assert len(predictions) == len(texts) + 2
    for row in predictions:
        is_undetermined = row.doc_id in (-5, -4, -3, 1)
        assert (row.lang_pred, row.score) == (
            ("und", 0) if is_undetermined else ("a", 0.5)
        )
        assert (row.bits_per_byte is None) == is_undetermined
    assert identify_languages(make_documents_df(session, {}), model).isEmpty()
    untrained_predictions_df = identify_languages(
        make_documents_df(session, texts),
        train_language_model(make_documents_df(session, {})),
    )
    assert {
        (row.lang_pred, row.score) for row in untrained_predictions_df.collect()
    } == {("und", 0)}
