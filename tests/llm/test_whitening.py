from math import floor, inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tillwise.llm.bit_slices import compute_moments
from tillwise.llm.queries import read_input, whitened_embeddings
from tillwise.llm.whitening import (
    QuantisationGrid,
    _iter_quantised_blocks,
    compute_exact_moments,
    fit_whitening,
    identity_error,
    whiten,
)
from tillwise.operators.rows import create_literal_table


def make_vectors_df(session, rows, partitions=3):
    conflicting_columns = dict.fromkeys(
        ("width", "count", "cell", "whitened", "deviation", "index"), lit("extra")
    )
    df = create_literal_table(session, rows, "vec_id long, embedding array<double>")
    return df.repartition(partitions).withColumns(conflicting_columns)


def reference_moments(rows) -> list[list[int]]:
    augmented = np.array([[1, *map(int, row)] for row in rows], object)
    return (augmented.T @ augmented).tolist()


@pytest.mark.parametrize(
    ("rows", "spread"), [(1, 5), (63, 1), (64, 100), (65, 2**20), (700, 2**61)]
)
def test_bit_sliced_cross_products_are_exact(rows, spread):
    points = np.random.default_rng(rows).integers(-spread, spread, (rows, 5)) + 10**6
    assert compute_moments(points).tolist() == reference_moments(points)


@pytest.mark.parametrize("centre", [2**27, 2**28 - 5, 2**28 + 5, -(2**28) - 5])
def test_cross_products_are_exact_around_int64_overflow(centre):
    points = np.random.default_rng(3).integers(0, 4, (128, 3)) + centre
    assert compute_moments(points).tolist() == reference_moments(points)


def test_small_batches_are_combined_into_blocks_without_row_loss(monkeypatch):
    monkeypatch.setattr("tillwise.llm.whitening.BLOCK_ROWS", 50)
    points = np.random.default_rng(4).integers(-9, 9, (130, 2))
    arrow_table = pa.table(
        {"embedding": [[nan, 0.0]] * 20 + points.astype(float).tolist()}
    )
    blocks = list(
        _iter_quantised_blocks(iter(arrow_table.to_batches(20)), QuantisationGrid(1), 2)
    )
    assert [len(block) for block in blocks] == [60, 60, 10] and (
        np.concatenate(blocks) == points
    ).all()


def test_moments_accumulate_across_blocks_in_one_partition(session):
    points = np.random.default_rng(5).integers(-9, 9, (25_000, 2)) + [2**22, -(2**22)]
    vectors_df = make_vectors_df(
        session, enumerate(points.astype(float).tolist()), partitions=1
    )
    assert compute_exact_moments(
        vectors_df, QuantisationGrid(1), 2
    ).tolist() == reference_moments(points)


@pytest.mark.parametrize("partitions", [1, 9])
def test_sums_beyond_64_bits_are_exact_regardless_of_partitioning(session, partitions):
    points = np.random.default_rng(1).integers(-9, 9, (200, 3)) + [2**50, -(2**50), 0]
    vectors_df = make_vectors_df(
        session, enumerate(points.astype(float).tolist()), partitions
    )
    assert compute_exact_moments(
        vectors_df, QuantisationGrid(1), 3
    ).tolist() == reference_moments(points)
    expected = np.linalg.eigvalsh(np.cov((points - points[0]).T, bias=True))[::-1]
    assert fit_whitening(
        vectors_df, grid=QuantisationGrid(1)
    ).variances == pytest.approx(expected, rel=1e-12)


def test_whitened_embeddings_match_svd_reference(session, corpus_dir):
    input_rows = sorted(
        read_input(session, corpus_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    points = np.array(
        [
            [floor(64 * value) + 1_000_000 for value in row.embedding]
            for row in input_rows
        ]
    )
    n = len(points)
    actual = (
        whitened_embeddings(session, corpus_dir)
        .orderBy("vec_id", "component")
        .toPandas()
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    whitened = actual.whitened.to_numpy().reshape(n, 32)
    expected = left_vectors[:, :32] * np.sqrt(n)

    assert list(zip(actual.vec_id, actual.component)) == [
        (row.vec_id, k) for row in input_rows for k in range(1, 33)
    ]
    assert np.allclose(
        whitened, expected * np.sign((whitened * expected).sum(axis=0)), atol=1e-7
    )
    assert np.allclose(
        actual.explained,
        np.tile(singular_values[:32] ** 2 / (singular_values**2).sum(), n),
    )
    assert (
        actual.deviation.tolist()
        == np.repeat(((n * points - points.sum(axis=0)) ** 2).sum(axis=1), 32).tolist()
    )
    assert (
        set(actual.n) == {n}
        and actual.identity_error.nunique() == 1
        and actual.identity_error[0] < 1e-10
    )


def test_whitening_drops_invalid_vectors_and_handles_duplicates_and_tied_variances(
    session,
):
    valid_rows = [
        (1, [1.0, 0.0, 7.0]),
        (2, [-1.0, 0.0, 7.0]),
        (3, [0.0, 1.0, 7.0]),
        (None, [0.0, -1.0, 7.0]),
    ] * 2
    invalid_rows = enumerate(
        [
            None,
            [],
            [1.0],
            [1.0, None, 2.0],
            [nan, 0.0, 0.0],
            [0.0, -inf, 0.0],
            [0.0] * 9000,
        ],
        start=10,
    )
    vectors_df = make_vectors_df(session, [*valid_rows, *invalid_rows])
    whitening = fit_whitening(vectors_df, 32, QuantisationGrid(1))
    assert (whitening.count, whitening.explained.tolist()) == (8, [0.5, 0.5])
    actual = whiten(vectors_df, whitening).collect()
    assert sorted(row.vec_id or 0 for row in actual) == [0, 0, 1, 1, 2, 2, 3, 3]
    assert all(
        row.deviation == 64 and np.square(row.whitened).sum() == pytest.approx(2)
        for row in actual
    )
    assert identity_error(vectors_df, whitening) == pytest.approx(0, abs=1e-12)
    assert identity_error(
        vectors_df.where("vec_id in (1, 2)"), whitening
    ) == pytest.approx(1)


def test_deviations_are_exact_beyond_64_bits_and_null_beyond_38_digits(session):
    for magnitude, deviation in ((2.0**40, 2**80), (1e300, None)):
        vectors_df = make_vectors_df(session, [(1, [0.0] * 32), (2, [magnitude] * 32)])
        actual = whiten(
            vectors_df, fit_whitening(vectors_df, grid=QuantisationGrid(1))
        ).collect()
        assert [row.deviation for row in actual] == [deviation and 32 * deviation] * 2


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [nan])], [(1, [0.5, 2.0])] * 3])
def test_zero_variance_input_has_no_components(session, rows, tmp_path):
    make_vectors_df(session, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(session, str(tmp_path)).collect() == []
