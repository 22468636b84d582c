from collections import Counter
from random import Random
from zlib import crc32

from pyspark.sql.functions import col

from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, prose
from tillwise.llm.queries import byte_balanced_shards
from tillwise.llm.sharding import find_split_points, shard_by_bytes, write_shards
from tillwise.operators.rows import create_literal_table


def shard_bytes(rows) -> list[int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous from 0."""
    counts = Counter(row.shard for row in rows)
    sizes = Counter()
    expected_slots = {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots
    for row in rows:
        sizes[row.shard] += row.size
    return [sizes[shard] for shard in sorted(sizes)]


def test_assigns_whole_documents_to_eight_balanced_shards(session, corpus_dir, corpus):
    actual = collect_by_id(byte_balanced_shards(session, corpus_dir))
    expected = {
        doc_id: (len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in corpus.items()
    }
    assert {
        doc_id: (row.size, row.text_crc32) for doc_id, row in actual.items()
    } == expected
    sizes = shard_bytes(actual.values())
    assert (
        len(sizes) == 8
        and max(abs(size - sum(sizes) / 8) for size in sizes)
        <= max(expected.values())[0]
    )


def test_shards_are_balanced_under_skew_and_independent_of_shuffle_partitions(session):
    corpus = {doc_id: prose(doc_id if doc_id % 3 else 0, 8) for doc_id in range(6000)}
    reconfigured_session = session.newSession()
    reconfigured_session.conf.set("spark.sql.shuffle.partitions", "19")
    baseline_rows, reconfigured_rows = (
        shard_by_bytes(make_documents_df(spark, corpus), 5).collect()
        for spark in (session, reconfigured_session)
    )
    sizes = shard_bytes(reconfigured_rows)
    assert max(abs(5 * size / sum(sizes) - 1) for size in sizes) <= 2 * 0.002
    assert sorted(baseline_rows) == sorted(reconfigured_rows)


def test_preserves_edge_case_and_duplicate_rows(session):
    input_rows = [*EDGE_CASE_TEXTS.items(), (1, "same"), (1, "same"), (None, None)]
    rows = shard_by_bytes(make_documents_df(session, input_rows), 16).collect()
    assert Counter((row.original.doc_id, row.original.text) for row in rows) == Counter(
        input_rows
    )
    assert sum(shard_bytes(rows)) == sum(
        len((text or "").encode()) + 1 for _, text in input_rows
    )
    assert shard_by_bytes(make_documents_df(session, {}), 8).count() == 0


def test_output_follows_custom_order_and_is_partitioned_by_shard(session, tmp_path):
    docs_df = make_documents_df(session, dict.fromkeys(range(-6, 6), "abc"))
    write_shards(
        shard_by_bytes(docs_df, 3, order=[col("doc_id")]), str(tmp_path / "shards")
    )
    middle_shard_df = session.read.parquet(str(tmp_path / "shards" / "shard=1")).select(
        "slot", "original.doc_id"
    )
    assert sorted(map(tuple, middle_shard_df.collect())) == [
        (0, -2),
        (1, -1),
        (2, 0),
        (3, 1),
    ]


def test_split_points_are_optimal_with_zero_tolerance(session):
    rng = Random(2)
    rows = [
        ("".join(rng.choices("07F", k=6)), rng.choice([1, 5, 400])) for _ in range(500)
    ]
    total_bytes = sum(size for _, size in rows)
    quantiles = [0.01, 0.25, 0.5, 0.77, 0.999]
    candidate_offsets = [
        total_bytes,
        *(sum(size for key, size in rows if key < boundary) for boundary, _ in rows),
    ]
    splits = find_split_points(
        create_literal_table(session, rows, "key string, size long"),
        [(quantile, 0) for quantile in quantiles],
    )
    for quantile, split in zip(quantiles, splits):
        sizes_below = [size for key, size in rows if key < split.key]
        assert (split.bytes_below, split.rows_below) == (
            sum(sizes_below),
            len(sizes_below),
        )
        assert abs(split.bytes_below - quantile * total_bytes) == min(
            abs(offset - quantile * total_bytes) for offset in candidate_offsets
        )
