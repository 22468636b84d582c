"""Rank each document's shingles by document frequency.

A rank is a frequency level followed by bits of the shingle's hash, so sorting by rank gives a global ordering with
rare shingles first. Shingles whose hashes collide in those bits are counted together. This can add false positive
candidates to the join but never causes false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat

from tillwise.llm.common.arrays import (
    TextBatch,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    run_start_mask,
    fold_case,
    hash_windows,
    mix64,
    sizes_to_parent_indices,
    concat_ranges,
    get_bytes_and_offsets,
)
from tillwise.llm.common.batches import Columns, map_batches, map_groups, stream_groups
from tillwise.llm.common.storage import store

KEY_BITS = 56
POSTING_BITS = 32
COMMON_LEVEL = 63

MAX_COMMON_SHINGLES = 1 << 18
COMMON_MIN_DOC_FREQ = 1024
COMMON_MIN_BATCH_FREQ = 4
SHINGLES_PER_BUCKET = 1 << 20

# Shingles at or above this document frequency share a level, so counting can stop after this many postings.
HOT_KEY_DOC_FREQ = 1 << 16

PACKED_SCHEMA = "bucket int, values binary, steps binary, runs binary"


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the text index of each hash."""
    batch = TextBatch.of(texts)
    words = batch.words()
    # Pad every text with zeros so that one shorter than `width` words still fills a single window.
    offsets = sizes_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes(
        fold_case(batch.data)
    )
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = hash_windows(padded, width)[concat_ranges(offsets[:-1], sizes)]
    text_indices = sizes_to_parent_indices(sizes)
    for start, end in pairwise(sizes_to_offsets(sizes).tolist()):
        hashes[start:end].sort()
    is_first = run_start_mask(hashes, text_indices)
    return hashes[is_first], text_indices[is_first]


def _count_repeated_shingles(batch: pa.RecordBatch, width: int) -> Columns:
    """Return document counts for a batch's frequent shingles, preceded by a null-shingle row with the overall total."""
    hashes, _ = shingle_sets(batch["text"], width)
    shingles, doc_freqs = np.unique(hashes.view(np.int64), return_counts=True)
    is_frequent = doc_freqs >= COMMON_MIN_BATCH_FREQ
    return {
        "shingle": [None, *shingles[is_frequent].tolist()],
        "holders": np.append(len(hashes), doc_freqs[is_frequent]),
    }


def _find_common_shingles(docs: DataFrame, width: int) -> tuple[pd.Index, int]:
    """Return the most frequent shingles and the total size of all shingle sets.

    Each must account for at least `1 / MAX_COMMON_SHINGLES` of the total, which bounds how many are collected.
    """
    batch_counts = map_batches(
        docs.select("text"),
        partial(_count_repeated_shingles, width=width),
        "shingle long, holders long",
    )
    doc_freqs = store(
        batch_counts.groupBy("shingle").agg(F.sum("holders").alias("holders"))
    )
    total_shingles = sum(
        row.holders for row in doc_freqs.where(col("shingle").isNull()).collect()
    )
    common = doc_freqs.dropna().where(
        col("holders") >= max(COMMON_MIN_DOC_FREQ, total_shingles / MAX_COMMON_SHINGLES)
    )
    return (
        pd.Index(common.toArrow()["shingle"].to_numpy().view(np.uint64)),
        total_shingles,
    )


def _describe(batch: pa.RecordBatch, width: int, common: pd.Index) -> Columns:
    hashes, text_indices = shingle_sets(batch["text"], width)
    row_indices = np.arange(batch.num_rows + 1)
    offsets = np.searchsorted(text_indices, row_indices)
    is_common = common.get_indexer(hashes) >= 0
    ranks = (COMMON_LEVEL << KEY_BITS) | (hashes[is_common] >> (64 - KEY_BITS)).astype(
        np.int64
    )
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "fingerprint": [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ],
        "common": to_list_array(
            ranks, np.searchsorted(text_indices[is_common], row_indices)
        ),
    }


def _pack_postings(
    hashes: np.ndarray, values: np.ndarray, doc_ids: np.ndarray, bucket_bits: int
) -> Columns:
    """Pack postings into one row per bucket (the top hash bits), with delta- and run-length-encoded doc ids."""
    buckets = (hashes >> (64 - bucket_bits)).astype(
        np.min_scalar_type(1 << bucket_bits)
    )
    order = np.argsort(buckets, kind="stable")
    buckets, doc_ids = buckets[order], doc_ids[order]
    row_starts = np.flatnonzero(run_start_mask(buckets))
    run_starts = np.flatnonzero(run_start_mask(buckets, doc_ids))
    row_offsets = np.append(row_starts, len(order))
    run_offsets = np.searchsorted(run_starts, row_offsets)
    deltas = np.diff(doc_ids[run_starts], prepend=0)
    deltas[run_offsets[:-1]] = doc_ids[row_starts]
    return {
        "bucket": buckets[row_starts].astype(np.int32),
        "values": to_binary_array(values[order], row_offsets),
        "steps": to_binary_array(deltas, run_offsets),
        "runs": to_binary_array(
            np.diff(run_starts, append=len(order)).astype(np.int32), run_offsets
        ),
    }


def _unpack_postings(bucket: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode rows produced by `_pack_postings` into values and doc ids."""
    values, run_lengths = (
        get_bytes_and_offsets(bucket[name].combine_chunks())[0]
        for name in ("values", "runs")
    )
    doc_ids = np.concatenate(
        [
            np.frombuffer(deltas, np.int64).cumsum()
            for deltas in bucket["steps"].to_pylist()
        ]
    )
    return values.view(dtype), np.repeat(doc_ids, run_lengths.view(np.int32))


def _emit_shingle_postings(
    batch: pa.RecordBatch, width: int, common: pd.Index, bucket_bits: int
) -> Columns:
    """Emit a posting with a four-byte key for each shingle not in `common`, bucketed by shingle hash."""
    hashes, text_indices = shingle_sets(batch["text"], width)
    is_uncommon = common.get_indexer(hashes) < 0
    keys = (hashes[is_uncommon] >> (64 - bucket_bits - POSTING_BITS)).astype(np.uint32)
    return _pack_postings(
        hashes[is_uncommon],
        keys,
        batch["doc_id"].to_numpy()[text_indices[is_uncommon]],
        bucket_bits,
    )


def iter_postings_with_counts(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
    most: int = HOT_KEY_DOC_FREQ,
    room: int = 2 * SHINGLES_PER_BUCKET,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the key and doc id of every posting, with the key's count over the whole stream, capped at `most`.

    When the buffer exceeds `room` postings, those of keys that have reached the cap are flushed, so memory use does
    not grow with the frequency of a hot key.
    """
    hot_keys, buffer, n_buffered = np.empty(0, np.uint32), [], 0

    def count_buffered() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, doc_ids = map(np.concatenate, zip(*buffer))
        unique_keys, inverse, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        return (
            keys,
            doc_ids,
            np.where(np.isin(unique_keys, hot_keys), most, np.minimum(counts, most))[
                inverse
            ],
        )

    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered > room:
            keys, doc_ids, counts = count_buffered()
            is_hot = counts == most
            yield keys[is_hot], doc_ids[is_hot], counts[is_hot]
            hot_keys, buffer = np.union1d(hot_keys, keys[is_hot]), [
                (keys[~is_hot], doc_ids[~is_hot])
            ]
            n_buffered = np.count_nonzero(~is_hot)
            room = max(room, 2 * n_buffered)
    if buffer:
        yield count_buffered()


def _rank_shared_shingles(
    group: tuple[int], batches: Iterator[pa.RecordBatch], bucket_bits: int
) -> Iterator[Columns]:
    """Count one bucket's shingles and emit the ranks of those in multiple documents, rebucketed by doc id."""
    (bucket,) = group
    chunks = (_unpack_postings(pa.table(batch), np.uint32) for batch in batches)
    for keys, doc_ids, counts in iter_postings_with_counts(chunks):
        shared = np.flatnonzero(counts > 1)
        levels = np.log2(counts[shared]).astype(np.int64)
        full_keys = (bucket << POSTING_BITS) | keys[shared].astype(np.int64)
        ranks = (levels << KEY_BITS) | (
            full_keys << (KEY_BITS - POSTING_BITS - bucket_bits)
        )
        yield _pack_postings(
            mix64(doc_ids[shared].view(np.uint64)), ranks, doc_ids[shared], bucket_bits
        )


def _gather_ranks(bucket: pa.Table) -> Columns:
    ranks, doc_ids = _unpack_postings(bucket, np.int64)
    order = np.argsort(doc_ids)
    starts = np.flatnonzero(run_start_mask(doc_ids[order]))
    return {
        "doc_id": doc_ids[order[starts]],
        "shared": to_list_array(ranks[order], np.append(starts, len(order))),
    }


def build_ranked_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's `n_shingles`, shingle set `fingerprint`, and `ranks` of the shingles it shares with others.

    The most common shingles are found first and assigned the top level without shuffling their postings. The rest are
    counted in hash buckets of about `SHINGLES_PER_BUCKET` postings. Each of these shingles is a tiny fraction of the
    data, but in a large corpus even that can exceed a task's memory, so buckets are streamed.
    """
    common, total_shingles = _find_common_shingles(docs, width)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = min(
        max(total_shingles // SHINGLES_PER_BUCKET, n_partitions).bit_length(),
        KEY_BITS - POSTING_BITS,
    )

    def group_by_bucket(packed: DataFrame) -> GroupedData:
        return packed.repartitionById(n_partitions, "bucket").groupBy("bucket")

    postings = map_batches(
        docs,
        partial(
            _emit_shingle_postings, width=width, common=common, bucket_bits=bucket_bits
        ),
        PACKED_SCHEMA,
    )
    ranked_postings = stream_groups(
        group_by_bucket(postings),
        partial(_rank_shared_shingles, bucket_bits=bucket_bits),
        PACKED_SCHEMA,
    )
    shared_ranks = map_groups(
        group_by_bucket(ranked_postings),
        _gather_ranks,
        "doc_id long, shared array<long>",
    )

    describe_sets = partial(_describe, width=width, common=common)
    sets = map_batches(
        docs,
        describe_sets,
        "doc_id long, n_shingles long, fingerprint binary, common array<long>",
    )
    ranks = coalesce(concat("shared", "common"), "common")
    return sets.join(shared_ranks, "doc_id", "left").select(
        "doc_id", "n_shingles", "fingerprint", ranks.alias("ranks")
    )
