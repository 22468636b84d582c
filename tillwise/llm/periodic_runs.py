"""Find and collapse consecutively repeated word sequences, as seen in spam or looping text generation.

Adjacent suffix array entries are merged in descending order of longest common prefix (LCP), as in Kruskal's
algorithm, and each set keeps its positions sorted. When a union at length `lcp` makes two positions `q` apart
adjacent, and `q <= lcp`, the `q + lcp` words from the first position have period `q` and end a run. No smaller period
is possible, since it would have put a third position between the two. Every run is detected this way at its start.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwise.llm.common.arrays import (
    TextBatch,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    is_space,
)
from tillwise.llm.common.batches import Columns, map_partitions, split_batch
from tillwise.llm.common.joins import select_id_and_text
from tillwise.llm.suffixes import build_lcp_array, build_suffix_array

RUN_FIELDS = ("start", "length", "period")
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

# Bytes of text per suffix sort, kept small enough to fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Maximum positions per block of a sorted set, which bounds the number of elements shifted by an insertion.
BLOCK_POSITIONS = 1024


@dataclass(frozen=True)
class RunSettings:
    """Detection thresholds: a run must have at least `min_words` words and `min_repeats` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("min_repeats must be at least 2")

    @property
    def least_shared(self) -> int:
        """The minimum number of words after a run's first period. Unions with a shorter LCP cannot produce a run."""
        extra_repeats = self.min_repeats - 1
        return next(
            lcp
            for lcp in count(extra_repeats)
            if lcp + lcp // extra_repeats >= self.min_words
        )


def _insert_position(
    blocks: list[list[int]], position: int
) -> tuple[int | None, int | None]:
    """Insert a position into a sorted set and return its predecessor and successor."""
    block_index = (
        bisect_left(blocks, position, hi=len(blocks) - 1, key=lambda block: block[-1])
        if len(blocks) > 1
        else 0
    )
    block = blocks[block_index]
    offset = bisect_left(block, position)
    predecessor = (
        block[offset - 1]
        if offset
        else blocks[block_index - 1][-1] if block_index else None
    )
    successor = block[offset] if offset < len(block) else None
    block.insert(offset, position)
    if len(block) > BLOCK_POSITIONS:
        blocks[block_index : block_index + 1] = (
            block[: len(block) // 2],
            block[len(block) // 2 :],
        )
    return predecessor, successor


class SuffixUnionFind:
    """Union-find over suffix positions, using union by size. Singleton sets are implicit and use no memory."""

    def __init__(self) -> None:
        self.leaders: dict[int, int] = {}
        self.classes: dict[int, tuple[int, list[list[int]]]] = {}

    def unite(self, left: int, right: int) -> list[tuple[int, int]]:
        """Merge the sets of two positions, which must be in different sets, and return the newly adjacent pairs."""
        root = self.leaders.get(left, left)
        other_root = self.leaders.get(right, right)
        size, blocks = self.classes.pop(root, None) or (1, [[root]])
        other_size, other_blocks = self.classes.pop(other_root, None) or (
            1,
            [[other_root]],
        )
        if size < other_size:
            root, blocks, other_blocks = other_root, other_blocks, blocks
        self.classes[root] = size + other_size, blocks

        adjacent_pairs, last_inserted = [], None
        for position in chain.from_iterable(other_blocks):
            self.leaders[position] = root
            predecessor, successor = _insert_position(blocks, position)
            if predecessor != last_inserted:
                adjacent_pairs.append((predecessor, position))
            elif predecessor is not None and successor is not None:
                adjacent_pairs.pop()
            if successor is not None:
                adjacent_pairs.append((position, successor))
            last_inserted = position
        return adjacent_pairs


def find_symbol_runs(symbols: np.ndarray, settings: RunSettings) -> np.ndarray:
    """Return (start, length, period) for each run in an array of non-negative symbols, sorted by start and period."""
    symbols = np.append(symbols, -1)
    suffix_array = build_suffix_array(symbols)
    lcp_array = build_lcp_array(symbols, suffix_array)
    edges = np.flatnonzero(lcp_array >= settings.least_shared)
    edges = edges[np.argsort(-lcp_array[edges], kind="stable")]

    union_find = SuffixUnionFind()
    words = memoryview(symbols)
    runs = []
    for left, right, lcp in zip(
        suffix_array[edges].tolist(),
        suffix_array[edges + 1].tolist(),
        lcp_array[edges].tolist(),
    ):
        min_period = settings.min_words - lcp
        max_period = lcp // (settings.min_repeats - 1)
        for first, second in union_find.unite(left, right):
            if (
                min_period <= second - first <= max_period
                and words[first - 1] != words[second - 1]
            ):
                runs.append((first, second - first + lcp, second - first))
    return np.array(sorted(runs, key=lambda run: run[::2]), np.int64).reshape(
        -1, len(RUN_FIELDS)
    )


def _describe(batch: pa.RecordBatch, settings: RunSettings) -> Columns:
    texts = TextBatch.of(batch["text"])
    in_word = ~is_space(texts.data)
    spans = texts.runs(in_word)
    words = to_binary_array(
        texts.data[in_word], sizes_to_offsets(spans.ends - spans.starts)
    ).view(pa.string())

    # Offset the word ids per document so that matches never cross document boundaries.
    symbols = spans.owners * len(words) + words.dictionary_encode().indices.to_numpy()
    starts, lengths, periods = find_symbol_runs(symbols, settings).T.copy()

    start_counts, end_counts = (
        np.bincount(starts + offsets, minlength=len(words) + 1)
        for offsets in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    runs = pa.StructArray.from_arrays(
        [starts - spans.bounds[spans.owners[starts]], lengths, periods], RUN_FIELDS
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": spans.counts,
        "runs": to_list_array(runs, np.searchsorted(starts, spans.bounds)),
        "collapsed": pc.binary_join(
            to_list_array(
                words.filter(keep_mask), sizes_to_offsets(keep_mask)[spans.bounds]
            ),
            " ",
        ),
    }


def _find_runs_in_batches(
    batches: Iterator[pa.RecordBatch], settings: RunSettings
) -> Iterator[Columns]:
    for batch in batches:
        for chunk in split_batch(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            yield _describe(chunk, settings)


def find_runs(docs: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """Return `doc_id`, `n_words`, all `runs` and the `collapsed` text with repeats removed for each input row.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Each run has a `start`, a `length` and its
    smallest `period`, and cannot be extended in either direction. Runs may nest or overlap, and are sorted by start
    and then period. The collapsed text drops each run's words after its first period and joins the rest with spaces.

    Texts are processed in full, in O(n log² n) time for n words, without a shuffle. Null or blank text has no
    runs and collapses to an empty string. Duplicate rows and null ids are preserved, other columns are ignored,
    and empty input produces an empty DataFrame.
    """
    return map_partitions(
        select_id_and_text(docs),
        partial(_find_runs_in_batches, settings=settings),
        SCHEMA,
    )
