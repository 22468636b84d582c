"""Detect benchmark items in a corpus, including copies with different numbers, names or units.

Items and documents are tokenised both literally and as templates, then hash-joined on their distinct windows. Pairs
with enough overlap are aligned, and a shared passage matches if its placeholders were substituted consistently.

A window made up mostly of placeholders would match any sequence of numbers or names, so it is extended as far as
needed to include a minimum number of ordinary words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwise.llm.common.batches import Columns, map_partitions
from tillwise.llm.common.joins import (
    join_annotations,
    select_id_and_text,
    deduplicate_by_id,
)
from tillwise.llm.common.storage import store
from tillwise.llm.passages import Excerpt, find_shared_passages
from tillwise.llm.templates import LITERAL, NUMBER, STYLES, WORD, Reading, Templates

WINDOW_SCHEMA = (
    "item long, style int, width int, key long, first long, reach long, n_tokens long"
)
MATCH_SCHEMA = "doc_id long, item_id long, n_tokens int, n_matched int, first_token int, reparameterised boolean"
BROADCAST_WINDOWS = 500_000
BLOOM_FILTER_WORDS = 1 << 22
BLOOM_FILTER_SHIFTS = (46, 52, 58)

# Approximate upper limit on the candidate items aligned with a document in one row.
ITEMS_PER_ROW = 2000


@dataclass(frozen=True)
class MatchSettings:
    """window: window size in symbols, which is also the minimum passage length. Shorter items are matched whole.
    min_words: ordinary words required to match with substituted values, so unrelated number sequences do not match.
    min_tokens: item tokens that a document must match to be contaminated. Shorter items must match in full.
    min_quoted: minimum item length in tokens for a match inside a longer text. Shorter items, such as "yes", occur in
        many clean texts, so they only match documents that contain nothing else.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 13
    min_quoted: int = 3

    def words_needed(self, style: int) -> int:
        return 0 if style == LITERAL else self.min_words


@dataclass(frozen=True)
class _BloomFilter:
    """Bloom filter over the items' window and word hashes, using at most `BLOOM_FILTER_WORDS` 64-bit words."""

    marks: np.ndarray

    @classmethod
    def of(cls, keyed: DataFrame, n_keys: int) -> Self:
        bitset = np.zeros(
            min(4 << max(n_keys.bit_length(), 12), BLOOM_FILTER_WORDS), np.int64
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in BLOOM_FILTER_SHIFTS
        )
        word_idx = col("key").bitwiseAND(len(bitset) - 1).alias("word")
        nonzero_words = (
            keyed.groupBy(word_idx).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
        )
        bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(bitset.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        words = self.marks[hashes.view(np.int64) & len(self.marks) - 1]
        indices = np.flatnonzero(words != 0)
        for shift in BLOOM_FILTER_SHIFTS:
            indices = indices[
                words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices


def _item_windows(
    batches: Iterator[pa.RecordBatch], settings: MatchSettings
) -> Iterator[Columns]:
    """Yield each item window with its `first` token and `reach`, the furthest a passage can go without the next window.

    Also yields the items' ordinary words as rows in which every column except `key` is null.
    """
    for batch in batches:
        texts = Templates.of(batch["text"])
        word_keys = np.unique(texts.hashes[texts.kinds == WORD]).view(np.int64)
        yield {
            field.split()[0]: pa.nulls(len(word_keys))
            for field in WINDOW_SCHEMA.split(", ")
        } | {"key": word_keys}
        for style in STYLES:
            reading = texts.reading(style)
            widths = np.minimum(
                np.diff(reading.bounds), settings.window
            ) * texts.gain_from(style)
            for width in np.unique(widths[widths > 0]).tolist():
                starts, ends, keys = reading.windows(
                    width, settings.words_needed(style)
                )
                item_idx = reading.owners[starts]
                max_ends = np.minimum(
                    np.append(ends[1:] - 1, len(reading.hashes)),
                    reading.bounds[item_idx + 1],
                )
                columns = {
                    "item": batch["item"].to_numpy()[item_idx],
                    "style": np.full(len(starts), style),
                    "width": np.full(len(starts), width),
                    "key": keys.view(np.int64),
                    "first": reading.firsts[starts] - texts.tokens.bounds[item_idx],
                    "reach": reading.firsts[max_ends] - texts.tokens.bounds[item_idx],
                    "n_tokens": texts.tokens.counts[item_idx],
                }
                yield {
                    name: column[widths[item_idx] == width]
                    for name, column in columns.items()
                }


def _document_windows(
    batches: Iterator[pa.RecordBatch],
    shapes: Sequence[tuple[int, int]],
    known: _BloomFilter,
    settings: MatchSettings,
) -> Iterator[Columns]:
    for batch in batches:
        texts = Templates.of(batch["text"])
        readings = {
            style: texts.reading(style, known.passing)
            for style in {style for style, _ in shapes}
        }
        for style, width in shapes:
            reading = readings[style]
            starts, _, keys = reading.windows(width, settings.words_needed(style))
            hits = known.passing(keys)
            if width < settings.min_quoted:
                hits = hits[texts.tokens.counts[reading.owners[starts[hits]]] == width]
            starts, doc_idx = starts[hits], reading.owners[starts[hits]]
            token_offsets = reading.firsts[starts] - texts.tokens.bounds[doc_idx]
            yield {
                "doc_id": batch["doc_id"].take(doc_idx),
                "key": keys[hits].view(np.int64),
                "token": token_offsets,
            }


def _align(
    docs: Sequence[Reading],
    doc: int,
    items: Sequence[Reading],
    item: int,
    hits: np.ndarray,
    settings: MatchSettings,
) -> dict | None:
    """Align a document with an item and return the match, or None. `hits` locates the first and last shared windows."""
    doc_texts = docs[LITERAL].texts
    item_texts = items[LITERAL].texts
    start, end = item_texts.tokens.bounds[item : item + 2]
    covered = np.zeros((len(STYLES), end - start), bool)
    passages = []
    for style in STYLES:
        item_span = Excerpt(items[style], *items[style].bounds[item : item + 2])
        size = item_span.end - item_span.start
        low, high = (
            np.searchsorted(
                docs[style].firsts, doc_texts.tokens.bounds[doc] + hits, side="right"
            )
            - 1
        )
        doc_span = Excerpt(
            docs[style], low, min(high + size, docs[style].bounds[doc + 1])
        )
        for passage in find_shared_passages(
            doc_span,
            item_span,
            min(size, settings.window),
            settings.words_needed(style),
        ):
            if size >= settings.min_tokens or passage.has_capitalised_names:
                covered[
                    style,
                    passage.item_tokens.start
                    - start : passage.item_tokens.stop
                    - start,
                ] = True
                passages.append(passage)

    matched = covered.any(axis=0)
    required = min(end - start, settings.min_tokens)
    hashes = item_texts.hashes[start:end]
    is_word = item_texts.kinds[start:end] != NUMBER
    has_enough_distinct = len(set(hashes[matched].tolist())) >= min(
        len(set(hashes.tolist())), settings.min_words
    )
    if (
        matched.sum() < required
        or not has_enough_distinct
        or is_word[matched].any() != is_word.any()
    ):
        return None
    return {
        "n_tokens": end - start,
        "n_matched": matched.sum(),
        "first_token": min(passage.first_token for passage in passages)
        - doc_texts.tokens.bounds[doc],
        "reparameterised": bool(
            covered[LITERAL].sum() < required
            or any(passage.is_changed for passage in passages)
        ),
    }


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], known: _BloomFilter, settings: MatchSettings
) -> Iterator[Columns]:
    for batch in batches:
        candidates, doc_idx = (
            batch["candidates"].flatten(),
            batch["candidates"].value_parent_indices(),
        )
        encoded_items = candidates.field("text").dictionary_encode()
        doc_texts, item_texts = Templates.of(batch["text"]), Templates.of(
            encoded_items.dictionary
        )
        docs = [doc_texts.reading(style, known.passing) for style in STYLES]
        items = [item_texts.reading(style) for style in STYLES]
        hits = np.column_stack(
            [candidates.field("first_hit"), candidates.field("last_hit")]
        )
        rows = [
            match
            | {
                "doc_id": batch["doc_id"][doc].as_py(),
                "item_id": candidates.field("item_id")[pair_idx].as_py(),
            }
            for pair_idx, (doc, item) in enumerate(
                zip(doc_idx.to_pylist(), encoded_items.indices.to_pylist())
            )
            if (match := _align(docs, doc, items, item, hits[pair_idx], settings))
        ]
        if rows:
            yield {name: [row[name] for row in rows] for name in rows[0]}


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per matching (document, benchmark item) pair. Requires doc_id to be unique.

    n_matched, n_tokens: the item's matched and total token counts.
    first_token: zero-based token offset of the first matching passage in the document.
    reparameterised: whether any number, name or unit differs from the item's.

    If a passage has inconsistent placeholders, only its verbatim matches count. Matched tokens must include
    `min_words` distinct tokens and one non-numeric token, to the extent that the item has them. Windows are
    deduplicated on both sides before the join, and only the text of candidate documents is shuffled.
    """
    docs = select_id_and_text(docs)
    valid_items = (
        benchmark.select(col("item_id").cast("long"), col("text").cast("string"))
        .dropna()
        .distinct()
    )
    items = valid_items.withColumn("item", xxhash64("item_id", "text"))
    item_keys = store(
        map_partitions(items, partial(_item_windows, settings=settings), WINDOW_SCHEMA)
    )
    shape = when(col("item").isNotNull(), array("style", "width"))
    n_keys, n_items, shapes = item_keys.agg(
        count("*"), approx_count_distinct("item"), collect_set(shape)
    ).first()
    bloom_filter = _BloomFilter.of(item_keys, n_keys)

    item_windows = (
        item_keys.dropna()
        .groupBy("key", "item", "n_tokens")
        .agg(F.min("first").alias("first"), F.max("reach").alias("reach"))
    )
    probe = partial(
        _document_windows, shapes=shapes, known=bloom_filter, settings=settings
    )
    doc_windows = (
        map_partitions(docs, probe, "doc_id long, key long, token long")
        .groupBy("doc_id", "key")
        .agg(F.min("token").alias("first_hit"), F.max("token").alias("last_hit"))
    )
    hits = doc_windows.join(
        item_windows.hint(
            "broadcast" if n_keys <= BROADCAST_WINDOWS else "shuffle_hash"
        ),
        "key",
    )
    pairs = hits.groupBy("doc_id", "item", "n_tokens").agg(
        F.min("first_hit").alias("first_hit"),
        F.max("last_hit").alias("last_hit"),
        (F.max("reach") - F.min("first")).alias("span"),
    )
    candidates = (
        pairs.where(col("span") >= least("n_tokens", lit(settings.min_tokens)))
        .join(items.hint("shuffle_hash"), "item")
        .groupBy("doc_id", pmod("item", lit(n_items // ITEMS_PER_ROW + 1)))
        .agg(
            collect_list(struct("item_id", "text", "first_hit", "last_hit")).alias(
                "candidates"
            )
        )
    )
    candidate_docs = join_annotations(
        docs, store(candidates.select("doc_id", "candidates")), "inner"
    )
    return map_partitions(
        candidate_docs,
        partial(_verify_candidates, known=bloom_filter, settings=settings),
        MATCH_SCHEMA,
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return each document's `contaminated` flag, sorted matching `item_ids`, and whether any was `reparameterised`.

    `benchmark` has `item_id` and `text`. Matching ignores case, punctuation and whitespace, and scripts without spaces
    are tokenised by character. A substituted name is recognised by capitalisation or, in items of at least `min_tokens`
    symbols, by being absent from the benchmark vocabulary. Items with fewer than `min_words` ordinary words only match
    with their original values. Null or empty texts on either side, and items with a null id, never match. Texts are
    never truncated. Rows with a null doc_id are dropped, and duplicate ids keep the text that sorts last. Other columns
    are ignored. An empty benchmark flags nothing, and an empty corpus returns an empty result.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    matches = (
        find_benchmark_matches(docs, benchmark, settings)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("reparameterised").alias("reparameterised"),
        )
    )
    return (
        docs.select("doc_id")
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("reparameterised", lit(False)).alias("reparameterised"),
        )
    )
