"""An inverted trigram index, searched with Boolean queries derived from regular expressions (based on Cox, 2012).

A trigram is three UTF-8 bytes with A-Z lowercased, so one index supports patterns in either case.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
    struct,
    when,
)

from tillwise.llm.common.arrays import (
    TextBatch,
    to_list_array,
    run_start_mask,
    fold_case,
)
from tillwise.llm.common.batches import Columns, map_batches
from tillwise.llm.common.joins import select_id_and_text

MAX_ALTERNATIVES = 16

# All one- or two-byte suffixes that can precede a position in a pattern. An empty suffix means nothing is known.
Suffixes = frozenset[bytes]
UNKNOWN_SUFFIXES: Suffixes = frozenset([b""])


@dataclass(frozen=True)
class AllOf:
    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset


Query = bytes | AllOf | AnyOf


def _all_of(parts: Iterable[Query | None]) -> Query | None:
    required = frozenset(parts) - {None}
    return AllOf(required) if len(required) > 1 else next(iter(required), None)


def _any_of(parts: Iterable[Query | None]) -> Query | None:
    alternatives = frozenset(parts)
    if None in alternatives:
        return None
    return AnyOf(alternatives) if len(alternatives) > 1 else next(iter(alternatives))


def _expand_character_class(members: list) -> set[bytes] | None:
    """Expand a character class, or return None if it is negated or contains a shorthand class or a wide range."""
    code_points = []
    for opcode, value in members:
        if opcode is regex_parser.LITERAL:
            code_points.append(value)
        elif opcode is regex_parser.RANGE and value[1] - value[0] < MAX_ALTERNATIVES:
            code_points += range(value[0], value[1] + 1)
        else:
            return None
    return {
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    }


def _step(
    opcode: object, value: object, suffixes: Suffixes
) -> tuple[Query | None, Suffixes]:
    """Return the trigram query required by one regex element, along with the updated suffixes."""
    match str(opcode):
        case "LITERAL" | "IN":
            characters = _expand_character_class(
                value if opcode is regex_parser.IN else [(opcode, value)]
            )
            if not characters or len(characters) * len(suffixes) > MAX_ALTERNATIVES:
                return None, UNKNOWN_SUFFIXES
            texts = {
                suffix + character for suffix in suffixes for character in characters
            }
            query = _any_of(
                _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in texts
            )
            return query, frozenset(text[-2:] for text in texts)
        case "BRANCH":
            queries, branch_suffixes = zip(
                *(_analyse_sequence(branch, suffixes) for branch in value[1])
            )
            return _any_of(queries), frozenset().union(*branch_suffixes)
        case "SUBPATTERN" if not value[1] & re.UNICODE:
            return _analyse_sequence(value[3], suffixes)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, body = value
            query, suffixes = _analyse_sequence(
                list(body) * min(min_repeats, 3), suffixes
            )
            return query, (
                suffixes if min_repeats == max_repeats <= 3 else UNKNOWN_SUFFIXES
            )
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return None, suffixes
    return None, UNKNOWN_SUFFIXES


def _analyse_sequence(
    elements: Iterable, suffixes: Suffixes
) -> tuple[Query | None, Suffixes]:
    queries = []
    for opcode, value in elements:
        query, suffixes = _step(opcode, value, suffixes)
        queries.append(query)
    return _all_of(queries), suffixes


def build_trigram_query(pattern: str) -> Query | None:
    """Return a query satisfied by every text matching an ASCII-mode pattern, or None if no trigram is required."""
    return _analyse_sequence(regex_parser.parse(pattern, re.ASCII), UNKNOWN_SUFFIXES)[0]


def _build_postings(batch: pa.RecordBatch) -> Columns:
    texts = TextBatch.of(batch["text"])
    data = fold_case(texts.data).astype(np.uint32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    entries = []
    for row_index, (start, end) in enumerate(
        zip(texts.bounds.tolist(), (texts.bounds[1:] - 3).tolist())
    ):
        doc_trigrams = np.sort(trigrams[start : max(start, end)])
        entries.append(
            doc_trigrams[run_start_mask(doc_trigrams)].astype(np.int64) << 32
            | row_index
        )
    trigrams, row_indices = np.divmod(np.sort(np.concatenate(entries)), 1 << 32)
    starts = np.flatnonzero(run_start_mask(trigrams))
    doc_ids = batch["doc_id"].to_numpy()
    return {
        "trigram": trigrams[starts],
        "segment": np.full(len(starts), doc_ids.min()),
        "doc_ids": to_list_array(
            doc_ids[row_indices], np.append(starts, len(row_indices))
        ),
    }


def build_index(docs: DataFrame) -> DataFrame:
    """Build posting lists with columns `trigram` (as an integer), `segment` and `doc_ids`, skipping null ids.

    Each segment covers a few megabytes of documents. Building the index needs no shuffle, posting lists are bounded
    by segment size even for common trigrams, and postings for new documents can simply be appended.
    """
    docs_with_id = select_id_and_text(docs).where(col("doc_id").isNotNull())
    return map_batches(
        docs_with_id, _build_postings, "trigram int, segment long, doc_ids array<long>"
    )


def _collect_trigrams(query: Query) -> set[int]:
    return (
        {int.from_bytes(query)}
        if isinstance(query, bytes)
        else set().union(*map(_collect_trigrams, query.parts))
    )


def _evaluate(query: Query) -> Column:
    if isinstance(query, bytes):
        return col(f"t{int.from_bytes(query)}")
    return reduce(
        array_intersect if isinstance(query, AllOf) else array_union,
        map(_evaluate, query.parts),
    )


def search(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return matching query `names` per `doc_id` by intersecting and unioning posting lists within each segment."""
    trigrams = sorted(set().union(*map(_collect_trigrams, queries.values())))
    posting_lists = {
        code: flatten(collect_list(when(index.trigram == code, index.doc_ids)))
        for code in trigrams
    }
    postings = index.where(index.trigram.isin(trigrams)).groupBy("segment")
    segments = postings.agg(
        *(doc_ids.alias(f"t{code}") for code, doc_ids in posting_lists.items())
    )
    query_results = (
        struct(lit(name).alias("name"), _evaluate(queries[name]).alias("doc_ids"))
        for name in queries
    )
    matches = segments.select(inline(array(*query_results))).select(
        "name", explode("doc_ids").alias("doc_id")
    )
    return matches.groupBy("doc_id").agg(collect_set("name").alias("names"))
