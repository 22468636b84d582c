"""Byte-level prediction by partial matching (PPM) with escape method C and exclusion (Cleary and Witten; Moffat).

A string of up to seven bytes is packed into one integer: a sentinel 1 bit, then its bytes from oldest to newest. An
n-gram is a context followed by the byte it predicts, so shifting out the last byte gives its context. The empty
string is 1. Sorted n-grams form a tree in breadth-first order, with each context's children stored contiguously.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from tillwise.llm.common.arrays import run_start_mask

ALPHABET_SIZE = 256
MAX_ORDER = 6
EMPTY_NGRAM = 1
SENTINEL_BITS = 1 << 8 * np.arange(MAX_ORDER + 2)

# Bytes processed per chunk. Bounds memory usage regardless of text length.
STRETCH_BYTES = 1 << 22


def _last_bytes(ngrams: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    return ngrams & SENTINEL_BITS[n_bytes] - 1 | SENTINEL_BITS[n_bytes]


def _drop_oldest_byte(ngrams: np.ndarray) -> np.ndarray:
    """Remove the oldest byte from each n-gram."""
    return _last_bytes(ngrams, np.searchsorted(SENTINEL_BITS, ngrams, side="right") - 2)


def iter_longest_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's start offset and one n-gram per byte, with up to `order` context bytes from the same text."""
    for start in range(0, len(data), STRETCH_BYTES):
        end = min(start + STRETCH_BYTES, len(data))
        padded = np.pad(data[max(start - order, 0) : end], (max(order - start, 0), 0))
        ngrams = np.full(end - start, EMPTY_NGRAM)
        for i in range(order + 1):
            ngrams <<= 8
            ngrams |= padded[i : i + len(ngrams)]
        for context_length in reversed(range(order)):
            positions = offsets[:-1] + context_length
            positions = positions[(positions >= start) & (positions < end)] - start
            ngrams[positions] = _last_bytes(ngrams[positions], context_length + 1)
        yield start, ngrams


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in the sorted `keys`, and the index in `keys` of each match."""
    indices = np.searchsorted(keys, queries)
    found = keys.take(indices, mode="clip") == queries
    return found, indices[found]


@dataclass(frozen=True)
class ContextTree:
    """Static PPM model holding each context's code lengths, in bits, for observed bytes and for the escape symbol.

    In a context followed `n` times by `d` distinct bytes, a byte seen `c` times has probability c / (n + d) and the
    escape has probability d / (n + d). An escape excludes those `d` bytes, scaling up all other probabilities in the
    next shorter context by a common factor. It depends only on the context, so it is included in `escape_bits`.
    """

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> Self:
        """Build a tree from non-empty counts of `iter_longest_ngrams` output, adding them to all shorter contexts."""
        levels = []
        while len(ngrams):
            levels.append((ngrams, counts))
            suffixes = _drop_oldest_byte(ngrams)
            ngrams = suffixes[suffixes != EMPTY_NGRAM]
            counts = counts[suffixes != EMPTY_NGRAM]
        all_ngrams, all_counts = map(np.concatenate, zip(*levels))
        unique_ngrams, inverse = np.unique(all_ngrams, return_inverse=True)
        counts = np.bincount(inverse, all_counts)

        context_starts = np.flatnonzero(run_start_mask(unique_ngrams >> 8))
        n_distinct = np.diff(context_starts, append=len(unique_ngrams))
        totals = np.add.reduceat(counts, context_starts) + n_distinct
        ngram_totals = np.repeat(totals, n_distinct)

        # The empty context backs off to a uniform distribution, where every byte has a count of 1.
        has_suffix, suffixes = _search_sorted(
            unique_ngrams, _drop_oldest_byte(unique_ngrams)
        )
        backoff_counts = np.ones(len(unique_ngrams))
        backoff_totals = np.full(len(unique_ngrams), float(ALPHABET_SIZE))
        backoff_counts[has_suffix], backoff_totals[has_suffix] = (
            counts[suffixes],
            ngram_totals[suffixes],
        )
        remaining = np.maximum(
            backoff_totals[context_starts]
            - np.add.reduceat(backoff_counts, context_starts),
            1,
        )
        escape_bits = np.log2(
            totals / n_distinct * remaining / backoff_totals[context_starts]
        )
        return cls(
            unique_ngrams,
            np.log2(ngram_totals / counts),
            unique_ngrams[context_starts] >> 8,
            escape_bits,
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte. Unseen contexts are skipped at no cost."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            seen, indices = _search_sorted(self.grams, ngrams)
            bits[pending[seen]] += self.gram_bits[indices]
            pending, ngrams = pending[~seen], ngrams[~seen]
            escapes, indices = _search_sorted(self.contexts, ngrams >> 8)
            bits[pending[escapes]] += self.escape_bits[indices]
            ngrams = _drop_oldest_byte(ngrams)
            bits[pending[ngrams == EMPTY_NGRAM]] += np.log2(ALPHABET_SIZE)
            pending = pending[ngrams != EMPTY_NGRAM]
            ngrams = ngrams[ngrams != EMPTY_NGRAM]
        return bits
