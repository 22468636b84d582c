"""Align a document with a benchmark item to find shared passages and check that their slot values are consistent."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from sys import maxunicode

import numpy as np
from xxhash import xxh3_128_digest

from tillwise.llm.templates import NAME, WORD, Reading


@dataclass(frozen=True)
class Excerpt:
    """A zero-based slice of the symbols in a `Reading`, from `start` (inclusive) to `end` (exclusive)."""

    reading: Reading
    start: int
    end: int

    @property
    def hashes(self) -> np.ndarray:
        return self.reading.hashes[self.start : self.end]

    @cached_property
    def kinds(self) -> bytes:
        return self.reading.kinds[self.start : self.end].tobytes()

    def tokens(self, start: int, end: int) -> slice:
        """Map a symbol range in this excerpt to the corresponding slice of the batch's tokens."""
        return slice(
            self.reading.firsts[self.start + start],
            self.reading.firsts[self.start + end],
        )

    def value(self, start: int, size: int = 1) -> bytes:
        """Return the underlying token hashes of `size` symbols from `start`, as bytes."""
        return self.reading.texts.hashes[self.tokens(start, start + size)].tobytes()


def _encode_symbols(symbols: np.ndarray, alphabet: np.ndarray) -> str:
    """Encode each symbol as one character to allow substring search. Symbols outside `alphabet` all map to NUL."""
    indices = np.searchsorted(alphabet, symbols)
    codes = np.where(
        alphabet.take(indices, mode="clip") == symbols, indices % maxunicode + 1, 0
    )
    return codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _find_maximal_matches(
    text: str, pattern: str, width: int
) -> Iterator[tuple[int, int]]:
    """Yield the span of each maximal substring of `text` that occurs in `pattern` and has at least `width` characters."""
    last_end = 0
    for start in range(len(text) - width + 1):
        end = max(start + width, last_end + 1)
        if end <= len(text) and text[start:end] in pattern:
            while end < len(text) and text[start : end + 1] in pattern:
                end += 1
            last_end = end
            yield start, end


@dataclass(frozen=True)
class Passage:
    """A match of `size` symbols, at offset `start` in the document and `item_start` in the benchmark item."""

    document: Excerpt
    item: Excerpt
    start: int
    item_start: int
    size: int

    def _slots(self, offsets: range) -> Iterator[tuple[int, bytes, bytes]]:
        """Yield (kind, item value, document value) for each placeholder at the given offsets."""
        for offset in offsets:
            if (kind := self.item.kinds[self.item_start + offset]) != WORD:
                yield kind, self.item.value(
                    self.item_start + offset
                ), self.document.value(self.start + offset)

    @property
    def is_consistent(self) -> bool:
        """Whether repeated item values always have the same substitution and distinct names remain distinct.

        A boundary slot may extend into the surrounding text, so it only needs a suffix or prefix match.
        """
        substitutions = {}
        if any(
            substitutions.setdefault((kind, old), new) != new
            for kind, old, new in self._slots(range(1, self.size - 1))
        ):
            return False
        for offset, matches in ((0, bytes.endswith), (self.size - 1, bytes.startswith)):
            for kind, old, new in self._slots(range(offset, offset + 1)):
                if not matches(new, substitutions.get((kind, old), b"")):
                    return False
        names = [new for (kind, _), new in substitutions.items() if kind == NAME]
        return len(set(names)) == len(names)

    @property
    def is_changed(self) -> bool:
        return any(old != new for _, old, new in self._slots(range(1, self.size - 1)))

    @property
    def has_capitalised_names(self) -> bool:
        def is_capitalised(index: int) -> bool:
            kinds = self.document.reading.texts.kinds[
                self.document.tokens(index, index + 1)
            ]
            return kinds[-1 if index == self.start else 0] == NAME

        symbol_indices = range(self.start, self.start + self.size)
        return all(
            is_capitalised(index)
            for index in symbol_indices
            if self.document.kinds[index] == NAME
        )

    @property
    def item_tokens(self) -> slice:
        return self.item.tokens(self.item_start, self.item_start + self.size)

    @property
    def first_token(self) -> int:
        """The batch-level index of the last document token covered by the passage's first symbol."""
        return self.document.tokens(self.start, self.start + 1).stop - 1


def find_shared_passages(
    document: Excerpt, item: Excerpt, width: int, min_words: int
) -> Iterator[Passage]:
    """Yield the maximal shared passages, each aligned to the first item offset with consistent slot values.

    The document is scanned once. Passages that it repeats verbatim are deduplicated, keeping the first occurrence.
    """
    alphabet = np.unique(item.hashes)
    text = _encode_symbols(document.hashes, alphabet)
    pattern = _encode_symbols(item.hashes, alphabet)
    seen_digests = set()
    for start, end in _find_maximal_matches(text, pattern, width):
        if document.kinds.count(WORD, start, end) < min_words:
            continue
        digest = xxh3_128_digest(document.value(start, end - start))
        item_start = -1 if digest in seen_digests else pattern.find(text[start:end])
        seen_digests.add(digest)
        while (
            item_start >= 0
            and not Passage(
                document, item, start, item_start, end - start
            ).is_consistent
        ):
            item_start = pattern.find(text[start:end], item_start + 1)
        if item_start >= 0:
            yield Passage(document, item, start, item_start, end - start)
