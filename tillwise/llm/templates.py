"""Normalize texts into templates: lowercase words, with numbers, units and names replaced by typed placeholders."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.common.arrays import (
    Spans,
    RollingHash,
    TextBatch,
    to_binary_array,
    between,
    sizes_to_offsets,
    hash_values,
    is_alphanumeric,
    sizes_to_parent_indices,
)

WORD, NUMBER, UNIT, NAME = range(4)
PLACEHOLDERS = hash_values(pa.array(["", "<number>", "<unit>", "<name>"]))

# Normalization styles: no placeholders, placeholders for numbers and units, and placeholders for names as well.
STYLES = LITERAL, AMOUNTS, NAMES = range(3)

# English number words, full unit names and unit abbreviations. Abbreviations only count directly after a number.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen""".split()
UNIT_WORDS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard
    mile milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre pint quart gallon second minute
    hour day week month year degree percent cent dollar euro yen""".split()
SHORT_UNITS = "mm cm m km ft yd mi mg g kg oz lb lbs ml l gal ms s sec min h hr hrs mph kph usd eur gbp".split()

# Words that are capitalized at the start of a sentence or question but are not names.
FUNCTION_WORDS = """a after an and as at before but by each every find for from how i if in it of on so that the their
    then there these they this to we what when where which while who why with you""".split()

# Pronouns change along with names, so they are all normalized to the same hash.
PRONOUNS = "he she him her his hers himself herself".split()

# Rewrite rules in RE2 syntax: convert symbols next to a number to unit words, separate units from numbers, replace
# non-ASCII punctuation with a space, and split scripts written without spaces into one token per character.
AMOUNT_PATTERN = r"(\d+(?:[.,]\d+)*)"
REWRITES = (
    (rf"\$ ?{AMOUNT_PATTERN}", r" \1 dollars "),
    (rf"£ ?{AMOUNT_PATTERN}", r" \1 pounds "),
    (rf"€ ?{AMOUNT_PATTERN}|(\d) ?€", r"\2 \1 euros "),
    (r"(\d) ?%", r"\1 percent "),
    (r"(\d)([A-Za-z]{1,3})\b", r"\1 \2"),
    (r"[^\x00-\x7f\pL\pM\pN]", " "),
    (
        r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])",
        r" \1 ",
    ),
)


def _is_in(words: pa.Array, word_list: list[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(word_list)).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Templates:
    """A tokenized batch of texts, with each token's kind and the hash of its lowercase form."""

    tokens: Spans
    kinds: np.ndarray
    hashes: np.ndarray
    is_number_word: np.ndarray
    is_function_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        for pattern, replacement in REWRITES:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        batch = TextBatch.of(texts)
        data = batch.data
        in_token = is_alphanumeric(data)
        is_digit = between(data, "0", "9")
        in_token[1:-1] |= (
            is_digit[:-2]
            & is_digit[2:]
            & ((data[1:-1] == ord(".")) | (data[1:-1] == ord(",")))
        )
        tokens = batch.runs(in_token)
        encoded = to_binary_array(
            data[in_token], sizes_to_offsets(tokens.ends - tokens.starts)
        ).dictionary_encode()
        vocab = encoded.dictionary.view(pa.string())
        codes = encoded.indices.to_numpy()

        lowercase = pc.utf8_lower(vocab)
        initials = pc.utf8_slice_codeunits(vocab, 0, 1)
        is_capitalized = pc.and_not(pc.utf8_is_upper(initials), pc.utf8_is_upper(vocab))
        is_number_word = _is_in(lowercase, NUMBER_WORDS)
        is_function_word = _is_in(lowercase, FUNCTION_WORDS + PRONOUNS)
        kinds = np.full(len(vocab), WORD, np.int8)
        kinds[
            pc.or_(pc.utf8_is_title(vocab), is_capitalized).to_numpy(
                zero_copy_only=False
            )
        ] = NAME
        kinds[is_function_word] = WORD
        kinds[_is_in(lowercase, UNIT_WORDS + [f"{unit}s" for unit in UNIT_WORDS])] = (
            UNIT
        )
        kinds[
            pc.ascii_is_decimal(initials).to_numpy(zero_copy_only=False)
            | is_number_word
        ] = NUMBER
        # Uppercasing converts ß to SS, so both spellings must have the same hash.
        hashes = hash_values(pc.replace_substring(lowercase, "ß", "ss"))
        hashes[_is_in(lowercase, PRONOUNS)] = PLACEHOLDERS[WORD]

        kinds = kinds[codes]
        follows_number = np.flatnonzero(kinds[:-1] == NUMBER) + 1
        follows_number = follows_number[~np.isin(follows_number, tokens.bounds)]
        kinds[
            follows_number[_is_in(lowercase.take(codes[follows_number]), SHORT_UNITS)]
        ] = UNIT
        return cls(
            tokens, kinds, hashes[codes], is_number_word[codes], is_function_word[codes]
        )

    def gain_from(self, style: int) -> np.ndarray:
        """Return a mask of the texts that normalize differently under `style` than under the previous style."""
        affected_kinds = {
            LITERAL: (WORD, NUMBER, UNIT, NAME),
            AMOUNTS: (NUMBER, UNIT),
            NAMES: (NAME,),
        }[style]
        return (
            np.diff(
                sizes_to_offsets(np.isin(self.kinds, affected_kinds))[
                    self.tokens.bounds
                ]
            )
            > 0
        )

    def reading(
        self,
        style: int,
        find_known_words: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> "Reading":
        """Convert tokens to symbols, collapsing each run of names or of number words into one placeholder.

        Names are detected only by capitalization, which a copied text may have lost. If given, `find_known_words`
        locates the ordinary words in an array of hashes, and all other words are also treated as names.
        """
        kinds = np.zeros_like(self.kinds) if style == LITERAL else self.kinds.copy()
        if style == AMOUNTS:
            kinds[kinds == NAME] = WORD
        elif style == NAMES and find_known_words:
            is_unknown = (kinds == WORD) & ~self.is_function_word
            is_unknown[find_known_words(self.hashes)] = False
            kinds[is_unknown] = NAME

        is_mergeable = (kinds == NAME) | (kinds == NUMBER) & self.is_number_word
        is_symbol_start = np.ones(len(kinds) + 1, bool)
        is_symbol_start[1:-1] = ~(
            is_mergeable[1:] & is_mergeable[:-1] & (kinds[1:] == kinds[:-1])
        )
        is_symbol_start[self.tokens.bounds] = True
        symbol_starts = np.flatnonzero(is_symbol_start)
        kinds = kinds[symbol_starts[:-1]]
        hashes = self.hashes[symbol_starts[:-1]]
        placeholder_indices = np.flatnonzero(kinds != WORD)
        hashes[placeholder_indices] = PLACEHOLDERS[kinds[placeholder_indices]]
        return Reading(
            self,
            style,
            symbol_starts,
            np.searchsorted(symbol_starts, self.tokens.bounds),
            kinds,
            hashes,
        )


@dataclass(frozen=True)
class Reading:
    """A batch of texts normalized into symbols (ordinary words or placeholders), each with a kind and a hash.

    Symbol `j` covers the tokens from `firsts[j]` to `firsts[j + 1]` (exclusive). The symbols of text `i` start at
    `bounds[i]`.
    """

    texts: Templates
    style: int
    firsts: np.ndarray
    bounds: np.ndarray
    kinds: np.ndarray
    hashes: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        return sizes_to_parent_indices(np.diff(self.bounds))

    @cached_property
    def _stretches(self) -> RollingHash:
        return RollingHash(self.hashes)

    def windows(
        self, width: int, min_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and hash key of each sliding window.

        Each window is the shortest span within one text that has at least `width` symbols and `min_words` words.
        """
        ends = np.arange(len(self.hashes)) + width
        if min_words:
            is_word = self.kinds == WORD
            word_indices = np.append(
                np.flatnonzero(is_word), np.full(min_words, len(is_word))
            )
            ends = np.maximum(
                ends, word_indices[sizes_to_offsets(is_word)[:-1] + min_words - 1] + 1
            )
        starts = np.flatnonzero(ends <= self.bounds[1:][self.owners])
        ends = ends[starts]
        return (
            starts,
            ends,
            self._stretches.hashes(starts, ends) + np.uint64(self.style),
        )
