"""Filter rows by key at scan time, avoiding the shuffles that would precede a filtering join."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr

from tillwise.operators.rows import create_literal_table

# Maximum filter size in 64-bit words (2 MB), giving a false positive rate of about 1% for a million keys.
MAX_WORDS = 1 << 18
BIT_SHIFTS = (40, 46, 52, 58)


def _word_and_bitmask(column: str, num_words: int) -> tuple[Column, Column]:
    """Return the word index that a key hashes to and its bitmask within that word."""
    hash_expr = f"xxhash64(bigint({column}))"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in BIT_SHIFTS
    )
    return expr(f"int({hash_expr} & {num_words - 1})"), expr(" | ".join(bit_exprs))


def build_bloom_filter(keys: DataFrame, column: str) -> Column:
    """Return a Bloom filter predicate on `column` that matches every integer key in `keys`, with few false positives.

    The filter size is capped, so more keys only raise the false positive rate. Because it is a plain predicate, Spark
    pushes it down through aggregates, unions and joins.
    """
    word_index, bitmask = _word_and_bitmask(column, MAX_WORDS)
    nonzero_words = (
        keys.groupBy(word_index.alias("word"))
        .agg(bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(min(1 << nonzero_words.num_rows.bit_length(), MAX_WORDS), np.int64)
    np.bitwise_or.at(
        words,
        nonzero_words["word"].to_numpy() % len(words),
        nonzero_words["bits"].to_numpy(),
    )

    word_index, bitmask = _word_and_bitmask(column, len(words))
    words_subquery = create_literal_table(
        keys.sparkSession, [(words,)], "words array<bigint>"
    ).scalar()
    return words_subquery[word_index].bitwiseAND(bitmask) == bitmask
