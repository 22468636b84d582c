"""Deterministic, hash-based random values that are stable across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2, shiftrightunsigned, xxhash64

from tillwise.codes import CAMPAIGN_COL, MEMBER_COL, OFFER_COL
from tillwise.functions.numbers import ColumnOrName, as_column

MANTISSA_BITS = 53


def text_hash(*columns: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of the concatenated columns, which other systems can reproduce."""
    return sha2(concat(*(as_column(column).cast("string") for column in columns)), 256)


def tiebreak_hash(
    campaign: ColumnOrName = CAMPAIGN_COL, offer: ColumnOrName = OFFER_COL
) -> Column:
    """Hash the campaign, offer and member for use as the final tie-breaker when ranking offers or members."""
    return text_hash(campaign, offer, MEMBER_COL)


def uniform(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1) determined by the seed and keys. Different salts give independent draws."""
    hash_value = xxhash64(lit(f"{salt}|{seed}"), *keys)
    return shiftrightunsigned(hash_value, 64 - MANTISSA_BITS) / float(
        1 << MANTISSA_BITS
    )
