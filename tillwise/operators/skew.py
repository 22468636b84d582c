"""Joins on skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

HOT_KEY_SHARE = 1 / 500


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table that is unique on `key`.

    Hot keys, those with over `HOT_KEY_SHARE` of the rows, are detected in one pass. There are at most
    `1 / HOT_KEY_SHARE`, so their lookup rows are broadcast to avoid a shuffle. Adaptive query execution handles
    any remaining skew. Both inputs are scanned more than once and should be materialized.
    """
    hot_hashes = (
        df.select(xxhash64(key).alias("code"))
        .stat.freqItems(["code"], HOT_KEY_SHARE)
        .first()[0]
    )
    is_hot = (
        expr(
            f"xxhash64({key}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_hashes)})"
        )
        if hot_hashes
        else lit(False)
    )
    cold_df = df.where(~is_hot).join(lookup_df.where(~is_hot), key, how)
    return cold_df.unionByName(
        df.where(is_hot).join(broadcast(lookup_df.where(is_hot)), key, how)
    )
