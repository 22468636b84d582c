"""Joins on doc_id that use a Bloom filter to avoid shuffling most document text.

Document id tables grow with the corpus, and their compressed size is a poor estimate of their in-memory size, so
they are never broadcast. Only the fixed-size Bloom filter is.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillwise.llm.common.storage import store
from tillwise.operators.rows import first_per_key

BLOOM_FILTER_WORDS = 1 << 21
BLOOM_BITS_PER_ID = 3


def _bloom_position() -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for doc_id."""
    hashed = xxhash64(col("doc_id").cast("long"))
    shifts = (
        shiftrightunsigned(hashed, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOOM_BITS_PER_ID)
    )
    bits = (call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts)
    return hashed.bitwiseAND(BLOOM_FILTER_WORDS - 1), reduce(
        lambda left, right: left.bitwiseOR(right), bits
    )


def _split_by_bloom_filter(
    docs: DataFrame, doc_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches for `doc_ids` and definite non-matches, each as `doc_id` and `row`.

    The Bloom filter has at most `BLOOM_FILTER_WORDS` rows. More ids only increase the false positive rate.
    """
    word_idx, bits = _bloom_position()
    bloom_filter = doc_ids.groupBy(word_idx.alias("word")).agg(
        bit_or(bits).alias("marked")
    )
    rows = docs.select("doc_id", struct("*").alias("row"), word_idx.alias("word"))
    probed = rows.join(broadcast(bloom_filter), "word", "left")
    is_candidate = col("marked").bitwiseAND(bits).eqNullSafe(bits)
    return probed.where(is_candidate).select("doc_id", "row"), probed.where(
        ~is_candidate
    ).select("doc_id", "row")


def only(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Semi-join documents with a materialized table on doc_id. Few non-matching documents are shuffled."""
    return (
        _split_by_bloom_filter(docs, doc_ids)[0]
        .join(doc_ids.hint("merge"), "doc_id", "left_semi")
        .select("row.*")
    )


def anti_join_by_id(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Anti-join documents with a materialized table on doc_id. Few non-matching documents are shuffled."""
    candidates, unmatched = _split_by_bloom_filter(docs, doc_ids)
    return (
        candidates.join(doc_ids.hint("merge"), "doc_id", "left_anti")
        .unionByName(unmatched)
        .select("row.*")
    )


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents with materialized annotations (`left` or `inner`). Few non-matching documents are shuffled."""
    candidates, unmatched = _split_by_bloom_filter(docs, annotations)
    joined = candidates.join(annotations.hint("merge"), "doc_id", how)
    if how == "left":
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return joined.select("row.*", *annotations.drop("doc_id").columns)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on doc_id, keeping the row whose text sorts last. Rows with a null doc_id are dropped.

    The initial uniqueness check reads only the doc_id column.
    """
    docs = docs.where(col("doc_id").isNotNull())
    duplicate_ids = (
        docs.groupBy("doc_id").count().where(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    candidates, unique_docs = _split_by_bloom_filter(docs, store(duplicate_ids))
    deduplicated = first_per_key(
        candidates, ["doc_id"], [col("row.text").desc(), col("row").cast("string")]
    )
    return deduplicated.unionByName(unique_docs).select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast `doc_id` and `text`, the columns most operators read, so extra columns cannot cause conflicts."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )
