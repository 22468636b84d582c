"""Pipeline from raw documents to training tokens: quality filtering, deduplication, decontamination, tokenization.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve their input
columns, including any extra ones. Every stage drops rows with a null doc_id, deduplicates by doc_id (keeping the
maximum text), processes texts of any length without truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tillwise.llm import pieces
from tillwise.llm.common.joins import deduplicate_by_id, anti_join_by_id
from tillwise.llm.common.storage import store
from tillwise.llm.decontamination import find_benchmark_matches
from tillwise.llm.jaccard.join import JaccardJoin
from tillwise.llm.line_dedup import remove_repeated_lines
from tillwise.llm.quality import evaluate_quality
from tillwise.llm.queries import PIECE_MODEL, read_input
from tillwise.llm.tokenizer_files import read_vocabulary
from tillwise.sources.scratch import release_materialized_tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or the isolation forest, including null and empty texts."""
    docs = deduplicate_by_id(docs)
    rejected_df = evaluate_quality(docs, read_input(spark, sf_dir, "labels")).where(
        ~col("kept")
    )
    return anti_join_by_id(docs, store(rejected_df.select("doc_id")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute `n_chars`. Documents are kept even if they become empty."""
    updated_row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", length("text").cast("long"))
    return remove_repeated_lines(docs).select(updated_row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster. Null and blank texts are not clustered and are kept."""
    docs = deduplicate_by_id(docs)
    duplicates_df = (
        JaccardJoin(docs).components().where(col("doc_id") != col("component_id"))
    )
    return anti_join_by_id(docs, store(duplicates_df.select("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match and are kept."""
    docs = deduplicate_by_id(docs)
    matches_df = find_benchmark_matches(docs, read_input(spark, sf_dir, "benchmark"))
    return anti_join_by_id(docs, store(matches_df.select("doc_id")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, the SentencePiece `ids` and `n_tokens`. Null and empty texts produce no token IDs."""
    return pieces.encode(docs, read_vocabulary(PIECE_MODEL)).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the checkpoint directory."""
    docs = raw_df = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        input_df = docs
        docs = store(stage(spark, docs, sf_dir))
        if input_df is not raw_df:
            release_materialized_tables(input_df)
    return docs
