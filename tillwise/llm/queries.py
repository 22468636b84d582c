"""Jobs that run the corpus operators on a data directory with production settings, hashing large outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    get,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    when,
)

from tillwise.functions.numbers import array_literal
from tillwise.llm import pieces
from tillwise.llm.decontamination import flag_contamination
from tillwise.llm.jaccard.join import JaccardJoin
from tillwise.llm.language_id import identify_languages, train_language_model
from tillwise.llm.line_dedup import remove_repeated_lines
from tillwise.llm.pages.extraction import extract_main_text
from tillwise.llm.periodic_runs import find_runs
from tillwise.llm.pseudo_likelihood import score_documents
from tillwise.llm.quality import evaluate_quality
from tillwise.llm.secret_scan import BASE_RULES, find_secrets
from tillwise.llm.sharding import shard_by_bytes
from tillwise.llm.token_counts import WORD_TOKENIZER, Tokenizer
from tillwise.llm.token_ledger import TokenLedger
from tillwise.llm.tokenizer_files import read_vocabulary
from tillwise.llm.whitening import (
    QuantisationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from tillwise.sources.scratch import make_scratch_path

NUM_SHARDS = 8
PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
FOLDS, HELD_OUT_FOLD = 4, 2
WHITENED_COMPONENTS = 32
EMBEDDING_GRID = QuantisationGrid(scale=64, zero_point=1_000_000)


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def compute_ledger_totals(*snapshots: DataFrame) -> DataFrame:
    """Apply successive corpus snapshots to a new ledger and return its word and byte-level BPE token totals."""
    spark = snapshots[0].sparkSession
    ledger = TokenLedger(spark, make_scratch_path(spark, "ledger"))
    tokenizers = [WORD_TOKENIZER, Tokenizer.from_file(COUNTING_VOCABULARY)]
    for index, docs in enumerate(snapshots):
        ledger.follow(f"snapshot {index}", docs, tokenizers)
    return ledger.totals()


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards of nearly equal byte size."""
    return shard_by_bytes(read_input(spark, data_dir, "documents"), NUM_SHARDS).select(
        "original.doc_id",
        "size",
        crc32(coalesce("original.text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 80% Jaccard similarity on five-word shingles."""
    return JaccardJoin(read_input(spark, data_dir, "documents")).components()


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_input(spark, data_dir, "pages"))


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    return score_documents(read_input(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the benchmark items each document contains, verbatim or with different numbers, names and units."""
    return flag_contamination(
        read_input(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document as `kind:start:end`, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(_filter_spans_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document with the fixed quality rules and an isolation forest calibrated on the labels."""
    evaluated = evaluate_quality(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long lines shared by three or more documents and return a digest of each document's remaining text."""
    cleaned = remove_repeated_lines(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, decode them back to text, and return digests of both."""
    encoded = pieces.encode(
        read_input(spark, data_dir, "documents"),
        read_vocabulary(PIECE_MODEL),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are `held_out` from training so that accuracy can be measured."""
    docs = read_input(spark, data_dir, "documents")
    is_held_out = (
        crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    ).eqNullSafe(HELD_OUT_FOLD)
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each embedding to 32 components, one row per component. `deviation` is null if it overflows 64 bits."""
    vectors = read_input(spark, data_dir, "embeddings")
    whitening = fit_whitening(vectors, WHITENED_COMPONENTS, EMBEDDING_GRID)
    whitened = whiten(vectors, whitening).withColumn(
        "deviation", col("deviation").try_cast("long")
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(whitening.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(array_literal(whitening.explained.tolist(), "double"), "index").alias(
            "explained"
        ),
        lit(identity_error(vectors, whitening)).alias("identity_error"),
    )


def _pick_more_repetitive(best: Column, run: Column) -> Column:
    """Return the run with the higher length/period ratio, or `best` on a tie. Cross-multiplies to avoid rounding."""
    return when(
        run["length"] * best["period"] > best["length"] * run["period"], run
    ).otherwise(best)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its most repetitive run, and digests of all runs and the collapsed text."""
    most_repetitive_run = aggregate("runs", get("runs", 0), _pick_more_repetitive)
    formatted_runs = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return (
        find_runs(docs)
        .withColumn("strongest", most_repetitive_run)
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "strongest.*",
            expr("1000 * strongest.length div strongest.period").alias(
                "exponent_milli"
            ),
            sha2(array_join(formatted_runs, ""), 256).alias("runs_sha256"),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
