"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length

from tillwise.functions.hashing import uniform
from tillwise.llm.common.arrays import get_bytes_and_offsets
from tillwise.llm.common.batches import Columns, map_batches, map_partitions
from tillwise.llm.common.joins import select_id_and_text
from tillwise.llm.context_trees import MAX_ORDER, ContextTree, iter_longest_ngrams
from tillwise.operators.rows import create_literal_table, collect_settings_rows

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageSettings:
    """order: maximum context length in bytes.
    sample_bytes: training sample budget, split equally among languages. Texts are sampled whole, so a language's
        last text may exceed its budget. This bounds the size of the model, which is sent to every task.
    """

    order: int = 4
    sample_bytes: int = 8 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")


def sample_training_data(labelled: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Sample `lang` and `text` rows in seeded random order until each language's byte budget is reached.

    Rows are prefiltered to about twice the budget before the shuffle, so no task receives a language's full data.
    """
    rows = labelled.select(
        col("lang").cast("string"),
        col("text").cast("string"),
        octet_length("text").alias("size"),
        uniform(settings.seed, "language sample", "doc_id", "text").alias("lot"),
    ).where(col("lang").isNotNull() & (col("size") > 0))
    lang_stats = collect_settings_rows(
        rows.groupBy("lang").agg(count("*"), F.sum("size"))
    )
    bytes_per_lang = settings.sample_bytes / max(len(lang_stats), 1)
    fractions = [
        (lang, 2 * bytes_per_lang / n_bytes + 100 / n_rows)
        for lang, n_rows, n_bytes in lang_stats
    ]
    fractions = create_literal_table(
        labelled.sparkSession, fractions, "lang string, share double"
    )
    sampled = rows.join(broadcast(fractions), "lang").where(col("lot") < col("share"))
    running_window = (
        Window.partitionBy("lang")
        .orderBy("lot", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = sampled.withColumn(
        "before", F.sum("size").over(running_window) - col("size")
    )
    return with_offsets.where(col("before") < bytes_per_lang).select("lang", "text")


def _count_ngrams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[Columns]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for _, ngrams in iter_longest_ngrams(
                *get_bytes_and_offsets(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ),
                order,
            ):
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                yield {
                    "lang": pa.repeat(lang, len(unique_ngrams)),
                    "gram": unique_ngrams,
                    "n": counts,
                }


@dataclass(frozen=True)
class LanguageModel:
    """One byte-level context tree per language, with `languages` in ascending order."""

    order: int
    languages: Sequence[str]
    trees: Sequence[ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's code length in bits for each language. N-grams are deduplicated before scoring."""
        data, offsets = get_bytes_and_offsets(texts)
        bits = np.zeros((len(texts), len(self.trees)))
        for start, ngrams in iter_longest_ngrams(data, offsets, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(np.intp)
            sort_order = np.argsort(unique_ngrams)
            ngram_bits = np.empty(len(unique_ngrams))
            chunk_offsets = np.clip(offsets - start, 0, len(ngrams))
            text_indices = np.flatnonzero(np.diff(chunk_offsets))
            for lang_index, tree in enumerate(self.trees):
                ngram_bits[sort_order] = tree.code_lengths(unique_ngrams[sort_order])
                bits[text_indices, lang_index] += np.add.reduceat(
                    ngram_bits[inverse], chunk_offsets[text_indices]
                )
        return bits

    def identify(self, batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].fill_null("")
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.trees)
        lang_indices = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        if is_scorable.any():
            scorable_texts = texts.filter(is_scorable)
            bits = self.code_lengths(scorable_texts)
            min_bits = bits.min(axis=1)
            lang_indices[is_scorable] = bits.argmin(axis=1)
            score[is_scorable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[is_scorable] = (
                min_bits / pc.binary_length(scorable_texts).to_numpy()
            )
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
            "score": score,
            "bits_per_byte": pa.array(bits_per_byte, mask=~is_scorable),
        }


def train_language_model(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model from `doc_id`, `text` and `lang`. The id is only used for sampling.

    Rows without a language or text are skipped, duplicate rows count each time, and other columns are ignored.
    Empty input gives a model with no languages.
    """
    count_ngrams = partial(_count_ngrams, order=settings.order)
    partial_counts = map_partitions(
        sample_training_data(labelled, settings),
        count_ngrams,
        "lang string, gram long, n long",
    )
    ngram_counts = (
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(ngram_counts["lang"].unique().to_pylist())
    counts_per_lang = (
        ngram_counts.filter(pc.equal(ngram_counts["lang"], lang)) for lang in languages
    )
    trees = [
        ContextTree.from_counts(counts["gram"].to_numpy(), counts["n"].to_numpy())
        for counts in counts_per_lang
    ]
    return LanguageModel(settings.order, languages, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row from its full text alone, returning `doc_id`, `lang_pred`, `score` and `bits_per_byte`.

    The score is the posterior probability under a uniform prior. High `bits_per_byte` means the text fits none of
    the languages. Ties go to the language that sorts first. The result is `und`, with a score of 0 and null
    `bits_per_byte`, if the text is null, empty or has no letters, or if the model has no languages.
    Duplicate rows and null ids are kept, other columns are ignored, and empty input gives an empty result.
    """
    schema = "doc_id long, lang_pred string, score double, bits_per_byte double"
    return map_batches(select_id_and_text(docs), model.identify, schema)
