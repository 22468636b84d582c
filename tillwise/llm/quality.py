"""Quality filtering using fixed rules and an isolation forest trained on the rule statistics."""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lit,
    sqrt,
)

from tillwise.llm.common.arrays import (
    GOLDEN,
    Spans,
    TextBatch,
    between,
    run_start_mask,
    hash_windows,
    is_alphanumeric,
    is_space,
)
from tillwise.llm.common.batches import Columns, map_batches
from tillwise.llm.common.joins import select_id_and_text
from tillwise.llm.common.sampling import take_sample
from tillwise.llm.common.storage import store
from tillwise.llm.isolation_forest import IsolationForest
from tillwise.sources.scratch import release_materialized_tables

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
SCORE_STEPS = 1000

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_punctuation",
    "n_echo_words",
)
STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in ("doc_id", *STATISTICS))


def _find_duplicate_pairs(
    hashes: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return position pairs with the same hash in the same text. A group of n gives n - 1 pairs covering all n."""
    keys = hashes + doc_indices.astype(np.uint64) * GOLDEN
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(
        ~run_start_mask(keys[order], doc_indices[order])
    )
    return order[duplicate_positions - 1], order[duplicate_positions]


def _count_repeated_words(words: Spans, hashes: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    pairs = _find_duplicate_pairs(
        hash_windows(hashes, REPEAT_WINDOW)[starts], words.owners[starts]
    )
    repeated_starts = starts[np.concatenate(pairs)]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))


def _count_duplicate_lines(texts: TextBatch, words: Spans) -> np.ndarray:
    lines = texts.lines()
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    doc_indices = lines.owners[has_word]
    _, duplicate_positions = _find_duplicate_pairs(
        lines.hashes(texts.data)[has_word], doc_indices
    )
    return np.bincount(doc_indices[duplicate_positions], minlength=len(lines.counts))


def _compute_batch_statistics(batch: pa.RecordBatch) -> Columns:
    texts = TextBatch.of(batch["text"])
    data, in_word = texts.data, ~is_space(texts.data)
    words = texts.runs(in_word)
    hashes = words.hashes(data)
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "word_chars": texts.count(in_word & ~between(data, "\x80", "\xbf")),
        "n_symbols": texts.count(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(words, hashes),
        "n_capitals": texts.count(between(data, "A", "Z")),
        "n_punctuation": texts.count(in_word & ~is_alphanumeric(data)),
        "n_echo_words": np.bincount(
            words.owners[~run_start_mask(hashes, words.owners)],
            minlength=batch.num_rows,
        ),
    }


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the following counts over each row's full text. Words are split on ASCII whitespace.

    n_words, word_chars: words, and the code points in them.
    n_symbols: characters in `#*$%&|<>`.
    n_dup_lines: non-blank lines that duplicate an earlier line.
    n_repeat_words: words covered by an 8-gram that occurs more than once.
    n_capitals, n_punctuation: letters A to Z, and non-alphanumeric ASCII characters in words.
    n_echo_words: words identical to the preceding word.
    """
    return map_batches(
        select_id_and_text(docs), _compute_batch_statistics, STATISTICS_SCHEMA
    )


def _feature_vector() -> Column:
    """Convert the statistics to rates so length alone is not anomalous, and take square roots to stabilise variance."""
    per_word_columns = (
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_echo_words",
    )
    rates = [col(name) / greatest("n_words", lit(1)) for name in per_word_columns]
    rates += [
        col(name) / greatest("word_chars", lit(1))
        for name in ("n_capitals", "n_punctuation")
    ]
    return array(*map(sqrt, rates)).alias("features")


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _score(batch: pa.RecordBatch, forest: IsolationForest) -> Columns:
    return dict(
        zip(batch.schema.names, batch.columns),
        anomaly_score=forest.scores(_to_feature_matrix(batch["features"])),
    )


def _with_scores(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in [*statistics.dtypes, ("anomaly_score", "double")]
    )
    return map_batches(
        statistics.select("*", _feature_vector()),
        partial(_score, forest=forest),
        schema,
    )


def _calibrate_threshold(scored: DataFrame) -> float:
    """Return the rejection threshold that misclassifies the fewest labelled rows, taking the middle one on ties.

    Return infinity if no threshold beats accepting every row, for example when no row is labelled bad.
    """
    score_bucket = floor(col("anomaly_score") * SCORE_STEPS).alias("step")
    gains = np.zeros(SCORE_STEPS + 2, int)
    for row in (
        scored.groupBy(score_bucket)
        .agg((count_if(~col("good")) - count_if("good")).alias("gain"))
        .collect()
    ):
        gains[: row.step + 1] += row.gain
    best_buckets = np.flatnonzero(gains == gains.max())
    return (
        float(best_buckets[len(best_buckets) // 2] / SCORE_STEPS)
        if gains.max() > 0
        else float("inf")
    )


@dataclass(frozen=True)
class QualitySettings:
    """min_words, max_repeat_percent: fixed rules that a text must pass regardless of its anomaly score.
    sample_rows: maximum labelled rows collected to fit the forest. The threshold is calibrated without sampling.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    sample_rows: int = 20_000
    trees: int = 128
    points_per_tree: int = 256
    seed: int = 42

    def base_failed(self) -> Column:
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and its rejection threshold. `forest` is None if no training row was labelled good."""

    settings: QualitySettings
    forest: IsolationForest | None
    threshold: float

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> Self:
        """Fit on the labelled rows that pass the fixed rules. If a doc_id has several labels, the lowest is used."""
        doc_labels = (
            labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
        )
        labelled = store(
            statistics.where(~settings.base_failed()).join(doc_labels, "doc_id")
        )
        sample = (
            take_sample(labelled, settings.sample_rows, settings.seed)
            .select(_feature_vector(), "good")
            .toArrow()
        )
        model = cls(settings, None, float("inf"))
        is_good = sample["good"].to_numpy()
        if is_good.any():
            features = _to_feature_matrix(sample["features"].combine_chunks())
            forest = IsolationForest.fit(
                features,
                is_good,
                settings.trees,
                settings.points_per_tree,
                settings.seed,
            )
            model = cls(
                settings, forest, _calibrate_threshold(_with_scores(labelled, forest))
            )
        release_materialized_tables(labelled)
        return model

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add `anomaly_score`, `base_failed` and `kept` to the output of `compute_rule_statistics`."""
        if self.forest:
            scored = _with_scores(statistics, self.forest)
        else:
            scored = statistics.withColumn("anomaly_score", lit(None).cast("double"))
        is_anomalous = coalesce(col("anomaly_score") >= self.threshold, lit(False))
        base_failed = self.settings.base_failed()
        return scored.withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & ~is_anomalous}
        )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the `compute_rule_statistics` columns plus `anomaly_score`, `base_failed` and `kept` for each row.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad); null labels are ignored. With no good labels the score
    is null, and with no bad labels nothing is anomalous, so only the fixed rules apply. Null or empty texts have no
    words and fail those rules. Duplicate rows and rows with a null id are each evaluated. Texts are never truncated,
    other columns are ignored, and empty input produces an empty result.
    """
    statistics = store(compute_rule_statistics(docs))
    return QualityModel.fit(statistics, labels, settings).judge(statistics)
