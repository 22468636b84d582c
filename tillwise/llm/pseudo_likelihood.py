"""Score documents by masked pseudo-likelihood, using a network trained on the whole corpus.

Each token is masked in turn and predicted from its left and right context. The network predicts the probability of
the token's class and of its member within that class, which is multiplied by the token's relative frequency within
the member. The most frequent tokens have dedicated classes; the rest are grouped by suffix. A member is either a token
with a dedicated embedding or all remaining tokens in one suffix bucket.

Relative frequencies use each token's exact count. Frequent tokens use a size-limited cache in every task, which
removes the hot keys from the join against the full counts table used for the rest.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    floor,
    inline,
    lit,
    log,
    log2,
    pmod,
    posexplode,
    try_divide,
    xxhash64,
)

from tillwise.llm.common.arrays import (
    TextBatch,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    run_start_mask,
    fold_case,
    is_alphanumeric,
    is_space,
    concat_ranges,
    get_bytes_and_offsets,
)
from tillwise.llm.common.batches import Columns, map_batches, map_groups
from tillwise.llm.common.joins import select_id_and_text
from tillwise.llm.common.storage import short_lived_shuffles, store
from tillwise.llm.window_network import WindowNetwork

SUFFIX_BUCKETS = 256
MAX_VOCABULARY = (1 << 16) - SUFFIX_BUCKETS
ROUND_GROWTH_FACTOR = 8
ROW_SCHEMA = "doc_id long, text_hash long, n_tokens long"


@dataclass(frozen=True)
class ModelSettings:
    """vocabulary: number of most frequent tokens cached in every task. Does not affect the scores.
    own_embeddings, own_classes: number of most frequent tokens with a dedicated embedding or class.
    ending_classes: number of suffix-based classes for all other tokens.
    reach, embedding, hidden: context tokens per side, embedding dimension and hidden layer size.
    shard_tokens: target number of tokens per training shard.
    """

    vocabulary: int = MAX_VOCABULARY
    own_embeddings: int = 1024
    own_classes: int = 44
    ending_classes: int = 20
    reach: int = 2
    embedding: int = 12
    hidden: int = 24
    shard_tokens: int = 1_000_000
    epochs: int = 1
    learning_rate: float = 0.01
    seed: int = 42

    def __post_init__(self) -> None:
        if self.vocabulary < 0 or self.cached > MAX_VOCABULARY or self.reach < 1:
            raise ValueError(
                f"from 0 to {MAX_VOCABULARY} tokens can be cached, and reach must be at least 1"
            )

    @property
    def cached(self) -> int:
        """Effective cache size. Tokens with a dedicated embedding or class are cached regardless of `vocabulary`."""
        return max(self.vocabulary, self.own_embeddings, self.own_classes)


def _token_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a code for each lowercased word or punctuation run, along with per-text offsets.

    A code is the token's hash with the lowest byte replaced by a suffix bucket derived from its last two bytes.
    """
    batch = TextBatch.of(texts)
    data = fold_case(batch.data)
    is_whitespace = is_space(data)
    run_starts = np.flatnonzero(run_start_mask(is_whitespace, is_alphanumeric(data)))
    token_runs = np.flatnonzero(~is_whitespace[run_starts])
    tokens = batch.spans(run_starts[token_runs], run_starts[token_runs + 1])
    suffix_buckets = (
        data[np.maximum(tokens.ends - 2, tokens.starts)] * np.uint8(37)
        + data[tokens.ends - 1]
    )
    return (
        tokens.hashes(data).view(np.int64) & -SUFFIX_BUCKETS | suffix_buckets,
        tokens.bounds,
    )


def _count_codes(batch: pa.RecordBatch) -> Columns:
    return dict(
        zip(
            ("code", "n"), np.unique(_token_codes(batch["text"])[0], return_counts=True)
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """Maps tokens to ids: one id per suffix bucket, followed by the cached tokens in descending frequency.

    Indexed by token id, `rows` holds the embedding row (0 is padding), `classes` the class, and `log_shares` the log
    relative frequency within that class. A suffix bucket holds the frequency of a single occurrence, to be multiplied
    by the token's count `n` in `totals`, the materialized table of every `code` in the corpus. `members` maps token ids
    to members, `member_bounds` holds each class's member offsets, and `member_shares` each member's share of its class.
    """

    codes: pd.Index
    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    class_shares: np.ndarray
    members: np.ndarray
    member_bounds: tuple[int, ...]
    member_shares: np.ndarray
    totals: DataFrame

    def __getstate__(self) -> dict:
        """Exclude the `totals` DataFrame when pickling, so tasks receive only the arrays."""
        return vars(self) | {"totals": None}

    @classmethod
    def from_counts(
        cls,
        totals: DataFrame,
        cached_tokens: pa.Table,
        suffix_counts: Iterable[tuple[int, int]],
        settings: ModelSettings,
    ) -> Self:
        """Build a vocabulary from the full token counts, the cached subset and the counts per suffix bucket.

        Suffix buckets use add-one smoothing so that unseen tokens have a non-zero probability.
        """
        codes = cached_tokens["code"].to_numpy()
        counts = cached_tokens["n"].to_numpy()
        uncached_counts = 1 - np.bincount(
            codes % SUFFIX_BUCKETS, counts, SUFFIX_BUCKETS
        )
        for bucket, occurrences in suffix_counts:
            uncached_counts[bucket] += occurrences
        suffix_buckets = np.append(np.arange(SUFFIX_BUCKETS), codes % SUFFIX_BUCKETS)
        rank = np.arange(-SUFFIX_BUCKETS, len(codes))
        embedding_rows = 1 + np.where(
            (rank >= 0) & (rank < settings.own_embeddings),
            SUFFIX_BUCKETS + rank,
            suffix_buckets,
        )
        has_own_class = (rank >= 0) & (rank < settings.own_classes)
        classes = np.where(
            has_own_class,
            settings.ending_classes + rank,
            suffix_buckets % settings.ending_classes,
        )
        counts_by_id = np.append(uncached_counts, counts)
        class_counts = np.bincount(classes, counts_by_id)
        log_shares = np.log(
            np.append(np.ones(SUFFIX_BUCKETS), counts) / class_counts[classes]
        )
        (member_classes, _), members = np.unique(
            np.stack([classes, embedding_rows]), axis=1, return_inverse=True
        )
        members = members.ravel()
        member_offsets = tuple(sizes_to_offsets(np.bincount(member_classes)).tolist())
        member_shares = (
            np.bincount(members, counts_by_id) / class_counts[member_classes]
        )
        class_shares = class_counts / class_counts.sum()
        return cls(
            pd.Index(codes),
            embedding_rows,
            classes,
            log_shares,
            class_shares,
            members,
            member_offsets,
            member_shares,
            totals,
        )

    def sequence(self, token_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Look up the embedding row, class and member for each token id, including padding."""
        lookup_tables = (
            np.append(self.rows, 0),
            np.append(self.classes, -1),
            np.append(self.members, -1),
        )
        return tuple(table[token_ids] for table in lookup_tables)

    def log_shares_of_members(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each token's log relative frequency within its member, or 0 for padding."""
        return np.append(self.log_shares - np.log(self.member_shares)[self.members], 0)[
            token_ids
        ]


@dataclass(frozen=True)
class MaskedLanguageModel:
    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray


def build_vocabulary(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> Vocabulary:
    """Materialize the corpus token counts, then collect the most frequent tokens and the totals per suffix bucket."""
    batch_counts = map_batches(docs.select("text"), _count_codes, "code long, n long")
    totals = store(batch_counts.groupBy("code").agg(F.sum("n").alias("n")))
    # Find a frequency cutoff so that tokens too rare to be cached are excluded from the sort.
    frequency_bucket = floor(4 * log2("n"))
    min_bucket = 0
    remaining_slots = settings.cached
    for bucket, n_distinct in sorted(
        totals.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if remaining_slots > 0:
            min_bucket = bucket
            remaining_slots = remaining_slots - n_distinct
    cached_tokens = (
        totals.where(frequency_bucket >= min_bucket)
        .orderBy(desc("n"), "code")
        .limit(settings.cached)
        .toArrow()
    )
    suffix_counts = (
        totals.groupBy(pmod("code", lit(SUFFIX_BUCKETS))).agg(F.sum("n")).collect()
    )
    return Vocabulary.from_counts(totals, cached_tokens, suffix_counts, settings)


def _count_codes_per_text(
    codes: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> pa.ListArray:
    """Count the occurrences of each distinct code at `positions`, grouped by text."""
    doc_indices = np.searchsorted(offsets, positions, side="right") - 1
    codes = codes[positions]
    codes = codes[np.lexsort((codes, doc_indices))]
    group_starts = np.flatnonzero(run_start_mask(doc_indices, codes))
    code_counts = pa.StructArray.from_arrays(
        [codes[group_starts], np.diff(group_starts, append=len(positions))],
        ["code", "occurrences"],
    )
    return to_list_array(code_counts, np.searchsorted(positions[group_starts], offsets))


def _encode_batch(batch: pa.RecordBatch, known: pd.Index) -> Columns:
    codes, offsets = _token_codes(batch["text"])
    rank = known.get_indexer(codes)
    token_ids = np.where(
        rank >= 0, SUFFIX_BUCKETS + rank, codes & (SUFFIX_BUCKETS - 1)
    ).astype(np.uint16)
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "n_tokens": np.diff(offsets),
        "tokens": to_binary_array(token_ids, offsets),
        "uncached": _count_codes_per_text(codes, offsets, np.flatnonzero(rank < 0)),
    }


def encode_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode documents as `doc_id`, `text_hash`, `n_tokens`, `tokens` (uint16 ids) and `uncached` token counts."""
    encode_batch = partial(_encode_batch, known=vocabulary.codes)
    schema = f"{ROW_SCHEMA}, tokens binary, uncached array<struct<code: long, occurrences: long>>"
    return map_batches(
        select_id_and_text(docs).withColumn("text_hash", xxhash64("text")),
        encode_batch,
        schema,
    )


def _pad_sequences(tokens: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids with -1 padding around each text, and the offset of each leading padding."""
    data, offsets = get_bytes_and_offsets(tokens)
    lengths = np.diff(offsets) // 2
    starts = sizes_to_offsets(lengths + padding)
    token_ids = np.full(starts[-1] + padding, -1)
    token_ids[concat_ranges(starts[:-1] + padding, lengths)] = data.view(np.uint16)
    return token_ids, starts[:-1]


def _train_shard(shard: pa.Table, model: MaskedLanguageModel, rate: float) -> Columns:
    token_ids, _ = _pad_sequences(
        shard.sort_by("lot")["tokens"].combine_chunks(), model.network.reach
    )
    trained_weights = model.network.train(
        model.weights, *model.vocabulary.sequence(token_ids), rate
    )
    return {"size": [len(token_ids)], "weights": [trained_weights]}


def _train_round(
    round_docs: DataFrame, model: MaskedLanguageModel, rate: float
) -> MaskedLanguageModel:
    train = partial(_train_shard, model=model, rate=rate)
    shard_weights = map_groups(
        round_docs.groupBy("shard"), train, "size double, weights array<float>"
    )
    weighted_mean = F.sum(col("size") * col("col")) / F.sum("size")
    with short_lived_shuffles(round_docs.sparkSession):
        averaged = (
            shard_weights.select("size", posexplode("weights"))
            .groupBy("pos")
            .agg(weighted_mean.alias("mean"))
            .toArrow()
        )
    weights = model.weights.copy()
    weights[averaged["pos"].to_numpy()] = averaged["mean"].to_numpy()
    return replace(model, weights=weights)


def train_model(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    settings: ModelSettings = ModelSettings(),
) -> MaskedLanguageModel:
    """Train on every token in the materialized output of `encode_tokens`.

    Documents are hash-partitioned into shards. Each shard in a round trains a model replica, and the weights are then
    averaged. Rounds grow from a single shard to most of the corpus. Shard assignment and order depend only on the data
    and the seed, so task retries and cluster size affect only floating-point rounding.
    """
    dimensions = int(vocabulary.rows.max()) + 1, len(vocabulary.class_shares)
    network = WindowNetwork(
        *dimensions,
        settings.reach,
        settings.embedding,
        settings.hidden,
        vocabulary.member_bounds,
    )
    weights = network.initial_weights(
        vocabulary.class_shares, settings.seed, vocabulary.member_shares
    )
    model = MaskedLanguageModel(vocabulary, network, weights)
    n_shards = -(
        -(encoded.agg(F.sum("n_tokens")).first()[0] or 0) // settings.shard_tokens
    )
    round_ends = sorted(
        {
            max(1, n_shards // ROUND_GROWTH_FACTOR**exponent)
            for exponent in range(n_shards.bit_length())
        }
    )
    n_partitions = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for epoch in range(settings.epochs):
        shuffle_key = xxhash64("doc_id", "text_hash", lit(settings.seed + epoch))
        sharded = encoded.select(
            "tokens",
            shuffle_key.alias("lot"),
            pmod(shuffle_key, lit(n_shards)).cast("int").alias("shard"),
        )
        for start, end in pairwise([0, *round_ends]):
            round_docs = sharded.where(col("shard").between(start, end - 1))
            round_docs = round_docs.repartitionById(
                min(end - start, n_partitions), "shard"
            )
            model = _train_round(round_docs, model, settings.learning_rate)
    return model


def _score_batch(batch: pa.RecordBatch, model: MaskedLanguageModel) -> Columns:
    token_ids, starts = _pad_sequences(batch["tokens"], model.network.reach)
    member_log_probs = model.network.log_probabilities(
        model.weights, *model.vocabulary.sequence(token_ids)
    )
    token_log_shares = model.vocabulary.log_shares_of_members(token_ids)
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "n_tokens": batch["n_tokens"],
        "n_uncached": np.add.reduceat(
            (token_ids >= 0) & (token_ids < SUFFIX_BUCKETS), starts, dtype=np.int64
        ),
        "log_likelihood": np.add.reduceat(member_log_probs + token_log_shares, starts),
    }


def _mean_log_counts(encoded: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the `mean_log_count` of uncached tokens per (`own_id`, `own_hash`). Unseen tokens get a count of 1.

    Uses a mean rather than a sum so that duplicate rows do not affect the result.
    """
    uncached = encoded.select(
        col("doc_id").alias("own_id"), col("text_hash").alias("own_hash"), "uncached"
    )
    code_counts = uncached.select("own_id", "own_hash", inline("uncached"))
    joined = code_counts.join(totals.where("n > 1").hint("merge"), "code", "left")
    weighted_mean = F.sum(col("occurrences") * log(coalesce("n", lit(1)))) / F.sum(
        "occurrences"
    )
    return joined.groupBy("own_id", "own_hash").agg(
        weighted_mean.alias("mean_log_count")
    )


def score(encoded: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, total `log_likelihood` in nats and per-token `pseudo_perplexity`."""
    schema = f"{ROW_SCHEMA}, n_uncached long, log_likelihood double"
    partial_scores = map_batches(
        encoded.drop("uncached"), partial(_score_batch, model=model), schema
    )
    join_condition = col("doc_id").eqNullSafe(col("own_id")) & (
        col("text_hash") == col("own_hash")
    )
    joined = partial_scores.join(
        _mean_log_counts(encoded, model.vocabulary.totals).hint("merge"),
        join_condition,
        "left",
    )
    log_likelihood = col("log_likelihood") + col("n_uncached") * coalesce(
        "mean_log_count", lit(0)
    )
    scored = joined.select("doc_id", "n_tokens", log_likelihood.alias("log_likelihood"))
    return scored.withColumn(
        "pseudo_perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )


def score_documents(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train a model on a corpus and `score` each of its rows.

    Null or blank texts have no tokens, a log-likelihood of 0 and a null perplexity. Texts are never truncated, and
    context windows do not cross document boundaries. Duplicate rows and rows with a null id are each scored. Ties in
    token frequency are broken by hash. Other columns are ignored, and empty input produces an empty result.
    """
    vocabulary = build_vocabulary(docs, settings)
    encoded = store(encode_tokens(docs, vocabulary))
    return score(encoded, train_model(encoded, vocabulary, settings))
