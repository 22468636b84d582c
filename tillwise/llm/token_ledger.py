"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StructType

from tillwise.llm.common.joins import deduplicate_by_id, only
from tillwise.llm.common.storage import CommitLog, store
from tillwise.llm.token_counts import COUNT_SCHEMA, Tokenizer, count_tokens, revision
from tillwise.operators.rows import winning_rows

KEY_COLUMNS = ["doc_id", "tokenizer"]
GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_docs", "n_bytes", "n_tokens")
ENTRY_SCHEMA = f"{COUNT_SCHEMA}, sign int"
TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_bytes long, n_tokens long"


def _get_active_entries(entries: DataFrame) -> DataFrame:
    """Return the counts that have not been retracted by a later entry."""
    balances = entries.groupBy(*entries.drop("sign").columns).agg(
        F.sum("sign").alias("balance")
    )
    return balances.where("balance > 0").drop("balance")


class TokenLedger:
    """A journal of signed counts per document and tokenizer, with running totals.

    An insert adds an entry with sign +1, a delete retracts the active entry with sign -1, and an update does both.
    Each batch's entries are added to the previous totals, which are never recomputed from the corpus. Entries and
    totals are committed atomically, and commits are idempotent by batch id.

    A null source or language forms its own group, null counts are treated as zero, and a group is dropped when its
    last document is removed. Deleting an unknown document is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.log = CommitLog(spark, path, {"batches": [], "entries": [], "totals": []})

    def totals(self) -> DataFrame:
        """Return `n_docs`, `n_bytes` and `n_tokens` by `source`, `lang` and `tokenizer`."""
        return self.log.read(self.log.latest()["totals"], TOTALS_SCHEMA)

    def entries(self) -> DataFrame:
        return self.log.read(self.log.latest()["entries"], ENTRY_SCHEMA)

    def counts(self) -> DataFrame:
        """Return the current count for each document and tokenizer."""
        return _get_active_entries(self.entries())

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Delete documents by the `doc_id` values in `deleted`, then upsert `counts`. Return False on a replay.

        `counts` is the output of `count_tokens`. Rows with a null doc_id or tokenizer are dropped, and the rest are
        deduplicated by document and tokenizer, keeping the greatest row. If `deleted` also has a `tokenizer` column,
        only counts for the matching tokenizers are deleted.
        """
        state = self.log.latest()
        if batch_id in state["batches"]:
            return False
        journal = self.log.read(state["entries"], ENTRY_SCHEMA)
        upserts = (journal.limit(0) if counts is None else counts).to(
            StructType.fromDDL(COUNT_SCHEMA)
        )
        additions = self.log.write(
            "entries",
            winning_rows(upserts.dropna(subset=KEY_COLUMNS), KEY_COLUMNS).withColumn(
                "sign", lit(1)
            ),
        )

        deletes = journal.limit(0) if deleted is None else deleted
        join_keys = [name for name in KEY_COLUMNS if name in deletes.columns]
        superseded = journal.join(
            self.log.read([additions], ENTRY_SCHEMA), KEY_COLUMNS, "left_semi"
        ).join(deletes, join_keys, "left_anti")
        stale_entries = _get_active_entries(
            superseded.unionByName(journal.join(deletes, join_keys, "left_semi"))
        )
        retractions = self.log.write(
            "entries", stale_entries.withColumn("sign", lit(-1))
        )

        delta = (
            self.log.read([additions, retractions], ENTRY_SCHEMA)
            .withColumn("n_docs", lit(1))
            .fillna(0)
        )
        signed_delta = delta.select(
            *GROUP_COLUMNS,
            *((col("sign") * col(name)).alias(name) for name in MEASURE_COLUMNS),
        )
        combined_df = self.log.read(state["totals"], TOTALS_SCHEMA).unionByName(
            signed_delta
        )
        totals = (
            combined_df.groupBy(*GROUP_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in MEASURE_COLUMNS))
            .where("n_docs > 0")
        )
        self.log.commit(
            state,
            batches=[*state["batches"], batch_id],
            entries=[*state["entries"], additions, retractions],
            totals=[self.log.write("totals", totals)],
        )
        return True

    def follow(
        self, batch_id: str, docs: DataFrame, tokenizers: Sequence[Tokenizer]
    ) -> bool:
        """Sync the ledger with a corpus snapshot for the given tokenizers.

        Only new and changed documents are tokenized, each in full. Rows with a null doc_id are dropped, and the rest
        are deduplicated by doc_id, keeping the greatest text. Other columns are ignored, and an empty snapshot
        deletes everything. A tokenizer omitted from `tokenizers` keeps the totals from its last synced snapshot and
        catches up when it is included again.
        """
        state = self.log.latest()
        if batch_id in state["batches"]:
            return False
        docs = deduplicate_by_id(docs.select("doc_id", "source", "lang", "text"))
        if not state["entries"]:
            return self.commit(batch_id, count_tokens(docs, tokenizers))
        versions = [tokenizer.version for tokenizer in tokenizers]
        current_counts = self.counts().where(col("tokenizer").isin(versions))
        tokenizer_col = explode(lit(versions)).alias("tokenizer")
        new_revisions = (
            docs.select("doc_id", revision())
            .select("*", tokenizer_col)
            .join(current_counts, [*KEY_COLUMNS, "revision"], "left_anti")
        )
        changed_docs = only(docs, store(new_revisions.select("doc_id").distinct()))
        deleted_keys = store(
            current_counts.select(*KEY_COLUMNS).join(docs, "doc_id", "left_anti")
        )
        return self.commit(
            batch_id, count_tokens(changed_docs, tokenizers), deleted_keys
        )

    def compact(self) -> None:
        """Rewrite the journal with only active counts, so later batches do not read retracted entries."""
        state = self.log.latest()
        self.log.commit(
            state,
            entries=[
                self.log.write("entries", self.counts().withColumn("sign", lit(1)))
            ],
        )
