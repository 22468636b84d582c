"""Incrementally deduplicate lines across documents, using levelled sorted runs of line hashes.

Uses only built-in DataFrame functions; no Python runs on the executors.
"""

from itertools import chain, pairwise
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc,
    explode,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from tillwise.llm.common.joins import (
    join_annotations,
    select_id_and_text,
    deduplicate_by_id,
)
from tillwise.llm.common.storage import CommitLog, store
from tillwise.llm.sorted_runs import SortedRuns
from tillwise.operators.rows import union_all
from tillwise.operators.skew import skew_join
from tillwise.sources.scratch import release_materialized_tables, make_scratch_path

RUN_SCHEMA = "line_hash binary, doc_id long, repeated boolean"


class LineStore:
    """An incremental index of a corpus's lines that tracks which to remove as duplicates.

    A line's key is the line with ASCII whitespace trimmed and A to Z lowercased. A key of at least `min_chars` code
    points found in at least `min_docs` documents is *repeated*: its lines are removed from all but the document with
    the largest doc_id. The result does not depend on how documents are batched or ordered.
    A document must not be added again with different text.

    Each run stores the 128-bit hashes of the lines still retained when it was written. `buckets` sets the runs'
    parallelism and should suit the final size of the corpus; it defaults to the session's shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_chars: int = 20,
        min_docs: int = 3,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if min_docs < 2 or fanout < 2:
            raise ValueError("min_docs and fanout must be at least 2")
        self.min_chars = min_chars
        self.min_docs = min_docs
        self.fanout = fanout
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        rule = {"min_chars": min_chars, "min_docs": min_docs}
        self.log = CommitLog(
            spark, path, {"rule": rule, "buckets": buckets, "levels": [], "batches": []}
        )
        state = self.log.latest()
        if state["rule"] != rule:
            raise ValueError(f"the store at {path} was built with {state['rule']}")
        self.runs = SortedRuns(
            spark, f"{self.log.path}/runs", RUN_SCHEMA, "line_hash", state["buckets"]
        )

    def hash_lines(self, docs: DataFrame) -> DataFrame:
        """Return `line_hash`, `doc_id` and `line_number` for lines that meet `min_chars`. doc_id must be unique."""
        lines = docs.select(
            "doc_id", posexplode(split("text", "\n")).alias("line_number", "line")
        )
        # Exploding a one-element array keeps the optimiser from trimming every line again for the filter.
        trimmed = lines.withColumn(
            "line", explode(array(btrim("line", lit(whitespace))))
        )
        line = col("line")
        is_ascii = octet_length(line) == length(line)
        key = when(is_ascii, lower(line)).otherwise(
            translate(line, ascii_uppercase, ascii_lowercase)
        )
        line_hash = unhex(substring(sha2(key, 256), 1, 32)).alias("line_hash")
        return trimmed.where(length(line) >= self.min_chars).select(
            line_hash, "doc_id", "line_number"
        )

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Ingest a batch's `hash_lines` output, ideally materialized. Adding the same batch id again is a no-op.

        A sort-merge anti-join against the runs finds new keys, which are written directly to the batch's run. Rows for
        existing keys are merged with the earlier records, and the result in the new run supersedes those records.
        """
        state = self.log.latest()
        if batch_id in state["batches"]:
            return
        retained = self._keep(
            lines.select("line_hash", "doc_id", lit(False).alias("repeated"))
        )
        if state["batches"]:
            batch = retained.repartition(self.runs.buckets, "line_hash")
            runs = self._all_runs(state)
            unmatched, matched = (
                batch.join(runs, "line_hash", how) for how in ("left_anti", "left_semi")
            )
            retained = unmatched.unionByName(
                self._keep(
                    matched.unionByName(runs.join(batch, "line_hash", "left_semi"))
                )
            )
        levels = self.runs.insert(
            state["levels"], self.runs.write(retained), self.fanout, self._keep
        )
        self.log.commit(state, batches=[*state["batches"], batch_id], levels=levels)

    def _all_runs(self, state: dict) -> DataFrame:
        if not state["batches"]:
            return self.log.read([], RUN_SCHEMA)
        return union_all(map(self.runs.read, chain(*state["levels"]))).hint("merge")

    def _keep(self, postings: DataFrame) -> DataFrame:
        """Return the postings retained after deduplication, flagged with whether their key is repeated.

        Spark limits each key to its `min_docs` largest doc ids before the shuffle, so hot keys do not cause skew.
        """
        key_window = Window.partitionBy("line_hash")
        ranked = postings.withColumn(
            "place", dense_rank().over(key_window.orderBy(desc("doc_id")))
        )
        is_repeated = F.max(col("repeated") | (col("place") == self.min_docs)).over(
            key_window
        )
        top_ranked = ranked.where(col("place") <= self.min_docs).withColumn(
            "repeated", is_repeated
        )
        return top_ranked.where("place = 1 OR NOT repeated").drop("place").distinct()

    def keepers(self) -> DataFrame:
        """Return the `line_hash` of each key repeated so far, with the doc_id that retains it as `keeper`."""
        repeated = self._all_runs(self.log.latest()).where("repeated")
        return repeated.groupBy("line_hash").agg(F.max("doc_id").alias("keeper"))

    def clean(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Return `doc_id`, deduplicated `text`, `n_lines`, `n_dropped` and the `original` row for ingested documents.

        The result reflects the batches added so far. Later batches can remove more lines but never restore any.
        """
        duplicates = skew_join(
            lines, store(self.keepers()).hint("merge"), "line_hash"
        ).where("doc_id != keeper")
        dropped_by_doc = duplicates.groupBy("doc_id").agg(
            collect_set("line_number").alias("dropped")
        )
        annotated = join_annotations(
            docs.select("doc_id", struct("*").alias("original")), store(dropped_by_doc)
        )
        text, lines = coalesce(col("original.text").cast("string"), lit("")), col(
            "lines"
        )
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        cleaned_text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
        return annotated.withColumn("lines", split(text, "\n")).select(
            "doc_id",
            when(col("dropped").isNull(), text).otherwise(cleaned_text).alias("text"),
            size(lines).cast("long").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
            "original",
        )


def remove_repeated_lines(
    docs: DataFrame, batches: int = 4, **settings: int
) -> DataFrame:
    """Load a corpus into a new `LineStore` in `batches` doc_id ranges and return the output of `clean`.

    Null or empty text counts as one empty line, and a document with every line removed gets empty text. A line
    repeated within a document counts once, and all its occurrences are kept or dropped together. Text is never
    truncated. Rows with a null doc_id are dropped, and duplicate ids keep the lexicographically greatest text. Other
    columns pass through inside `original`, and empty input gives an empty result.
    """
    docs = deduplicate_by_id(docs)
    line_store = LineStore(
        docs.sparkSession, make_scratch_path(docs.sparkSession, "lines"), **settings
    )
    lines = store(line_store.hash_lines(select_id_and_text(docs)))
    range_starts = (
        lines.agg(
            percentile_approx("doc_id", [i / batches for i in range(batches)])
        ).first()[0]
        or []
    )
    for i, (start, end) in enumerate(pairwise([*sorted(set(range_starts)), None])):
        # Percentiles are computed as doubles, so the first can exceed the smallest id and is not a safe lower bound.
        batch = lines.where(col("doc_id") >= start) if i else lines
        line_store.add(
            f"from {start}", batch if end is None else batch.where(col("doc_id") < end)
        )
    cleaned = line_store.clean(docs, lines)
    release_materialized_tables(lines)
    return cleaned
