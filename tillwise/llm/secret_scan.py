"""Scan a corpus for credentials, using a trigram index to select candidates and regex rules to verify them."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwise.llm.common.batches import Columns, map_batches
from tillwise.llm.common.joins import join_annotations, select_id_and_text
from tillwise.llm.common.storage import store
from tillwise.llm.trigram_index import build_index, search, build_trigram_query
from tillwise.sources.scratch import release_materialized_tables


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. Reports the span of `group` for each leftmost, non-overlapping match.

    A match is accepted if its `value_group` (default: `group`) has at least `min_chars` characters.
    Patterns are compiled in ASCII mode, so shorthand character classes and case folding cover ASCII only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    value_group: int | None = None

    def accepts(self, match: re.Match) -> bool:
        start, end = match.span(
            self.group if self.value_group is None else self.value_group
        )
        return end - start >= self.min_chars


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=12,
        value_group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\w+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer ([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", group=1),
)


def _scan_batch(
    batch: pa.RecordBatch, rules: Sequence[SecretRule], indexed: frozenset[str]
) -> Columns:
    compiled_rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
    results = []
    for doc_id, text, candidate_kinds in zip(
        *(batch[name].to_pylist() for name in ("doc_id", "text", "names"))
    ):
        skipped_kinds = (
            () if doc_id is None else indexed.difference(candidate_kinds or ())
        )
        spans = [
            (rule.kind, *match.span(rule.group))
            for rule, pattern in compiled_rules
            if rule.kind not in skipped_kinds
            for match in pattern.finditer(text or "")
            if rule.accepts(match)
        ]
        results.append(sorted(spans, key=lambda span: span[1]))
    return {"doc_id": batch["doc_id"], "spans": results}


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's secrets as `spans` of `kind`, `start` and `end`, ordered by start and then by rule.

    Offsets are in code points and `end` is exclusive. Spans of different kinds may overlap.

    To rescan with new rules, pass a stored `build_index` result for the same documents as `index`; otherwise an
    index is built. Rules with no required trigrams run on every text, and rows with a null doc_id are checked
    against every rule. Null or empty texts have no spans, texts are never truncated, and duplicate rows are each
    scanned. Other columns are ignored, and empty input produces an empty result.
    """
    if len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("every rule needs a kind of its own")
    docs = select_id_and_text(docs)
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern))
    }
    if queries:
        postings = store(build_index(docs)) if index is None else index
        annotated_docs = join_annotations(docs, store(search(postings, queries)))
        if index is None:
            release_materialized_tables(postings)
    else:
        annotated_docs = docs.withColumn("names", lit(None).cast("array<string>"))
    scan_batch = partial(_scan_batch, rules=rules, indexed=frozenset(queries))
    return map_batches(
        annotated_docs,
        scan_batch,
        "doc_id long, spans array<struct<kind: string, start: long, end: long>>",
    )
