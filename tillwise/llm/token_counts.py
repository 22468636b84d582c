"""Count tokens per document using versioned tokenizers."""

import re
from base64 import b64decode
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import pairwise
from pathlib import PurePath
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length, struct, to_json, xxhash64

from tillwise.llm.common.arrays import TextBatch
from tillwise.llm.common.batches import Columns, map_partitions
from tillwise.llm.tokenizer_files import read_vocabulary

COUNT_SCHEMA = "doc_id long, source string, lang string, tokenizer string, revision long, n_bytes long, n_tokens long"

# Pre-tokenization pattern for byte-level BPE vocabularies in the tiktoken format.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+\z|\s+(?!\S)|\s+"""

# Long runs of Unicode whitespace, where the lookahead in SPLIT_PATTERN would overflow the regex engine's stack.
LONG_SPACE_CHARS = 10_000
SPACE = r"[^\S\x1c-\x1f]"
LONG_SPACE = re.compile(rf"(?<!{SPACE}){SPACE}{{{LONG_SPACE_CHARS},}}")

TokenCounter = Callable[[pa.Array], Sequence[int]]


def _make_counter(encode: Callable[[str], Sequence]) -> TokenCounter:
    return lambda texts: [len(encode(text or "")) for text in texts.to_pylist()]


def _in_parts(text: str) -> list[str]:
    """Split text before the last character of each long whitespace run, as the regex lookahead would.

    The rest of the run then falls at the end of a part, where it matches without the lookahead.
    """
    runs = LONG_SPACE.finditer(text) if len(text) > LONG_SPACE_CHARS else ()
    split_points = (run.end() - 1 for run in runs if run.end() < len(text))
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]


def _load_tiktoken_counter(content: bytes) -> TokenCounter:
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda texts: [
        sum(len(encoding.encode_ordinary(part)) for part in _in_parts(text or ""))
        for text in texts.to_pylist()
    ]


def _load_huggingface_counter(content: bytes) -> TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return _make_counter(partial(tokenizer.encode, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> TokenCounter:
    return _make_counter(
        sentencepiece.SentencePieceProcessor(model_proto=content).encode
    )


def _count_words(texts: pa.Array) -> np.ndarray:
    return TextBatch.of(texts).words().counts


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer version and a per-task loader for its counter. Special tokens are counted as ordinary text."""

    version: str
    load: Callable[[], TokenCounter]

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> Self:
        """Load a `.tiktoken`, `.json` or `.model` vocabulary. The version includes a hash to track file changes."""
        content = read_vocabulary(name, folder)
        path = PurePath(name)
        loader = {
            ".tiktoken": _load_tiktoken_counter,
            ".json": _load_huggingface_counter,
            ".model": _load_sentencepiece_counter,
        }[path.suffix]
        return cls(
            f"{path.stem}@{sha256(content).hexdigest()[:8]}", partial(loader, content)
        )


WORD_TOKENIZER = Tokenizer("words", lambda: _count_words)


def revision() -> Column:
    """Hash the document columns that determine its group and its contribution to the totals."""
    return xxhash64(to_json(struct("source", "lang")), "text").alias("revision")


def _count_partition_tokens(
    batches: Iterator[pa.RecordBatch], chosen: Sequence[Tokenizer]
) -> Iterator[Columns]:
    counters = {}
    for batch in batches:
        counters = counters or {
            tokenizer.version: tokenizer.load() for tokenizer in chosen
        }
        for version, counter in counters.items():
            count_columns = {
                "tokenizer": pa.repeat(version, batch.num_rows),
                "n_tokens": counter(batch["text"]),
            }
            yield dict(zip(batch.schema.names, batch.columns)) | count_columns


def count_tokens(docs: DataFrame, chosen: Sequence[Tokenizer]) -> DataFrame:
    """Return one `COUNT_SCHEMA` row per input row and tokenizer. Text is never truncated; null counts as empty."""
    n_bytes = coalesce(octet_length("text"), lit(0)).alias("n_bytes")
    input_df = docs.select("doc_id", "source", "lang", revision(), n_bytes, "text")
    return map_partitions(
        input_df, partial(_count_partition_tokens, chosen=chosen), COUNT_SCHEMA
    )
