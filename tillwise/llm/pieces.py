"""SentencePiece encoding and decoding. Encoding uses a lookup table of distinct chunks.

A chunk is a word with its leading whitespace markers. If no piece spans a word and the following marker, a text's
ids are the concatenation of its chunks' ids. Each distinct chunk is therefore tokenized once, and its ids are joined
back by position. Frequent chunks use a size-limited cache in every task, which removes the hot keys from the shuffle
join used for the rest. Tasks serialize and deserialize the cache, so the driver only forwards compressed blocks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    log2,
    octet_length,
    size,
    sort_array,
    struct,
)
from sentencepiece import SentencePieceProcessor

from tillwise.llm.common.arrays import to_list_array, hash_values
from tillwise.llm.common.batches import (
    Columns,
    map_batches,
    map_partitions,
    split_batch,
)
from tillwise.llm.common.joins import select_id_and_text, deduplicate_by_id
from tillwise.llm.common.storage import store
from tillwise.llm.piece_chunks import SPACE_MARKER, Chunker
from tillwise.sources.scratch import release_materialized_tables

MAX_FREQUENT_CHUNK_BYTES = 32 << 20
CHUNKS_PER_SLICE = 1 << 19


def load_model(model: bytes) -> SentencePieceProcessor:
    """Load a model and validate that encoding chunk by chunk matches encoding the whole text."""
    processor = SentencePieceProcessor(model_proto=model)
    if any(
        SPACE_MARKER in piece.lstrip(SPACE_MARKER)
        for piece in processor.id_to_piece(list(range(len(processor))))
    ):
        raise ValueError(
            "the model has pieces that cross from a word into the white space after it"
        )
    if not processor.normalize("a").startswith(SPACE_MARKER) or processor.is_unknown(
        processor.piece_to_id(SPACE_MARKER)
    ):
        raise ValueError("the model does not open every text with a white-space marker")
    return processor


def _count_chunks(batch: pa.RecordBatch, chunker: Chunker) -> Columns:
    chunks, _ = chunker.cut(batch["text"])
    return {
        "chunk": chunks.dictionary,
        "occurrences": np.bincount(chunks.indices.to_numpy()),
    }


def _encode_chunks(batch: pa.RecordBatch, processor: SentencePieceProcessor) -> Columns:
    # Strip the first marker because the model adds it back, unless the rest of the chunk is empty.
    encoded = processor.encode(
        [chunk[1:].replace(" ", SPACE_MARKER) for chunk in batch["chunk"].to_pylist()],
        num_threads=1,
    )
    marker_only_ids = [processor.piece_to_id(SPACE_MARKER)]
    return {
        "chunk": batch["chunk"],
        "occurrences": batch["occurrences"],
        "ids": [ids or marker_only_ids for ids in encoded],
    }


def build_chunk_table(docs: DataFrame, processor: SentencePieceProcessor) -> DataFrame:
    """Return each distinct `chunk` in the corpus (markers stored as spaces) with its `occurrences` and piece `ids`."""
    schema = "chunk string, occurrences long"
    batch_counts = map_batches(
        docs.select("text"),
        partial(_count_chunks, chunker=Chunker.of(processor)),
        schema,
    )
    chunk_counts = batch_counts.groupBy("chunk").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return map_batches(
        chunk_counts,
        partial(_encode_chunks, processor=processor),
        f"{schema}, ids array<int>",
    )


def _serialize_array(values: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table({"values": values}), sink, compression="zstd", use_dictionary=False
    )
    return sink.getvalue().to_pybytes()


def _deserialize_blocks(blocks: Sequence[bytes], data_type: pa.DataType) -> pa.Array:
    """Deserialize blocks written by `_serialize_array` and concatenate them into one array."""
    columns = (
        pq.ParquetFile(pa.BufferReader(block)).read(use_threads=False)["values"]
        for block in blocks
    )
    return pa.concat_arrays(
        [
            pa.array([], data_type),
            *(part.cast(data_type) for column in columns for part in column.chunks),
        ]
    )


def _pack_chunks(batch: pa.RecordBatch) -> Columns:
    return {
        "chunks": [_serialize_array(batch["chunk"])],
        "ids": [_serialize_array(batch["ids"])],
    }


def _collect_frequent_chunks(
    chunk_table: DataFrame, max_bytes: int
) -> tuple[list[bytes], list[bytes]]:
    """Collect the most frequent repeated chunks and their ids as serialized blocks, up to `max_bytes` deserialized."""
    frequency_bucket = floor(8 * log2("occurrences"))
    size_bytes = octet_length("chunk") + 4 * size("ids") + 8
    repeated_chunks = chunk_table.where("occurrences > 1")
    min_bucket = None
    for row in sorted(
        repeated_chunks.groupBy(frequency_bucket.alias("level"))
        .agg(F.sum(size_bytes).alias("size"))
        .collect(),
        reverse=True,
    ):
        max_bytes -= row.size
        if max_bytes >= 0:
            min_bucket = row.level
    # Sorting improves compression because adjacent chunks share text and piece id prefixes.
    frequent_chunks = (
        repeated_chunks.where(frequency_bucket >= lit(min_bucket))
        .select("chunk", "ids")
        .sortWithinPartitions("chunk")
    )
    blocks = map_batches(
        frequent_chunks, _pack_chunks, "chunks binary, ids binary"
    ).collect()
    return [block.chunks for block in blocks], [block.ids for block in blocks]


@dataclass(frozen=True)
class _ChunkIndex:
    """Hash index over serialized chunks. Matches are verified by text to guard against hash collisions."""

    blocks: Sequence[bytes]

    @cached_property
    def chunks(self) -> pa.Array:
        return _deserialize_blocks(self.blocks, pa.string())

    @cached_property
    def _index(self) -> tuple[pd.Index, pa.Array]:
        """Distinct hashes and their positions, built lazily in each task rather than sent from the driver."""
        hashes, positions = np.unique(hash_values(self.chunks), return_index=True)
        return pd.Index(hashes), pa.array(positions)

    def numbers(self, chunks: pa.DictionaryArray) -> np.ndarray:
        """Return the 1-based index of each chunk, or 0 if it is not found."""
        hashes, positions = self._index
        hash_indices = hashes.get_indexer(hash_values(chunks.dictionary))
        candidate_positions = positions.take(
            pa.array(hash_indices, mask=hash_indices < 0)
        )
        is_match = pc.equal(
            self.chunks.take(candidate_positions), chunks.dictionary
        ).fill_null(False)
        return np.where(
            is_match, candidate_positions.fill_null(0).to_numpy() + 1, 0
        ).astype(np.uint32)[chunks.indices.to_numpy()]


def _extract_rare_chunks(
    batch: pa.RecordBatch, chunker: Chunker, frequent: _ChunkIndex
) -> Columns:
    chunks, offsets = chunker.cut(batch["text"])
    rare_positions = np.flatnonzero(frequent.numbers(chunks) == 0)
    doc_indices = np.searchsorted(offsets, rare_positions, side="right") - 1
    rare_chunks = chunks.take(rare_positions).dictionary_decode()
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "position": rare_positions - offsets[doc_indices],
        "chunk": rare_chunks,
    }


def _compress_chunk_indices(
    batch: pa.RecordBatch, chunker: Chunker, frequent: _ChunkIndex
) -> Columns:
    """Encode each text as chunk indices, compressed by byte plane to about a third of the text's size."""
    chunks, offsets = chunker.cut(batch["text"])
    byte_planes = frequent.numbers(chunks).view(np.uint8).reshape(-1, 4).T
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_indices = [
        compress(byte_planes[:, start:end].tobytes())
        for start, end in pairwise(offsets.tolist())
    ]
    return {
        "doc_id": batch["doc_id"],
        "n_chunks": np.diff(offsets),
        "outline": compressed_indices,
    }


def _decode_ids(ids: pa.ListArray, processor: SentencePieceProcessor) -> list[str]:
    return [
        (
            processor.decode(piece_ids.values.drop_null().to_numpy().tolist())
            if piece_ids.is_valid
            else ""
        )
        for piece_ids in ids
    ]


def _assemble_piece_ids(
    batches: Iterator[pa.RecordBatch],
    packed_ids: Sequence[bytes],
    decoder: SentencePieceProcessor | None,
) -> Iterator[Columns]:
    frequent_ids = _deserialize_blocks(packed_ids, pa.list_(pa.int32()))
    decompress = zstandard.ZstdDecompressor().decompress
    for input_batch in batches:
        for batch in split_batch(
            input_batch, input_batch["n_chunks"].to_numpy(), CHUNKS_PER_SLICE
        ):
            index_buffers = (
                np.frombuffer(decompress(compressed), np.uint8)
                for compressed in batch["outline"].to_pylist()
            )
            byte_planes = np.concatenate(
                [buffer.reshape(4, -1) for buffer in index_buffers], axis=1
            )
            chunk_indices = (
                np.frombuffer(byte_planes.T.tobytes(), np.uint32).astype(np.int64) - 1
            )
            rare_ids = batch["rare_ids"].flatten().cast(frequent_ids.type)
            chunk_indices[chunk_indices < 0] = len(frequent_ids) + np.arange(
                len(rare_ids)
            )
            ids_by_chunk = pa.concat_arrays([frequent_ids, rare_ids]).take(
                chunk_indices
            )
            offsets = np.append(0, batch["n_chunks"].to_numpy().cumsum())
            ids = to_list_array(
                ids_by_chunk.values, ids_by_chunk.offsets.to_numpy()[offsets]
            )
            yield {"doc_id": batch["doc_id"], "ids": ids} | (
                {"decoded": _decode_ids(ids, decoder)} if decoder else {}
            )


def encode(
    docs: DataFrame,
    model: bytes,
    with_decoded: bool = False,
    frequent_bytes: int = MAX_FREQUENT_CHUNK_BYTES,
) -> DataFrame:
    """Encode each document as `ids`, exactly matching SentencePiece on the full text, without BOS or EOS ids.

    `model` is the content of a model file. `with_decoded` adds a `decoded` column with the ids decoded back to text.
    `frequent_bytes` limits the size of the chunk cache sent to each task; it does not affect the result.

    Null or empty texts produce no ids. Rows with a null doc_id are dropped, and the rest are deduplicated by doc_id,
    keeping the greatest text. Other columns are ignored, and empty input produces an empty result.
    """
    processor = load_model(model)
    docs = deduplicate_by_id(select_id_and_text(docs))
    chunk_table = store(build_chunk_table(docs, processor))
    chunk_blocks, id_blocks = _collect_frequent_chunks(chunk_table, frequent_bytes)
    lookup_kwargs = {
        "chunker": Chunker.of(processor),
        "frequent": _ChunkIndex(chunk_blocks),
    }

    rare_chunks = map_batches(
        docs,
        partial(_extract_rare_chunks, **lookup_kwargs),
        "doc_id long, position int, chunk string",
    )
    ordered_ids = sort_array(collect_list(struct("position", "ids"))).ids.alias(
        "rare_ids"
    )
    joined = store(
        rare_chunks.join(chunk_table, "chunk").select("doc_id", "position", "ids")
    )
    rare_ids = store(joined.repartition("doc_id").groupBy("doc_id").agg(ordered_ids))
    release_materialized_tables(chunk_table, joined)

    compressed_indices = map_batches(
        docs,
        partial(_compress_chunk_indices, **lookup_kwargs),
        "doc_id long, n_chunks long, outline binary",
    )
    assemble = partial(
        _assemble_piece_ids,
        packed_ids=id_blocks,
        decoder=processor if with_decoded else None,
    )
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_partitions(
        compressed_indices.join(rare_ids, "doc_id", "left"), assemble, schema
    )


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's `ids` into `text`, keeping `doc_id`. Null arrays are treated as empty; null ids are skipped."""
    processor = SentencePieceProcessor(model_proto=model)
    return map_batches(
        encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>")),
        lambda batch: {
            "doc_id": batch["doc_id"],
            "text": _decode_ids(batch["ids"], processor),
        },
        "doc_id long, text string",
    )
