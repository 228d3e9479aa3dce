"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Chunks are hash-partitioned, with one task per partition. Each task assigns incoming chunks to the
best-fitting open sequence and caps the number of open sequences regardless of partition size.
Each partition is processed in buckets of roughly `open_bins` chunks, sorted by descending length,
so short chunks arrive while the sequences they can fill are still open.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    isnotnull,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fareloom.llm.batches import lengths_to_offsets, text_slices, use_small_batches
from fareloom.llm.columns import unpack
from fareloom.llm.tokens import TextEncoder

_ROUNDS_PER_LANE = 8
# Token positions reserved per partition, so sequence IDs are unique across partitions.
_LANE_TOKENS = 2**40


def pack_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    copies_apart: bool = False,
) -> DataFrame:
    """Tokenize, chunk and pack all documents; see `tokenize_and_chunk` and `pack_chunks`."""
    chunks_df = tokenize_and_chunk(documents_df, tokenizer_path, capacity, eos_token_id)
    return pack_chunks(
        chunks_df, documents_df.count(), capacity, copies_apart=copies_apart
    )


def tokenize_and_chunk(
    documents_df: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id` and split into chunks of up to `capacity` tokens.

    Each output row has `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the
    document), `length` and `ids` (little-endian uint32 token IDs). Only documents longer than
    `capacity` are split, and only the first chunk can be shorter than `capacity`. Null or empty
    text yields just `eos_token_id`. Every input row is tokenized, including rows with a null or
    duplicate ID. Other columns are ignored.
    """
    use_small_batches(documents_df.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for rows, texts in text_slices(batches):
            encoder = encoder or TextEncoder(tokenizer_json)
            ids, offsets = encoder.encode(texts)
            ids_with_eos = np.insert(ids, offsets[1:], eos_token_id).astype(
                "<u4", copy=False
            )
            yield _pieces(rows["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity)

    id_type = documents_df.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return documents_df.select("doc_id", "text").mapInArrow(tokenize_batches, schema)


def pack_chunks(
    chunks_df: DataFrame,
    document_count: int,
    capacity: int = 2048,
    open_bins: int = 2048,
    copies_apart: bool = False,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, leaving no gaps.

    The input requires `doc_id`, `piece` and a `length` from 1 to `capacity`. Other columns pass
    through, but existing `sequence_id` and `offset` columns are replaced. `document_count` sizes
    the partitions and can be approximate. Ties on length are broken by ID, so reruns and task
    retries produce the same packing. Empty input returns no rows.

    Duplicates are chunks with a non-null ID that match on all three required columns. With
    `copies_apart`, a chunk never shares a sequence with the preceding duplicate, which would teach
    a model to repeat its context. Only consecutive duplicates are separated: a third occurrence
    may share a sequence with the first.
    """
    num_partitions = math.ceil(document_count / (open_bins * _ROUNDS_PER_LANE)) or 1
    buckets_per_partition = (
        math.ceil(document_count / (open_bins * num_partitions)) or 1
    )
    # Include the length in the hash to avoid skew from duplicate or null IDs.
    chunk_hash = xxhash64("doc_id", "piece", "length")
    bucket = pmod(chunk_hash, lit(num_partitions * buckets_per_partition))
    duplicate_key = when(isnotnull("doc_id") & lit(copies_apart), chunk_hash)

    # Send only lengths and keys to Python. Token IDs stay in the JVM, which can spill them to disk.
    @arrow_udf("long")
    def assign_positions(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        bins = OpenBins(capacity, open_bins)
        for lengths, keys in batches:
            placements = map(bins.place, lengths.to_pylist(), keys.to_pylist())
            yield pa.array(
                [bin_id * capacity + offset for bin_id, offset in placements],
                pa.int64(),
            )

    shuffled_df = chunks_df.repartitionById(
        num_partitions, (bucket % num_partitions).cast("int")
    )
    sorted_df = shuffled_df.sortWithinPartitions(
        bucket, desc("length"), "doc_id", "piece"
    )
    # Each position depends on all preceding chunks. Both terms are marked nondeterministic, so
    # Spark neither eliminates the sort nor pushes a downstream filter below the packing step.
    base_position = spark_partition_id().cast("long") * (
        _LANE_TOKENS // capacity * capacity
    )
    position = base_position + assign_positions.asNondeterministic()(
        "length", duplicate_key
    )
    packed_df = sorted_df.select(struct("*").alias("row"), position.alias("token"))
    sequence_id = call_function("div", col("token"), lit(capacity))
    return unpack(packed_df, sequence_id=sequence_id, offset=col("token") % capacity)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, concatenated `ids` and ordered `doc_ids`."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        aggregate(chunks.ids, lit(b""), lambda ids, x: concat(ids, x)).alias("ids"),
        chunks.doc_id.alias("doc_ids"),
    )


class OpenBins:
    """Best-fit bin packer that keeps at most `max_open_bins` partially filled bins open.

    A bitset indexes the free space: bit f is set when an open bin has exactly f tokens free.
    """

    def __init__(self, capacity: int, max_open_bins: int) -> None:
        self._capacity = capacity
        self._most_open = max_open_bins
        self._free_spaces = 0
        self._bins = defaultdict(list)
        self._open_count = self._bin_count = 0
        self._last_key, self._last_free = None, 0

    def place(self, length: int, key: int | None = None) -> tuple[int, int]:
        """Add an item to the best-fitting bin, or a new one, and return its bin ID and offset.

        Consecutive items with the same non-null `key` are placed in different bins.
        """
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}."
            )
        if key is not None and key == self._last_key and self._last_free >= length:
            excluded_bin_id = self._take(self._last_free)
            bin_id, free_space = self._take_best(length)
            self._keep_open(excluded_bin_id, self._last_free)
        else:
            bin_id, free_space = self._take_best(length)
        if free_space > length:
            self._keep_open(bin_id, free_space - length)
        self._last_key, self._last_free = key, free_space - length
        return bin_id, self._capacity - free_space

    def _take_best(self, length: int) -> tuple[int, int]:
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_bit(fit_mask)
            return self._take(free_space), free_space
        self._bin_count += 1
        return self._bin_count - 1, self._capacity

    def _keep_open(self, bin_id: int, free_space: int) -> None:
        if self._open_count == self._most_open:
            # Close the fullest bin to stay within the limit.
            self._take(_lowest_bit(self._free_spaces))
        self._bins[free_space].append(bin_id)
        self._free_spaces |= 1 << free_space
        self._open_count += 1

    def _take(self, free_space: int) -> int:
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._free_spaces ^= 1 << free_space
        self._open_count -= 1
        return bin_id


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
    )
    ends = (doc_lengths - (chunk_counts - 1) * capacity)[
        doc_indices
    ] + chunk_indices * capacity
    starts = np.maximum(ends - capacity, 0)
    byte_offsets = (lengths_to_offsets(ends - starts) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
