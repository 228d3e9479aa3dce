"""Tests for tokenization and packing: lossless round trips and best fit against a linear scan."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fareloom.llm.packing import (
    OpenBins,
    assemble_sequences,
    pack_documents,
    pack_chunks,
)
from fareloom.llm.queries import (
    default_tokenizer_path,
    packed_pieces,
    read_corpus_table,
)
from fareloom.llm.tokens import TextEncoder
from fareloom.operators.columns import literal_table
from tests.llm.support import (
    documents,
    preserves_colliding_columns,
    with_colliding_columns,
    words,
)
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = {}
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    path = Path(default_tokenizer_path()).with_name(name)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(str(path))
    encoder = TextEncoder(path.read_text("utf-8"))
    whitespace = [
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
    ]
    parts = [
        *whitespace,
        "the",
        "'s",
        "'",
        "7",
        "é",
        "©",
        "—",
        "語",
        "🙂",
        "\x00",
        "<|endoftext|>",
    ]
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(4000)]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_encodes_many_distinct_words_correctly_in_bounded_memory(ids_of):
    encoder = TextEncoder(Path(default_tokenizer_path()).read_text("utf-8"))
    baseline_bytes = pa.total_allocated_bytes()
    for start in range(0, 80_000, 4000):
        unique_words = (f"{i}{'information' * 9}" for i in range(start, start + 4000))
        text = " and the ".join(unique_words)
        ids = encoder.encode(pa.array([text]))[0].tolist()
        assert pa.total_allocated_bytes() - baseline_bytes < 8_000_000
    assert [*ids, 0] == ids_of(text)


@pytest.mark.parametrize("most_open", [1, 3, 50])
def test_bitset_best_fit_matches_linear_scan(most_open):
    rng = random.Random(2)
    bins = OpenBins(100, most_open)
    free_spaces = []
    for length in (rng.randint(1, 100) for _ in range(3000)):
        free = min((free for free in free_spaces if free >= length), default=100)
        assert bins.place(length)[1] == 100 - free
        if free < 100:
            free_spaces.remove(free)
        if free > length:
            if len(free_spaces) == most_open:
                free_spaces.remove(min(free_spaces))
            free_spaces.append(free - length)


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    texts = [" ".join(words(count, count)) for count in range(40)]
    texts += [None, "", " a" * 31, " a" * 32, " a" * 63, " ".join(words(5000, 1))]
    df = with_colliding_columns(
        documents(spark, texts), "ids", "length", "piece", "offset"
    )
    packed_df = pack_documents(df, default_tokenizer_path(), capacity=32)
    chunks = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(chunks, 32) == len(sequences)

    reconstructed = [[] for _ in texts]
    for chunk in chunks:
        assert chunk.start == len(reconstructed[chunk.doc_id])
        assert chunk.piece == 0 or chunk.length == 32
        ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")[chunk.offset :][
            : chunk.length
        ]
        reconstructed[chunk.doc_id] += ids.tolist()
    assert reconstructed == list(map(ids_of, texts))


def test_parallel_packing_is_dense_and_deterministic(spark):
    rng = random.Random(3)
    lengths = [min(200, math.ceil(rng.expovariate(1 / 60))) for _ in range(6000)]
    schema = "doc_id long, piece int, length long"
    chunks_df = literal_table(
        spark, [(i, 0, length) for i, length in enumerate(lengths)], schema
    )
    chunks_df = with_colliding_columns(chunks_df, "sequence_id", "offset")
    packed_df = pack_chunks(chunks_df, 6000, capacity=200, open_bins=128)
    assert (
        validate_and_count_sequences(packed_df.collect(), 200)
        < 1.01 * sum(lengths) / 200
    )
    assert to_sorted_tuples(packed_df) == to_sorted_tuples(
        pack_chunks(chunks_df.repartition(7), 6000, 200, 128)
    )
    assert preserves_colliding_columns(packed_df)
    offsets_df = packed_df.select("doc_id", "offset")
    assert to_sorted_tuples(offsets_df.filter("doc_id < 900")) == [
        row for row in to_sorted_tuples(offsets_df) if row[0] < 900
    ]


@pytest.mark.parametrize("most_open", [1, 2, 50])
def test_consecutive_duplicates_are_placed_in_different_bins(most_open):
    rng = random.Random(4)
    bins = OpenBins(100, most_open)
    bin_sizes = Counter()
    for key in range(2000):
        length, prev_bin_id = rng.randint(1, 100), None
        for _ in range(rng.randint(1, 4)):
            bin_id, offset = bins.place(length, key)
            assert bin_id != prev_bin_id and offset == bin_sizes[bin_id] <= 100 - length
            bin_sizes[bin_id], prev_bin_id = offset + length, bin_id


def test_duplicates_are_separated_with_low_packing_overhead(spark, configure):
    # An odd batch size forces batch boundaries between two copies of a chunk.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 101})
    rng = random.Random(5)
    lengths = [min(200, math.ceil(rng.expovariate(1 / 60))) for _ in range(3000)]
    rows = [(i, 0, length) for i, length in enumerate(lengths)] * 2
    chunks_df = literal_table(spark, rows, "doc_id long, piece int, length long")
    packed_rows = pack_chunks(
        chunks_df, 6000, capacity=200, open_bins=128, copies_apart=True
    ).collect()
    assert len({(row.doc_id, row.sequence_id) for row in packed_rows}) == 6000
    assert (
        validate_and_count_sequences(packed_rows, 200) < 1.02 * 2 * sum(lengths) / 200
    )


def test_null_id_chunks_are_not_treated_as_duplicates(spark):
    chunks_df = literal_table(
        spark, [(None, 0, 5)] * 3, "doc_id long, piece int, length long"
    )
    assert (
        validate_and_count_sequences(
            pack_chunks(chunks_df, 3, copies_apart=True).collect(), 2048
        )
        == 1
    )


def test_null_id_chunks_are_distributed_across_packing_groups(spark):
    rows = [(None, 0, 1 + i % 500) for i in range(2000)]
    chunks_df = literal_table(spark, rows, "doc_id long, piece int, length long")
    packed_rows = pack_chunks(chunks_df, 2000, capacity=500, open_bins=25).collect()
    group_sizes = Counter(row.sequence_id // (2**40 // 500) for row in packed_rows)
    assert len(group_sizes) == 10 and max(group_sizes.values()) < 400


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    df = documents(spark, [(1, "a"), (1, "a"), (None, None)])
    packed_df = pack_documents(df, default_tokenizer_path()).select(
        "doc_id", "length", "offset"
    )
    assert to_sorted_tuples(packed_df) == [(1, 2, 0), (1, 2, 2), (None, 1, 4)]
    assert pack_documents(documents(spark, []), default_tokenizer_path()).isEmpty()


def test_packing_is_lossless_and_near_optimal_on_sample_data(spark, sample_dir, ids_of):
    rows = read_corpus_table(spark, sample_dir, "documents").collect()
    token_ids = {row.doc_id: np.array(ids_of(row.text), "<u4") for row in rows}
    chunks = packed_pieces(spark, sample_dir).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert validate_and_count_sequences(chunks, 2048) < 1.01 * total_tokens / 2048
