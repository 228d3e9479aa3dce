"""Tests for histogram sort: shard balance, ordering, slot assignment and the physical plan."""

import random
import re
import zlib

from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array

from fareloom.llm.queries import document_shards, read_corpus_table
from fareloom.llm.sharding import (
    document_size,
    histogram_sort,
    shard_documents,
    write_shards,
)
from fareloom.operators.columns import literal_table
from tests.llm.support import (
    documents,
    preserves_colliding_columns,
    with_colliding_columns,
)
from tests.support import get_executed_plan, to_sorted_tuples


def validate_and_get_shard_sizes(sharded_df, size_col):
    """Assert that each shard's slots are contiguous from zero, and return the shard sizes."""
    shard_stats_df = sharded_df.groupBy("shard").agg(
        F.sum(size_col), sort_array(collect_list("slot"))
    )
    rows = sorted(shard_stats_df.collect())
    assert all(slots == list(range(len(slots))) for _, _, slots in rows)
    return [total for _, total, _ in rows]


def texts(count):
    rng = random.Random(1)
    return [f"{i} " + "é" * rng.randrange(60) for i in range(count)]


def test_shards_are_balanced_on_skewed_input(spark):
    sharded_df = shard_documents(
        documents(spark, texts(8000) + ["common " * 9] * 4000), 7
    )
    sizes = validate_and_get_shard_sizes(sharded_df, document_size())
    assert len(sizes) == 7 and sharded_df.count() == 12_000
    assert all(abs(size * 7 / sum(sizes) - 1) <= 0.01 for size in sizes)


def test_small_duplicate_groups_are_colocated_regardless_of_partitioning(spark):
    df = documents(spark, texts(2000) * 3)
    sharded_df = shard_documents(df, 5)
    assert sharded_df.select("text", "shard").distinct().count() == 2000
    assert to_sorted_tuples(sharded_df) == to_sorted_tuples(
        shard_documents(df.repartition(9), 5)
    )


def test_histogram_sort_orders_and_balances_skewed_keys(spark):
    rng = random.Random(2)
    keys = [int(rng.lognormvariate(5, 8)) % 2**63 for _ in range(3000)] + [
        None,
        -5,
        2**63 - 1,
    ]
    df = literal_table(spark, enumerate(keys), "tie long, key long")
    sharded_df = histogram_sort(
        df, col("key"), col("tie"), lit(1), 3, 0.0, range_bytes=50
    )
    assert validate_and_get_shard_sizes(sharded_df, lit(1)) == [1001] * 3
    assert (
        sharded_df.orderBy("shard", "slot").collect()
        == sharded_df.orderBy("key", "tie").collect()
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (4, "x" * 2_000_000),
    ]
    sharded_df = shard_documents(
        with_colliding_columns(documents(spark, edge_cases), "Shard", "slot"), 16
    )
    assert sum(validate_and_get_shard_sizes(sharded_df, document_size())) == 2_000_011
    assert to_sorted_tuples(sharded_df.select("doc_id", "text")) == to_sorted_tuples(
        documents(spark, edge_cases)
    )
    assert sharded_df.where("shard NOT BETWEEN 0 AND 15").isEmpty()
    assert preserves_colliding_columns(sharded_df)
    assert shard_documents(documents(spark, []), 16).isEmpty()


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = shard_documents(documents(spark, texts(200)), 4)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    loaded_df = spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    assert to_sorted_tuples(loaded_df) == to_sorted_tuples(sharded_df)


def test_shards_sample_data_with_one_shuffle_and_no_python_udfs(spark, sample_dir):
    sharded_df = document_shards(spark, sample_dir)
    plan = get_executed_plan(sharded_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)

    rows = sharded_df.join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "full"
    ).collect()
    for row in rows:
        encoded = row.text.encode()
        assert (row.size, row.text_crc32) == (len(encoded) + 1, zlib.crc32(encoded))
    sizes = validate_and_get_shard_sizes(sharded_df, "size")
    assert all(
        abs(size - sum(sizes) / 16) <= max(row.size for row in rows) for size in sizes
    )
