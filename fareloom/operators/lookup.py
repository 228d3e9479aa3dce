"""Joins between a large table and a lookup whose size is unknown until it is computed.

Spark estimates an aggregate's size from its input, so it would shuffle the whole large table
before finding that the lookup has only a hundred rows. Materializing and measuring the lookup
first avoids the shuffle when it is small, and an oversized broadcast when it is not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from fareloom import limits
from fareloom.operators.columns import columns_of_type
from fareloom.sources.workspace import checkpoint

_BYTES_PER_FIELD = 16

# Rows sampled for hot key detection, per task's worth of input (`limits.SORT_ROWS` rows).
_SAMPLE_ROWS_PER_TASK = 100
# Maximum number of hot keys to broadcast. Any key past the limit has under 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000
# Number of salt values per key in a streaming join, to spread its rows across tasks.
_STREAM_SALTS = 16


@dataclass(frozen=True)
class CheckpointedTable:
    """A checkpointed table with its row count, estimated size and any additional statistics."""

    table: DataFrame
    row_count: int
    byte_count: int
    statistics: Mapping[str, Any]

    def part(self, condition: Column, *columns: Column | str) -> CheckpointedTable:
        """Filter and project the table, keeping the original row count and size as upper bounds."""
        return replace(self, table=self.table.filter(condition).select(*columns))

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `df` to this table with an inner, left, semi or anti join.

        The table is broadcast if it fits within `limits.BROADCAST_BYTES`. Otherwise both sides are
        shuffled, and hot keys are salted to spread their rows across tasks.
        """
        if self.byte_count <= limits.BROADCAST_BYTES.of(df.sparkSession):
            return df.join(broadcast(self.table), list(keys), how)
        if df.isStreaming:
            return _salted_stream_join(df, self.table, keys, how)
        return _salted_join(df, self.table, keys, how)


def measure(df: DataFrame, **statistics: Column) -> CheckpointedTable:
    """Checkpoint `df`, collecting its row count, size and the given aggregates in the same pass."""
    observation = Observation()
    observed = df.observe(
        observation,
        count("*").alias("_rows"),
        F.sum(_row_bytes(df)).alias("_bytes"),
        *(aggregate.alias(name) for name, aggregate in statistics.items()),
    )
    table = checkpoint(observed)
    metrics = observation.get
    return CheckpointedTable(
        table, metrics.pop("_rows"), metrics.pop("_bytes") or 0, metrics
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Checkpoint and measure `lookup`, then join `df` to it; see `CheckpointedTable.join_to`."""
    return measure(lookup).join_to(df, keys, how)


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a shuffle join, giving each key one salt value per task's worth of its rows.

    Adaptive query execution alone is not enough: it detects skew by bytes, and duplicate rows
    compress so well that a third of the table can look like a normal partition. Sampling only
    affects how rows are partitioned; every row is still joined exactly once.
    """
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    sample_fraction = min(
        1.0, _SAMPLE_ROWS_PER_TASK / limits.SORT_ROWS.of(df.sparkSession)
    )
    hot_keys = checkpoint(
        df.select(key_hash.alias("_hash"))
        .sample(sample_fraction, seed=0)
        .groupBy("_hash")
        .agg(ceil(count("*") / _SAMPLE_ROWS_PER_TASK).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn("_hash", key_hash).join(
            broadcast(hot_keys), "_hash", "left"
        )
        return joined.select("_hash", *side.columns, salt.alias("_salt"))

    # Salt by partition id: unlike row values, it can separate duplicates, and is stable on retry.
    num_salts = coalesce("_salts", lit(1))
    salted = add_salt(df, spark_partition_id() % num_salts)
    replicated = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    # Put the hash first so the sort rarely has to compare the join keys themselves.
    return salted.join(replicated.hint("merge"), ["_hash", "_salt", *keys], how).drop(
        "_hash", "_salt"
    )


def _salted_stream_join(
    stream: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a shuffle join salting every key, as a stream's hot keys are not known in advance."""
    salted = stream.withColumn("_salt", spark_partition_id() % _STREAM_SALTS)
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(_STREAM_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), ["_salt", *keys], how).drop("_salt")


def _row_bytes(df: DataFrame) -> Column:
    flat = [col(name) for name in columns_of_type(df, StringType, BinaryType)]
    nested = [
        to_json(name) for name in columns_of_type(df, ArrayType, MapType, StructType)
    ]
    lengths = (coalesce(octet_length(value), lit(0)) for value in flat + nested)
    return sum(lengths, lit(_BYTES_PER_FIELD * len(df.columns)).cast("long"))
