"""Column helpers for operators that pass through arbitrary input columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct, transform, xxhash64

from fareloom.operators.lookup import CheckpointedTable

DIGEST_COLUMNS = ("digest_high", "digest_low")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without re-evaluating `value` for each element of an inner loop."""
    return transform(array(value), func)[0]


def digest(value: Column) -> list[Column]:
    """Return a 128-bit hash as `digest_high` and `digest_low`.

    A 64-bit hash would produce collisions in a large corpus.
    """
    return [
        xxhash64(value).alias("digest_high"),
        xxhash64(lit(1), value).alias("digest_low"),
    ]


def pack_and_join(
    df: DataFrame, lookup: CheckpointedTable, how: str, **keys: Column
) -> DataFrame:
    """Join on computed keys, nesting input columns in a `row` struct to avoid name collisions."""
    key_columns = [key.alias(name) for name, key in keys.items()]
    return lookup.join_to(
        df.select(struct("*").alias("row"), *key_columns), list(keys), how
    )


def unpack(packed_df: DataFrame, **updates: Column) -> DataFrame:
    """Flatten the `row` struct, adding or replacing the columns given in `updates`."""
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")
