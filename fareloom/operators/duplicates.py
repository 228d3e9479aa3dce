"""Duplicate row detection. All comparisons are null-safe (null equals null)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from fareloom.operators.lookup import join_lookup


def count_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary counting duplicate rows and duplicate groups over `columns`."""
    counts = df.groupBy(*columns).agg(count("*").alias("_copies"))
    row_count = coalesce(F.sum("_copies"), lit(0))
    return counts.agg(
        row_count.alias("row_count"),
        count("*").alias("distinct_count"),
        (row_count - count("*")).alias("duplicate_count"),
        (row_count > count("*")).alias("has_duplicates"),
        count_if(col("_copies") > 1).alias("repeated_content_count"),
        coalesce(F.max("_copies"), lit(0)).alias("max_copies"),
    )


def find_duplicate_rows(
    df: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return the id, `first_id` and `copies` of each row that duplicates one with a smaller id.

    A window partitioned by `columns` would send all copies of a row to one task. To avoid that
    skew, count with map-side partial aggregation and join back only the duplicate groups.
    """
    # Wrap the columns in a struct to make the join null-safe.
    join_key = struct(*columns).alias("_content")
    duplicate_groups = (
        df.groupBy(*columns)
        .agg(F.min(id_column).alias("first_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .select(join_key, "first_id", "copies")
    )
    matched = join_lookup(
        df.select(id_column, join_key), duplicate_groups, ["_content"]
    )
    return matched.filter(col(id_column) != col("first_id")).drop("_content")
