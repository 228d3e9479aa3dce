"""Ranking operators: top-k, row numbering, and the latest row per key."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, spark_partition_id, struct

from fareloom import limits
from fareloom.operators.lookup import join_lookup, measure
from fareloom.sources.workspace import checkpoint


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top k rows by `order_by`, with a 1-based rank in a leading `place` column.

    Each task keeps its local top k, which avoids a full sort and shuffle.
    """
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def number_rows(
    df: DataFrame, orderings: Mapping[str, Sequence[Column]], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number column for each entry in `orderings`, partitioned by `within`.

    Inputs of up to `limits.SORT_ROWS` rows use a plain window. Larger inputs are range-partitioned
    and numbered in parallel.
    """
    measured = measure(df)
    num_partitions = math.ceil(
        measured.row_count / limits.SORT_ROWS.of(df.sparkSession)
    )
    numbered = measured.table
    for name, order_by in orderings.items():
        if num_partitions <= 1:
            window = Window.partitionBy(*within).orderBy(*order_by)
            numbered = numbered.withColumn(name, F.row_number().over(window))
        else:
            numbered = _number_by_range(
                numbered, name, order_by, within, num_partitions
            )
    return numbered


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest `order_by` per key, plus aggregates over that key's rows.

    Uses an aggregation rather than a window, so hot keys are reduced map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(latest, *extra_aggs)
        .select(*keys, "_latest.*", *aggregates)
    )


def _number_by_range(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column],
    within: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give both uses below the same partitioning.
    partitioned = df.repartitionByRange(num_partitions, *within, *order_by)
    partitioned = checkpoint(partitioned.withColumn("_range", spark_partition_id()))
    group_keys = [*within, "_range"]

    running_count = F.sum("count").over(Window.partitionBy(*within).orderBy("_range"))
    counts = partitioned.groupBy(*group_keys).count()
    offsets = counts.select(
        *group_keys, (running_count - col("count")).alias("_offset")
    )

    local_row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(*order_by)
    )
    row_number = (col("_offset") + local_row_number).cast("int")
    return join_lookup(partitioned, offsets, group_keys).select(
        *df.columns, row_number.alias(name)
    )
