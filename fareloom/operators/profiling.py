"""Column profiling: data types, missing values, distinct counts and most frequent values.

Each profile covers all columns of the input DataFrame in a single scan. Only nulls count as
missing; see `columns.nans_to_nulls` for tables that also use NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    length,
    lit,
    struct,
    translate,
    try_divide,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StructField,
)

from fareloom.operators.columns import literal_table, union_by_name, structs_to_rows

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_BITS = 14


def column_types(df: DataFrame) -> DataFrame:
    """Return the `column_name`, 1-based `column_position` and `data_type` of each column."""
    return literal_table(
        df.sparkSession,
        [
            (name, position, data_type)
            for position, (name, data_type) in enumerate(df.dtypes, 1)
        ],
        "column_name string, column_position int, data_type string",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type and exact null and distinct counts, with the table's shape."""
    cells = [
        _to_common_type(field, position) for position, field in enumerate(df.schema, 1)
    ]
    grouped = df.select(inline(array(*cells))).groupBy(
        "column_position", "number", "text"
    )
    is_null = col("number").isNull() & col("text").isNull()
    row_count = coalesce(F.sum("count"), lit(0))
    null_count = coalesce(F.sum(when(is_null, col("count"))), lit(0))
    counts = (
        union_by_name([grouped.count(), column_types(df).select("column_position")])
        .groupBy("column_position")
        .agg(
            row_count.alias("row_count"),
            lit(len(cells)).alias("column_count"),
            null_count.alias("null_count"),
            (null_count > 0).alias("has_null"),
            try_divide(null_count, row_count).alias("null_share"),
            count_if(~is_null).alias("distinct_count"),
        )
    )
    profile = counts.join(column_types(df), "column_position")
    return profile.select(
        "column_name", "column_position", "data_type", *counts.columns[1:]
    )


def describe_text(df: DataFrame) -> DataFrame:
    """Return each text column's non-null count, distinct count and mode (smallest on ties)."""
    values = df.unpivot([], df.columns, "column_name", "value").dropna()
    counts = values.groupBy("column_name", "value").count()
    sort_key = when(col("value").isNotNull(), struct(-col("count"), "value"))
    return (
        union_by_name([counts, column_types(df).select("column_name")])
        .groupBy("column_name")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("value_count"),
            count("value").alias("distinct_count"),
            F.min(sort_key)["value"].alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )


def estimate_distinct(df: DataFrame, whole_row_name: str) -> DataFrame:
    """Return the exact `value_count` and a `distinct_estimate` per column and for whole rows."""
    hashes = {name: when(col(name).isNotNull(), xxhash64(name)) for name in df.columns}
    # xxhash64 skips nulls, so include the null pattern to capture their positions.
    hashes[whole_row_name] = xxhash64(_null_pattern(df), *df.columns)
    summaries = df.select(*(hashed.alias(name) for name, hashed in hashes.items())).agg(
        *(
            struct(
                count(name).alias("value_count"),
                hll_sketch_estimate(hll_sketch_agg(name, _BITS)).alias(
                    "distinct_estimate"
                ),
            ).alias(name)
            for name in hashes
        )
    )
    return structs_to_rows(summaries, "column_name")


def count_null_patterns(df: DataFrame) -> DataFrame:
    """Count rows per null pattern, encoded as one digit per column (1 for null, 0 otherwise)."""
    patterns = df.groupBy(_null_pattern(df).alias("null_pattern")).count()
    total = patterns.select(F.sum("count")).scalar()
    return patterns.select(
        "null_pattern",
        length(translate("null_pattern", "0", "")).alias("missing_count"),
        col("count").alias("row_count"),
        (col("count") / total).alias("row_share"),
    )


def incomplete_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Return the id, `missing_columns` and `missing_count` of each row that contains a null."""
    null_checks = {name: col(name).isNull() for name in df.columns if name != id_column}
    names = concat_ws(
        ",", *(when(is_null, name) for name, is_null in null_checks.items())
    )
    null_count = sum(is_null.cast("int") for is_null in null_checks.values())
    return df.filter(null_count > 0).select(
        id_column, names.alias("missing_columns"), null_count.alias("missing_count")
    )


def _null_pattern(df: DataFrame) -> Column:
    return concat(*(when(isnull(name), "1").otherwise("0") for name in df.columns))


def _to_common_type(field: StructField, position: int) -> Column:
    """Wrap a column in a common struct type, avoiding a string cast for numbers and dates."""
    value = col(field.name)
    number = text = lit(None)
    match field.dataType:
        case DateType():
            number = unix_date(value)
        case DoubleType() | IntegerType() | BooleanType():
            number = value
        case _:
            text = value
    return struct(
        lit(position).alias("column_position"),
        number.cast("double").alias("number"),
        text.cast("string").alias("text"),
    )
