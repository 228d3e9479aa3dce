"""Column selection, transformation and union helpers that raise where Spark fails silently."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from fareloom.functions.numbers import nan_to_null


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return `df` unchanged, or raise a ValueError listing all missing columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}.")
    return df


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain `substring` (case-sensitive)."""
    return [name for name in df.columns if substring in name]


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def map_columns(
    df: DataFrame, names: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Replace each named column with the result of applying `func` to it."""
    return df.withColumns({name: func(col(name)) for name in names})


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, raise if a column is missing."""
    return require_columns(df, names).drop(*names)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns. Unlike `DataFrame.withColumnsRenamed`, raise if a column is missing."""
    return require_columns(df, new_names).withColumnsRenamed(dict(new_names))


def nans_to_nulls(df: DataFrame) -> DataFrame:
    return map_columns(df, columns_of_type(df, DoubleType, FloatType), nan_to_null)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Like `union_by_name`, with a leading `label_column` that identifies each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def explode_variants(
    label_column: str, variants: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator column that emits one row per variant, with its label and named values."""
    structs = [
        F.struct(
            lit(variant).alias(label_column),
            *(v.alias(name) for name, v in values.items()),
        )
        for variant, values in variants.items()
    ]
    return inline(array(*structs))


def structs_to_rows(df: DataFrame, label_column: str) -> DataFrame:
    """Unpivot and flatten same-schema struct columns, storing their names in `label_column`."""
    return df.unpivot([], df.columns, label_column, "_fields").select(
        label_column, "_fields.*"
    )


def all_of(*conditions: Column) -> Column:
    return reduce(operator.and_, conditions)


def all_not_null(*names: str) -> Column:
    """True where all named columns are non-null. Unlike `dropna`, this pushes down to Parquet."""
    return all_of(*map(isnotnull, names))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
