"""Batch and streaming readers for the input tables in a data directory.

A table is `<data_dir>/<name>.parquet`, a file or a directory. If it is missing, batch reads fall
back to a table saved there by an earlier job, so one job's `output_dir` can be the next one's input.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StringType

from fareloom.functions.dates import to_utc_ntz
from fareloom.operators.columns import require_columns
from fareloom.schemas import TABLE_SCHEMAS, build_struct_type
from fareloom.sources.fare_csv import CSV
from fareloom.sources.files import glob_paths
from fareloom.sources.saved import VersionedTable

# Alternative names under which jobs save a table: after ingestion, or filtering and enrichment.
_TABLE_ALIASES = {"fares": ["tidy_fares"], "enriched_fares": ["filtered_fares"]}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raise if its files are missing a column."""
    path = posixpath.join(data_dir, f"{name}.parquet")
    if not glob_paths(spark, data_dir, f"{name}.parquet"):
        candidates = (
            VersionedTable(spark, data_dir, alias)
            for alias in (name, *_TABLE_ALIASES.get(name, ()))
        )
        path = next(filter(None, (table.current_path() for table in candidates)), path)
        if glob_paths(spark, path, "*.csv"):
            return _read_saved_csv(spark, path, name)
    require_columns(spark.read.parquet(path), TABLE_SCHEMAS[name].names)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    Raise if the files already in its directory are missing a column.
    """
    if glob_paths(spark, data_dir, f"{name}.parquet/*.parquet"):
        read_table(spark, data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal source path must be a directory; a single-name glob can also match a file.
    return reader.parquet(posixpath.join(data_dir, f"{{{name}.parquet}}"))


def _read_saved_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a saved CSV table. If absent, `fare_id` is generated and `loaded_at` is the file mtime."""
    types = {field.name: field.dataType for field in TABLE_SCHEMAS[name]}
    header = spark.read.options(**CSV.read_options).csv(path).columns
    schema = build_struct_type(
        **{column: types.get(column, StringType()) for column in header}
    )
    defaults = {
        "loaded_at": to_utc_ntz("_metadata.file_modification_time"),
        "fare_id": monotonically_increasing_id(),
    }
    df = spark.read.options(**CSV.read_options).schema(schema).csv(path)
    df = df.withColumns(
        {column: expr for column, expr in defaults.items() if column not in header}
    )
    return require_columns(df, types).select(*types)
