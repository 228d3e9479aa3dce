"""Fare archive jobs: load, export, union, filter and upsert fare tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    now,
    nullif,
    sort_array,
    to_date,
    when,
)
from pyspark.sql.types import StringType

from fareloom.functions.dates import to_utc_ntz
from fareloom.functions.text import has_non_ascii
from fareloom.operators.columns import (
    columns_of_type,
    map_columns,
    nans_to_nulls,
    union_with_label,
)
from fareloom.operators.frequency import FILTER_KEYS, FREQUENCY_THRESHOLD, keep_frequent
from fareloom.operators.merges import current_fares, merge_fares
from fareloom.operators.parallelism import ensure_min_partitions
from fareloom.operators.tidy import (
    ASCII_FOLDED_COLUMNS,
    fold_names_to_ascii,
    tidy_columns,
)
from fareloom.schemas import TIDY_COLUMNS
from fareloom.sources.fare_csv import CSV, parse_csv_lines, read_csv_lines
from fareloom.sources.saved import VersionedTable
from fareloom.sources.tables import read_table
from fareloom.sources.workspace import checkpoint, resolve_output_dir

# Fares loaded before this UTC timestamp backfill the first version of `latest_fares`.
BACKFILL_END = datetime(2020, 5, 1)


def load_fare_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse stored fare CSV lines into typed columns with an `is_valid` flag.

    Headers (first lines) and empty lines are skipped. Valid rows are written to `loaded_fares`,
    and invalid lines to `malformed_lines` with their file name and line number.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    lines = ensure_min_partitions(read_table(spark, data_dir, "fare_csv_lines"))
    records = parse_csv_lines(
        lines.filter((F.col("line_number") != 1) & (F.col("line_text") != ""))
    )
    is_malformed = ~F.col("is_valid")
    records = checkpoint(
        records.withColumn("line_text", when(is_malformed, F.col("line_text")))
    )

    valid = records.filter("is_valid").select("line_id", *TIDY_COLUMNS)
    malformed = records.filter(is_malformed).select(*lines.columns)
    VersionedTable(spark, target_dir, "loaded_fares").replace(valid)
    VersionedTable(spark, target_dir, "malformed_lines").replace(malformed)
    return records.select("line_id", "is_valid", *TIDY_COLUMNS)


def import_fare_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    line_end: str = "\n",
) -> DataFrame:
    """Load a directory of fare CSV files into `fares` and return per-file load statistics.

    Headers (first lines) and empty lines are skipped. Invalid lines are written to
    `rejected_lines` with their file name and line number. `output_dir` can then be used as the
    `data_dir` of any fare reporting job.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    lines = parse_csv_lines(read_csv_lines(spark, data_dir, line_end))
    is_record = (F.col("line_number") != 1) & (F.col("line_text") != "")
    is_valid = F.col("is_valid")
    text = F.col("line_text")
    updates = {
        "is_valid": is_record & is_valid,
        "line_text": when(is_record & ~is_valid, text),
    }
    lines = checkpoint(lines.withColumns(updates))

    fare_id = F.col("line_id").alias("fare_id")
    loaded_at = to_utc_ntz(now()).alias("loaded_at")
    fares = lines.filter(is_valid).select(fare_id, *TIDY_COLUMNS, loaded_at)
    rejected = lines.filter(text.isNotNull()).select(
        "file_name", "line_number", "line_text"
    )
    VersionedTable(spark, target_dir, "fares").replace(fares)
    VersionedTable(spark, target_dir, "rejected_lines").replace(rejected)
    rejected_line_numbers = collect_list(when(text.isNotNull(), F.col("line_number")))
    return lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(is_valid).alias("loaded_count"),
        sort_array(rejected_line_numbers).alias("rejected_lines"),
        avg(when(is_valid, F.col("min_price"))).alias("mean_price"),
        F.max(when(is_valid, F.col("quote_date"))).alias("latest_quote_date"),
    )


def export_fares_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fares to the CSV table `fares` and return the data read back from it.

    Many CSV readers cannot distinguish empty strings from nulls, so both are written as an empty
    field. All other values round-trip exactly.
    """
    fares = ensure_min_partitions(tidy_columns(read_table(spark, data_dir, "fares")))
    string_cols = columns_of_type(fares, StringType)
    exported = map_columns(fares, string_cols, lambda col: nullif(col, lit("")))
    return VersionedTable(
        spark, resolve_output_dir(spark, output_dir), "fares", CSV
    ).replace(exported)


def union_fare_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union `fares` and `enriched_fares` by column name, filling missing columns with null."""
    archives = {
        name: read_table(spark, data_dir, name) for name in ("fares", "enriched_fares")
    }
    return nans_to_nulls(union_with_label(archives, "source_table")).select(
        "source_table",
        "fare_id",
        *TIDY_COLUMNS,
        "distance_km",
        to_date("loaded_at").alias("loaded_date"),
    )


def fold_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each fare's city and country to ASCII so accented and unaccented spellings match."""
    is_changed = greatest(lit(False), *map(has_non_ascii, ASCII_FOLDED_COLUMNS))
    fares = read_table(spark, data_dir, "fares")
    return fold_names_to_ascii(
        fares.select("fare_id", *ASCII_FOLDED_COLUMNS, is_changed.alias("is_changed"))
    )


def filter_frequent_fares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bound: int = FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Filter fares to frequent countries, then to frequent departing carriers.

    Rare countries and carriers have too few prices for comparison or model training. The result is
    written to the CSV table `filtered_fares`.
    """
    fares = tidy_columns(read_table(spark, data_dir, "fares"))
    filtered = keep_frequent(fares, FILTER_KEYS, bound)
    VersionedTable(
        spark, resolve_output_dir(spark, output_dir), "filtered_fares", CSV
    ).replace(filtered)
    return filtered


def upsert_latest_fares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_from: datetime = BACKFILL_END,
) -> DataFrame:
    """Upsert the fares loaded since `loaded_from` into `latest_fares`.

    The table holds the latest price per itinerary. If it does not exist, it is first backfilled
    from the fares loaded earlier. A late-arriving fare never overwrites one with a newer quote date.
    """
    fares = read_table(spark, data_dir, "fares")
    is_new = F.col("loaded_at") >= lit(loaded_from.isoformat()).cast("timestamp_ntz")
    table = VersionedTable(spark, resolve_output_dir(spark, output_dir), "latest_fares")
    existing = (
        table.read()
        if table.exists()
        else table.replace(current_fares(fares.filter(~is_new)))
    )
    return table.replace(merge_fares(existing, fares.filter(is_new)))
