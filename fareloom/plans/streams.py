"""Streaming jobs that update tables incrementally as responses, fares and pages arrive.

Each job processes the files that have arrived since its last run with the same `output_dir`, and
returns the output table. Late rows are never dropped, and results depend on neither arrival order
nor `files_per_batch`, which limits the micro-batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnull,
    stddev_samp,
    to_date,
    when,
)

from fareloom.functions.numbers import finite_or_null, is_finite
from fareloom.operators.columns import all_not_null
from fareloom.operators.distances import last_known_distances, with_saved_distance
from fareloom.operators.frequency import FREQUENCY_THRESHOLD
from fareloom.operators.tidy import tidy_columns, normalize_responses
from fareloom.schemas import TIDY_COLUMNS
from fareloom.sources.responses import parse_responses
from fareloom.sources.tables import read_table, stream_table
from fareloom.sources.workspace import resolve_output_dir
from fareloom.streaming.dedup import deduplicate_stream
from fareloom.streaming.sinks import append_to_table, upsert_to_table

# A fare is late if it is loaded more than this many calendar days after its quote date.
LATE_AFTER_DAYS = 7


def stream_ingest_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate and normalize incoming responses, and append their quotes to `streamed_fares`."""
    responses = stream_table(spark, data_dir, "fare_responses", files_per_batch)
    successful = responses.filter(col("http_code") == 200).select(
        "response_id", "http_code", "body"
    )
    fares = normalize_responses(
        parse_responses(deduplicate_stream(successful, ["response_id"]))
    )
    return append_to_table(
        fares, resolve_output_dir(spark, output_dir), "streamed_fares"
    )


def stream_distinct_fares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate incoming fares on the tidy columns and append them to `distinct_fares`."""
    fares = tidy_columns(stream_table(spark, data_dir, "fares", files_per_batch))
    distinct_fares = deduplicate_stream(fares.drop("fare_id"), TIDY_COLUMNS)
    return append_to_table(
        distinct_fares, resolve_output_dir(spark, output_dir), "distinct_fares"
    )


def stream_enrich_fares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich incoming fares with the saved distance, and return those that have one.

    All fares are written to `fares_with_distance`, under `outcome=enriched` or `outcome=set_aside`.
    Both are partitions of the same table, so they are committed atomically.
    """
    fares = tidy_columns(stream_table(spark, data_dir, "fares", files_per_batch))
    joined = with_saved_distance(
        fares, read_table(spark, data_dir, "airport_distances")
    )
    outcome = when(isnull("distance_km"), "set_aside").otherwise("enriched")
    saved_fares = append_to_table(
        joined.withColumn("outcome", outcome),
        resolve_output_dir(spark, output_dir),
        "fares_with_distance",
        partition_by=["outcome"],
    )
    return saved_fares.filter(col("outcome") == "enriched").drop("outcome")


def stream_carrier_price_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    bound: int = FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Upsert running price statistics per departing carrier into `carrier_price_stats`."""
    carrier_stats = (
        stream_table(spark, data_dir, "fares", files_per_batch)
        .select("carrier_departing", finite_or_null("min_price").alias("price"))
        .filter(all_not_null("carrier_departing"))
        .groupBy("carrier_departing")
        .agg(
            count("*").alias("fare_count"),
            (count("*") > bound).alias("is_frequent"),
            count("price").alias("price_count"),
            avg("price").alias("mean_price"),
            stddev_samp("price").alias("std_price"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
        )
    )
    target_dir = resolve_output_dir(spark, output_dir)
    return upsert_to_table(
        carrier_stats, ["carrier_departing"], target_dir, "carrier_price_stats"
    )


def stream_daily_country_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert price statistics per quote date and country into `daily_country_prices`.

    A late-arriving fare updates the row for its quote date and counts towards its `late_count`.
    """
    keys = ["quote_date", "country"]
    is_late = datediff(to_date("loaded_at"), "quote_date") > LATE_AFTER_DAYS
    daily_stats = (
        stream_table(spark, data_dir, "fares", files_per_batch)
        .filter(all_not_null(*keys))
        .filter(is_finite("min_price"))
        .groupBy(*keys)
        .agg(
            count("*").alias("price_count"),
            F.min("min_price").alias("lowest_price"),
            avg("min_price").alias("mean_price"),
            count_if(is_late).alias("late_count"),
        )
    )
    return upsert_to_table(
        daily_stats, keys, resolve_output_dir(spark, output_dir), "daily_country_prices"
    )


def stream_airport_distances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each airport's last known distance into `current_distances` as pages arrive."""
    pages = stream_table(spark, data_dir, "distance_pages", files_per_batch)
    distances = last_known_distances(pages).drop("fetched_at")
    target_dir = resolve_output_dir(spark, output_dir)
    return upsert_to_table(distances, ["iata_code"], target_dir, "current_distances")
