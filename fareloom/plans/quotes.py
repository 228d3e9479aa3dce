"""Clean flattened raw quotes and validate the assumptions made when normalizing them.

A raw quote may have been ingested more than once. Each job projects quotes down to the few numeric
columns it needs before deduplicating, to avoid shuffling strings and arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
)

from fareloom.functions.keys import joined_digits, only_element
from fareloom.functions.numbers import is_positive
from fareloom.operators.columns import (
    all_of,
    all_not_null,
    explode_variants,
    union_with_label,
)
from fareloom.operators.lookup import join_lookup
from fareloom.operators.tidy import (
    CARRIER_COLUMNS,
    DATE_COLUMNS,
    QUOTE_KEY,
    deduplicate_places,
    normalize_quotes,
    with_carrier_keys,
    with_carrier_names,
    with_dates,
)
from fareloom.sources.tables import read_table


def clean_quote_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each quote's date strings; `bad_date_count` counts unparseable non-null values."""
    quotes = read_table(spark, data_dir, "raw_quotes")
    parsed_quotes = with_dates(
        quotes.withColumn("text_count", _count_non_null(*DATE_COLUMNS))
    )
    date_columns = DATE_COLUMNS.values()
    invalid_count = col("text_count") - _count_non_null(*date_columns)
    return parsed_quotes.select(
        *QUOTE_KEY, *date_columns, invalid_count.alias("bad_date_count")
    ).distinct()


def carrier_list_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive two join keys from each leg's carrier IDs.

    The strict key requires exactly one ID. The legacy key concatenates the digits of all IDs, as
    older archives did.
    """
    join_keys = [
        key_fn(f"{leg}_carrier_ids").alias(f"{leg}_{suffix}")
        for leg in CARRIER_COLUMNS
        for suffix, key_fn in (("key", only_element), ("joined_key", joined_digits))
    ]
    return (
        read_table(spark, data_dir, "raw_quotes")
        .select(*QUOTE_KEY, *join_keys)
        .distinct()
    )


def join_quote_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join quotes to places to add the destination's city, country and airport code."""
    quotes = read_table(spark, data_dir, "raw_quotes")
    destinations = quotes.select(
        *QUOTE_KEY, col("outbound_destination_id").alias("place_id")
    )
    places = deduplicate_places(read_table(spark, data_dir, "places"))
    place_lookup = places.withColumn("is_matched", lit(True))
    joined = join_lookup(destinations.distinct(), place_lookup, ["place_id"], "left")
    return joined.select(*QUOTE_KEY, *place_lookup.columns).fillna(
        {"is_matched": False}
    )


def join_quote_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each quote's carrier names and flag whether both legs use the same carrier."""
    quotes = with_carrier_keys(read_table(spark, data_dir, "raw_quotes"))
    carrier_keys = quotes.select(*QUOTE_KEY, "outbound_key", "inbound_key").distinct()
    return with_carrier_names(
        carrier_keys, read_table(spark, data_dir, "carriers")
    ).select(
        *QUOTE_KEY,
        *CARRIER_COLUMNS.values(),
        (col("outbound_key") == col("inbound_key")).alias("is_same_carrier"),
    )


def tidy_raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tidy fare table from the raw quotes and the place and carrier dimensions."""
    return normalize_quotes(
        read_table(spark, data_dir, "raw_quotes"),
        read_table(spark, data_dir, "places"),
        read_table(spark, data_dir, "carriers"),
    )


def validate_quote_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quotes and searches that violate each normalization assumption.

    Normalization keeps one destination and one carrier per leg, which is only valid if the inbound
    leg reverses the outbound leg and each has a single carrier. A check fails if any of its inputs
    is null.
    """
    checks = {
        "same_destination": col("outbound_destination_id") == col("inbound_origin_id"),
        "same_home": col("outbound_origin_id") == col("inbound_destination_id"),
        "single_carriers": isnotnull("outbound_key") & isnotnull("inbound_key"),
        "readable_dates": all_of(*map(isnotnull, DATE_COLUMNS.values())),
        "return_not_earlier": col("inbound_date") >= col("outbound_date"),
        "positive_price": is_positive("min_price"),
    }
    quotes = with_carrier_keys(with_dates(read_table(spark, data_dir, "raw_quotes")))
    failure_flags = [
        (~condition.eqNullSafe(True)).alias(name) for name, condition in checks.items()
    ]
    counts_by_search = (
        quotes.select(*QUOTE_KEY, *failure_flags)
        .distinct()
        .groupBy("search_id")
        .agg(
            count("*").alias("quote_count"),
            *(count_if(name).alias(name) for name in checks),
        )
    )
    totals = counts_by_search.agg(
        *(F.sum(name).alias(name) for name in ("quote_count", *checks)),
        *(count_if(col(name) > 0).alias(f"{name}_searches") for name in checks),
    )
    metrics_by_check = {
        name: {
            "quote_count": col("quote_count"),
            "failed_count": col(name),
            "failed_search_count": col(f"{name}_searches"),
        }
        for name in checks
    }
    return totals.fillna(0).select(explode_variants("check_name", metrics_by_check))


def unresolved_quote_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return place and carrier IDs missing from the dimensions, with quote and search counts."""
    place_ids = (
        read_table(spark, data_dir, "places").select("place_id").toDF("missing_id")
    )
    carrier_ids = (
        read_table(spark, data_dir, "carriers").select("carrier_id").toDF("missing_id")
    )
    dimension_ids = {
        "destination": place_ids,
        "outbound_carrier": carrier_ids,
        "inbound_carrier": carrier_ids,
    }
    foreign_keys = {
        "destination": {"ids": array("outbound_destination_id")},
        "outbound_carrier": {"ids": col("outbound_carrier_ids")},
        "inbound_carrier": {"ids": col("inbound_carrier_ids")},
    }
    referenced_ids = (
        read_table(spark, data_dir, "raw_quotes")
        .select(*QUOTE_KEY, explode_variants("id_role", foreign_keys))
        .select(*QUOTE_KEY, "id_role", explode("ids").alias("missing_id"))
        .filter(all_not_null("missing_id"))
    )
    return (
        join_lookup(
            referenced_ids,
            union_with_label(dimension_ids, "id_role"),
            ["id_role", "missing_id"],
            "left_anti",
        )
        .groupBy("id_role", "missing_id", "search_id")
        .agg(count_distinct("quote_id").alias("quotes"))
        .groupBy("id_role", "missing_id")
        .agg(F.sum("quotes").alias("quote_count"), count("*").alias("search_count"))
    )


def _count_non_null(*names: str) -> Column:
    return sum(isnotnull(name).cast("int") for name in names)
