"""Data profiling for the fare table: shape, nulls, duplicates, spellings and rare values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    when,
)
from pyspark.sql.types import DoubleType, StringType

from fareloom.functions.text import ascii_fold, has_non_ascii
from fareloom.operators import profiling
from fareloom.operators.columns import (
    columns_of_type,
    literal_table,
    explode_variants,
    union_with_label,
)
from fareloom.operators.duplicates import count_duplicates, find_duplicate_rows
from fareloom.operators.frequency import (
    FILTER_KEYS,
    FREQUENCY_THRESHOLD,
    counts_among_frequent,
    count_filters_passed,
    heavy_hitters,
    value_counts,
)
from fareloom.operators.lookup import measure
from fareloom.operators.quantiles import summarize
from fareloom.operators.ranking import top_k
from fareloom.operators.tidy import tidy_columns
from fareloom.schemas import TIDY_COLUMNS
from fareloom.sources.tables import read_table


def preview_fares(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first `count` fares by `fare_id` as a preview of the table."""
    return top_k(_read_fares(spark, data_dir), [asc("fare_id")], count)


def profile_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare table's shape and each tidy column's type, null count and distinct count."""
    return profiling.profile_columns(_read_fares(spark, data_dir).select(*TIDY_COLUMNS))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per tidy column and for whole rows, without shuffling the values."""
    return profiling.estimate_distinct(
        _read_fares(spark, data_dir).select(*TIDY_COLUMNS), "all_columns"
    )


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices and distances: count, mean, stddev, min, max and exact quartiles."""
    keys = ["source_table", "column_name"]
    numeric_columns, values_by_table = [], {}
    for table_name in ("fares", "enriched_fares"):
        df = read_table(spark, data_dir, table_name)
        measures = columns_of_type(df, DoubleType)
        values_by_table[table_name] = df.unpivot([], measures, "column_name", "value")
        numeric_columns += [(table_name, column) for column in measures]

    stat_columns = ["value_count", "mean_value", "std_value"]
    quartiles = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
    summary = summarize(
        union_with_label(values_by_table, "source_table"), keys, "value", quartiles
    )
    return (
        literal_table(spark, numeric_columns, "source_table string, column_name string")
        .join(summary, keys, "left")
        .select(*keys, *stat_columns, "min_value", *quartiles, "max_value")
        .fillna({"value_count": 0})
    )


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each string column: non-null count, distinct count and most frequent value."""
    fares = _read_fares(spark, data_dir)
    return profiling.describe_text(fares.select(*columns_of_type(fares, StringType)))


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by null pattern across the tidy columns, for a missing-value matrix."""
    return profiling.count_null_patterns(
        _read_fares(spark, data_dir).select(*TIDY_COLUMNS)
    )


def incomplete_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fares that have missing values, with the names of their null columns."""
    return profiling.incomplete_rows(_read_fares(spark, data_dir), "fare_id")


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the fare table contains duplicates, and how many."""
    return count_duplicates(_read_fares(spark, data_dir), TIDY_COLUMNS)


def flag_duplicate_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fares that duplicate an earlier fare. Removing them deduplicates the table."""
    duplicates = find_duplicate_rows(
        _read_fares(spark, data_dir), TIDY_COLUMNS, "fare_id"
    )
    return duplicates.withColumnRenamed("first_id", "first_fare_id")


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct city names, including null, to find those that need ASCII folding."""
    return (
        _read_fares(spark, data_dir)
        .groupBy("city_name")
        .agg(
            F.count("*").alias("fare_count"),
            has_non_ascii("city_name").alias("has_non_ascii"),
            count_distinct("iata_code").alias("airport_count"),
        )
    )


def city_fare_lookup(
    spark: SparkSession, data_dir: str, city: str = "Telore"
) -> DataFrame:
    """Count fares whose ASCII-folded city name equals `city`, and rank the city by fare count."""
    spelling_counts = value_counts(_read_fares(spark, data_dir), "city_name")
    normalized_counts = spelling_counts.groupBy(
        ascii_fold("city_name").alias("city_name")
    ).agg(F.sum("row_count").alias("fares"), F.count("*").alias("spellings"))
    is_target_city = col("city_name") == city
    cities = measure(
        normalized_counts, sought_fares=F.max(when(is_target_city, col("fares")))
    )
    fare_count = lit(cities.statistics["sought_fares"]).cast("long")
    return cities.table.agg(
        lit(city).alias("city_name"),
        fare_count.alias("fare_count"),
        F.max(when(is_target_city, col("spellings"))).alias("spelling_count"),
        (count_if(col("fares") > fare_count) + 1).cast("int").alias("count_rank"),
    ).dropna()


def rarest_countries(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    bound: int = FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Return the countries with the fewest fares, to show what the frequency filter will drop."""
    return _rank_least_frequent(
        value_counts(_read_fares(spark, data_dir), "country"), "country", count, bound
    )


def rarest_carriers(
    spark: SparkSession, data_dir: str, count: int = 5, bound: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Return the departing carriers with the fewest fares after the country frequency filter."""
    carrier_counts = counts_among_frequent(
        _read_fares(spark, data_dir), "country", "carrier_departing", bound
    )
    return _rank_least_frequent(
        carrier_counts.dropna(), "carrier_departing", count, bound
    )


def distinct_carrier_count(
    spark: SparkSession, data_dir: str, bound: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Count distinct departing carriers for frequent countries, excluding and including null."""
    carrier_counts = counts_among_frequent(
        _read_fares(spark, data_dir), "country", "carrier_departing", bound
    )
    return carrier_counts.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("fare_count"),
        F.count("carrier_departing").alias("named_carrier_count"),
        F.count("*").alias("carrier_count"),
    )


def filter_funnel(
    spark: SparkSession, data_dir: str, bound: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Count the fares retained and dropped by the country filter and then the carrier filter."""
    stage_names = ("all", "frequent_country", "frequent_carrier")
    stages = {
        name: {"stage_number": lit(number)}
        for number, name in enumerate(stage_names, 1)
    }
    pair_counts = count_filters_passed(_read_fares(spark, data_dir), FILTER_KEYS, bound)
    # Add a zero-count placeholder row so every stage is reported even if the table is empty.
    pair_counts = pair_counts.unionByName(
        literal_table(spark, [(0,)], "row_count bigint"), True
    )

    is_retained = col("passed") >= col("stage_number") - 1
    is_dropped = col("passed") == col("stage_number") - 2
    return (
        pair_counts.select("*", explode_variants("stage_name", stages))
        .groupBy("stage_number", "stage_name")
        .agg(
            F.sum(when(is_retained, col("row_count")).otherwise(0)).alias("row_count"),
            lit(len(TIDY_COLUMNS)).alias("column_count"),
            F.sum(when(is_dropped, col("row_count")).otherwise(0)).alias(
                "dropped_count"
            ),
            count_distinct(when(is_retained, col("country"))).alias("country_count"),
            count_distinct(when(is_retained, col("carrier_departing"))).alias(
                "carrier_count"
            ),
        )
    )


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the (airport, departing carrier) pairs that account for more than `share` of fares.

    Route cardinality is low enough to count exactly in a single scan, which a sketch would also
    need, so `count_estimate` is exact.
    """
    routes = heavy_hitters(
        _read_fares(spark, data_dir), ["iata_code", "carrier_departing"], share
    )
    return routes.withColumnRenamed("row_count", "count_estimate")


def _read_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return tidy_columns(read_table(spark, data_dir, "fares"))


def _rank_least_frequent(
    counts: DataFrame, key: str, count: int, bound: int
) -> DataFrame:
    return top_k(counts, [asc("row_count"), asc(key)], count).select(
        "place",
        key,
        col("row_count").alias("fare_count"),
        (col("row_count") > bound).alias("is_frequent"),
    )
