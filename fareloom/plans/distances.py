"""Distance jobs: parse fetched pages, maintain the lookup table, and analyze price vs. distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    lit,
    ln,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from fareloom.functions.numbers import finite_or_null, is_positive
from fareloom.functions.urls import page_url
from fareloom.operators.columns import (
    literal_table,
    all_not_null,
    explode_variants,
    union_by_name,
    structs_to_rows,
)
from fareloom.operators.distances import (
    destination_distances,
    with_page_distance,
    with_saved_distance,
)
from fareloom.operators.frequency import (
    FILTER_KEYS,
    FREQUENCY_THRESHOLD,
    keep_frequent,
    value_counts,
)
from fareloom.operators.histogram import Axis, density, histogram
from fareloom.operators.merges import merge_distances
from fareloom.operators.parallelism import ensure_min_partitions
from fareloom.operators.quantiles import MEDIAN, summarize
from fareloom.operators.tidy import tidy_columns
from fareloom.sources.distance_json import (
    load_distance_dictionary,
    save_distance_dictionary,
)
from fareloom.sources.fare_csv import CSV
from fareloom.sources.pages import parse_pages
from fareloom.sources.saved import VersionedTable
from fareloom.sources.tables import read_table
from fareloom.sources.workspace import checkpoint, resolve_output_dir


def parse_distance_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fetched page into a distance or failure status, in strict and lenient modes."""
    fetches = parse_pages(read_table(spark, data_dir, "distance_pages"))
    return fetches.select(
        "fetch_id", "iata_code", "status", "distance_km", "lenient_km"
    ).distinct()


def extract_airport_distances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each fare destination's distance from the latest fetch of its page.

    Writes the JSON dictionary `distance_lookup` and returns the distances read back from it, each
    with its `status`. IATA codes without a distance are written to `missing_distances`.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    fares = read_table(spark, data_dir, "fares")
    distances = checkpoint(
        destination_distances(fares, read_table(spark, data_dir, "distance_pages"))
    )
    statuses = distances.select("iata_code", "status")

    save_distance_dictionary(distances, target_dir)
    missing = statuses.filter(col("status") != "ok")
    VersionedTable(spark, target_dir, "missing_distances", CSV).replace(missing)
    return load_distance_dictionary(spark, target_dir).join(statuses, "iata_code")


def enrich_fares_with_distance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bound: int = FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Join page distances to the frequency-filtered fares, dropping fares without a distance.

    The filtered fares are written to the CSV table `filtered_fares`, then overwritten by the
    enriched result. Readers see the filtered fares until that second write completes.
    """
    table = VersionedTable(
        spark, resolve_output_dir(spark, output_dir), "filtered_fares", CSV
    )
    fares = tidy_columns(read_table(spark, data_dir, "fares"))
    pages = read_table(spark, data_dir, "distance_pages")
    filtered = table.replace(
        ensure_min_partitions(keep_frequent(fares, FILTER_KEYS, bound), scan=fares)
    )
    return table.replace(with_page_distance(filtered, pages))


def export_distance_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lookup table to the JSON dictionary `distance_lookup` and read it back."""
    target_dir = resolve_output_dir(spark, output_dir)
    save_distance_dictionary(
        read_table(spark, data_dir, "airport_distances"), target_dir
    )
    return load_distance_dictionary(spark, target_dir)


def upsert_airport_distances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert distances from fetched pages into the `airport_distances` lookup table.

    Failed fetches never overwrite existing distances. The first run is seeded from the input table
    of the same name.
    """
    lookup = VersionedTable(
        spark, resolve_output_dir(spark, output_dir), "airport_distances"
    )
    existing = (
        lookup.read()
        if lookup.exists()
        else read_table(spark, data_dir, "airport_distances")
    )
    merged = merge_distances(existing, read_table(spark, data_dir, "distance_pages"))
    return lookup.replace(merged).drop("saved_at")


def airports_without_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List destinations with no distance in the lookup table, along with the page URL to fetch.

    `reason` is 'not_saved' or 'no_distance'; `fare_count` counts the fares enrichment would drop.
    """
    destinations = value_counts(read_table(spark, data_dir, "fares"), "iata_code")
    lookup = read_table(spark, data_dir, "airport_distances")
    return (
        destinations.join(lookup.withColumn("is_saved", lit(True)), "iata_code", "left")
        .filter(finite_or_null("distance_km").isNull())
        .select(
            "iata_code",
            when(col("is_saved"), "no_distance").otherwise("not_saved").alias("reason"),
            col("row_count").alias("fare_count"),
            page_url("iata_code").alias("url"),
        )
    )


def distance_histogram(
    spark: SparkSession, data_dir: str, bins: int = 100
) -> DataFrame:
    """Bin the enriched fares by flight distance."""
    fares = read_table(spark, data_dir, "enriched_fares")
    return histogram(fares, "distance_km", bins).withColumnRenamed(
        "row_count", "fare_count"
    )


def far_destination_countries(
    spark: SparkSession, data_dir: str, far_km: int = 10_000, farthest_km: int = 15_000
) -> DataFrame:
    """List destination countries in two bands: `far_km` to `farthest_km`, and over `farthest_km`.

    Bounds are exclusive, so a flight exactly at either threshold is in neither band.
    """
    distance = finite_or_null("distance_km")
    farthest_label = f"over_{farthest_km}"
    far_label = f"{far_km}_to_{farthest_km}"
    band = when(distance > farthest_km, farthest_label).when(
        distance < farthest_km, far_label
    )
    countries = (
        read_table(spark, data_dir, "enriched_fares")
        .filter(col("distance_km") > far_km)
        .groupBy(band.alias("band"), "country")
        .count()
        .filter(all_not_null("band"))
    )
    # Fares are pre-aggregated by country, so `collect_list` holds only the names in the result.
    return (
        union_by_name(
            [
                countries,
                literal_table(spark, [(farthest_label,), (far_label,)], "band string"),
            ]
        )
        .groupBy("band")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("fare_count"),
            count("country").alias("country_count"),
            array_join(sort_array(collect_list("country")), ", ").alias("countries"),
        )
    )


def country_price_per_km(
    spark: SparkSession, data_dir: str, bound: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Compute median distance and median price per km for countries with more than `bound` fares.

    The medians only include fares whose price and stored distance are both finite and positive.
    """
    lookup = read_table(spark, data_dir, "airport_distances")
    fares = read_table(spark, data_dir, "fares")
    valid_fares = with_saved_distance(fares, lookup).filter(
        is_positive("min_price") & is_positive("distance_km")
    )
    measures = {
        "median_distance_km": {"value": col("distance_km")},
        "median_price_per_km": {"value": col("min_price") / col("distance_km")},
    }
    unpivoted = valid_fares.select("country", explode_variants("measure", measures))
    medians = (
        summarize(unpivoted, ["country", "measure"], "value", MEDIAN)
        .groupBy("country")
        .agg(
            F.max("value_count").alias("measured_count"),
            *(
                F.max(when(col("measure") == name, col("median"))).alias(name)
                for name in measures
            ),
        )
    )
    country_counts = value_counts(fares, "country").withColumnRenamed(
        "row_count", "fare_count"
    )
    frequent_countries = country_counts.filter(col("fare_count") > bound)
    return frequent_countries.join(medians, "country", "left").fillna(
        {"measured_count": 0}
    )


def price_distance_density(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute a 2D histogram of distance vs. log price for each of the two distance scales.

    This is an alternative to scatter plots that scales to any row count.
    """
    x_axes = {scale: Axis(x, bins) for scale, x in _distance_scales().items()}
    y_axis = Axis(ln("min_price"), bins)
    cells = density(
        _read_fares_with_price_and_distance(spark, data_dir),
        "distance_scale",
        x_axes,
        y_axis,
    )
    return cells.withColumnRenamed("row_count", "fare_count")


def price_distance_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log price on distance and on log distance separately, to compare goodness of fit."""
    scales = _distance_scales()
    points = _read_fares_with_price_and_distance(spark, data_dir).withColumns(
        {**scales, "y": ln("min_price")}
    )
    fits = points.agg(
        *(_linear_fit_agg(col(scale), col("y")).alias(scale) for scale in scales)
    )
    return structs_to_rows(fits, "distance_scale")


def _read_fares_with_price_and_distance(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    fares = read_table(spark, data_dir, "enriched_fares")
    return fares.filter(is_positive("min_price") & is_positive("distance_km"))


def _distance_scales() -> dict[str, Column]:
    return {"level": col("distance_km"), "log": ln("distance_km")}


def _linear_fit_agg(x: Column, y: Column) -> Column:
    """Build an aggregate for the OLS fit of y on x and its metrics, which are null if x is constant."""
    covariance = covar_pop(x, y)
    slope = when(F.min(x) < F.max(x), try_divide(covariance, var_pop(x)))
    variance_ratio = when(F.min(y) < F.max(y), try_divide(var_pop(x), var_pop(y)))
    correlation = slope * sqrt(variance_ratio)
    return struct(
        count("*").alias("row_count"),
        correlation.alias("correlation"),
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        sqrt(F.abs(var_pop(y) - slope * covariance)).alias("rmse"),
        (correlation * correlation).alias("r2"),
    )
