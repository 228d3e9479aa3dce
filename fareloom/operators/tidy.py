"""Normalize quotes into tidy fares: parse dates and resolve place and carrier ids to names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnull, min_by, struct, transform

from fareloom.functions import ColumnOrName
from fareloom.functions.dates import leading_date
from fareloom.functions.keys import first_index, only_element
from fareloom.functions.text import ascii_fold
from fareloom.operators.columns import (
    columns_containing,
    drop_columns,
    map_columns,
    nans_to_nulls,
    all_not_null,
    rename_columns,
)
from fareloom.operators.lookup import join_lookup, measure
from fareloom.schemas import TIDY_COLUMNS
from fareloom.sources.responses import flat_quotes

QUOTE_KEY = ("search_id", "quote_id")

# Maps each raw date string column to its tidy column name.
DATE_COLUMNS = {
    "quote_date_time": "quote_date",
    "outbound_departure_date": "outbound_date",
    "inbound_departure_date": "inbound_date",
}

# Maps each leg to its tidy carrier name column.
CARRIER_COLUMNS = {"outbound": "carrier_departing", "inbound": "carrier_arriving"}

ASCII_FOLDED_COLUMNS = ("city_name", "country")

# Derives a join key from a carrier id array: `only_element`, or `joined_digits` for older archives.
KeyRule = Callable[[ColumnOrName], Column]


def tidy_columns(fares: DataFrame) -> DataFrame:
    """Select `fare_id` and the ten tidy columns, replacing NaN with null."""
    return nans_to_nulls(fares.select("fare_id", *TIDY_COLUMNS))


def with_dates(quotes: DataFrame) -> DataFrame:
    """Parse every column whose name contains `_date` as a date, and apply the tidy names."""
    parsed = map_columns(quotes, columns_containing(quotes, "_date"), leading_date)
    return rename_columns(parsed, DATE_COLUMNS)


def with_carrier_keys(quotes: DataFrame, key_rule: KeyRule = only_element) -> DataFrame:
    """Replace each leg's carrier id array with `<leg>_key`: by default its sole id, else null."""
    id_cols_by_key = {f"{leg}_key": f"{leg}_carrier_ids" for leg in CARRIER_COLUMNS}
    keyed = quotes.withColumns(
        {key: key_rule(ids) for key, ids in id_cols_by_key.items()}
    )
    return drop_columns(keyed, *id_cols_by_key.values())


def fold_names_to_ascii(df: DataFrame) -> DataFrame:
    """Fold `city_name` and `country` to ASCII."""
    return map_columns(df, ASCII_FOLDED_COLUMNS, ascii_fold)


def deduplicate_places(places: DataFrame) -> DataFrame:
    """Keep the first row per `place_id`, ordered by city, country and IATA code, nulls last."""
    value_cols = ("city_name", "country_name", "iata_code")
    order_by = [expr for name in value_cols for expr in (isnull(name), col(name))]
    first_row = min_by(struct(*value_cols), struct(*order_by)).alias("place")
    deduplicated = (
        places.groupBy("place_id").agg(first_row).select("place_id", "place.*")
    )
    return rename_columns(deduplicated, {"country_name": "country"})


def deduplicate_carriers(carriers: DataFrame) -> DataFrame:
    """Return one row per `carrier_id` with its minimum non-null name."""
    return carriers.groupBy("carrier_id").agg(
        F.min("carrier_name").alias("carrier_name")
    )


def with_carrier_names(quotes: DataFrame, carriers: DataFrame) -> DataFrame:
    """Left join carrier names on `outbound_key` and `inbound_key`; unmatched keys get null."""
    lookup = measure(deduplicate_carriers(carriers))
    for leg, column in CARRIER_COLUMNS.items():
        leg_cols = col("carrier_id").alias(f"{leg}_key"), col("carrier_name").alias(
            column
        )
        quotes = lookup.part(all_not_null("carrier_name"), *leg_cols).join_to(
            quotes, [f"{leg}_key"], "left"
        )
    return quotes


def normalize_quotes(
    quotes: DataFrame,
    places: DataFrame,
    carriers: DataFrame,
    key_rule: KeyRule = only_element,
) -> DataFrame:
    """Return one tidy fare per distinct raw quote, with names from the shared dimension tables.

    The dimensions may contain duplicates. Quotes are projected to a few compact columns before
    deduplication, and names are ASCII-folded once per place.
    """
    projected = with_carrier_keys(with_dates(nans_to_nulls(quotes)), key_rule).select(
        *QUOTE_KEY,
        "min_price",
        "direct",
        *DATE_COLUMNS.values(),
        col("outbound_destination_id").alias("place_id"),
        "outbound_key",
        "inbound_key",
    )
    destinations = fold_names_to_ascii(deduplicate_places(places))
    joined = join_lookup(projected.distinct(), destinations, ["place_id"], "left")
    return with_carrier_names(joined, carriers).select(*QUOTE_KEY, *TIDY_COLUMNS)


def normalize_responses(responses: DataFrame) -> DataFrame:
    """Return one tidy fare per quote, resolving names from the quote's own parsed response.

    Each response row embeds its places and carriers, so this needs no join or shuffle and also
    works on streaming DataFrames. If entries share an id, the first one is used.
    """
    arrays = {
        "place_ids": col("Places.PlaceId"),
        "city_name": transform("Places.CityName", ascii_fold),
        "country": transform("Places.CountryName", ascii_fold),
        "iata_code": col("Places.IataCode"),
        "carrier_ids": col("Carriers.CarrierId"),
        "carrier_names": col("Carriers.Name"),
    }
    quotes = with_carrier_keys(
        with_dates(flat_quotes(responses.withColumns(arrays), *arrays))
    )
    place_index = first_index("place_ids", col("outbound_destination_id"))
    names = {
        column: get(column, place_index)
        for column in ("city_name", "country", "iata_code")
    }
    for leg, column in CARRIER_COLUMNS.items():
        names[column] = get(
            "carrier_names", first_index("carrier_ids", col(f"{leg}_key"))
        )
    return quotes.withColumns(names).select(
        "response_id", "quote_position", *TIDY_COLUMNS
    )
