"""Upserts of new batches into stored tables.

Conflicts are resolved by record recency rather than load order, so merges are idempotent and
late-arriving data does not overwrite newer records. A `change` column indicates whether each
row was 'inserted', 'updated' or 'kept'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, transform, when

from fareloom.functions.numbers import finite_or_null, is_finite
from fareloom.operators.columns import all_not_null, union_by_name
from fareloom.operators.distances import last_known_distances
from fareloom.operators.ranking import latest_per_key
from fareloom.operators.tidy import deduplicate_carriers
from fareloom.sources.responses import ANSWERED, flat_carriers, parse_responses

ITINERARY_KEY = (
    "iata_code",
    "outbound_date",
    "inbound_date",
    "carrier_departing",
    "carrier_arriving",
)

_FARE_RECENCY = ("quote_date", "fare_id")
_RESPONSE_RECENCY = ("fetched_at", "response_id")


def current_fares(fares: DataFrame) -> DataFrame:
    """Return the `fare_id`, `quote_date` and `min_price` of the latest quote for each itinerary."""
    return latest_per_key(_priced_itineraries(fares), ITINERARY_KEY, _FARE_RECENCY)


def merge_fares(stored: DataFrame, new_fares: DataFrame) -> DataFrame:
    """Upsert new fares into a stored `current_fares` table with a single shuffle."""
    updates = _priced_itineraries(new_fares)
    combined = union_by_name(
        [stored.select(*updates.columns, lit(True).alias("is_stored")), updates]
    )
    # Break ties in favor of the stored row when the same fare is loaded again.
    order_by = [*_FARE_RECENCY, "is_stored"]
    merged = latest_per_key(
        combined, ITINERARY_KEY, order_by, was_stored=F.max("is_stored")
    )
    change = _change_type(is_new=isnull("was_stored"), is_replaced=isnull("is_stored"))
    return merged.select(*updates.columns, change)


def merge_carriers(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert carriers by id, preferring the name in the latest response to the stored name."""
    carriers = flat_carriers(
        parse_responses(responses, ["CarrierId", "Name"]), "fetched_at"
    )
    valid = carriers.filter(all_not_null("carrier_id", "carrier_name"))
    latest = latest_per_key(
        valid, ["carrier_id"], [*_RESPONSE_RECENCY, -col("carrier_position")]
    )
    updates = latest.select("carrier_id", col("carrier_name").alias("new_name"))
    existing = deduplicate_carriers(stored).withColumn("was_stored", lit(True))

    name = coalesce("new_name", "carrier_name")
    return existing.join(updates, "carrier_id", "full").select(
        "carrier_id",
        name.alias("carrier_name"),
        _change_type(
            is_new=isnull("was_stored"),
            is_replaced=~name.eqNullSafe(col("carrier_name")),
        ),
    )


def merge_distances(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """Upsert newer distances from the fetched pages into the stored lookup.

    A failed fetch never overwrites a stored distance. A missing stored distance is filled by a
    fetched value of any age. `saved_at` is set to the fetch time whenever a fetched value is used.
    """
    fetched = last_known_distances(pages).filter(all_not_null("distance_km"))
    updates = fetched.select(
        "iata_code", col("distance_km").alias("new_km"), "fetched_at"
    )
    existing = stored.select(
        "iata_code", finite_or_null("distance_km").alias("old_km"), "saved_at"
    )

    is_stale = isnull("old_km") | (col("fetched_at") > col("saved_at"))
    should_update = col("new_km").isNotNull() & is_stale
    return existing.join(updates, "iata_code", "full").select(
        "iata_code",
        when(should_update, col("new_km"))
        .otherwise(col("old_km"))
        .alias("distance_km"),
        when(should_update, col("fetched_at"))
        .otherwise(col("saved_at"))
        .alias("saved_at"),
        _change_type(is_new=isnull("saved_at"), is_replaced=should_update),
    )


def merge_answers(stored: DataFrame | None, responses: DataFrame) -> DataFrame:
    """Return the latest successful response per search URL, stored or new, with its `Quotes`.

    A response with no quotes is kept as a tombstone, so a late-arriving older response cannot
    restore the quotes it cleared. Failed and malformed responses are ignored.
    """
    parsed = parse_responses(responses, ["MinPrice", "Direct", "OutboundLeg"])
    quotes = transform(
        "Quotes",
        lambda quote: struct(
            quote["MinPrice"].alias("min_price"),
            quote["Direct"].alias("direct"),
            quote["OutboundLeg"]["DestinationId"].alias("destination_id"),
        ),
    )
    successful = parsed.filter(col("status").isin(*ANSWERED))
    successful = successful.select("url", *_RESPONSE_RECENCY, quotes.alias("quotes"))
    if stored is not None:
        successful = successful.unionByName(stored)
    return latest_per_key(successful, ["url"], _RESPONSE_RECENCY)


def _priced_itineraries(fares: DataFrame) -> DataFrame:
    valid = fares.filter(all_not_null(*ITINERARY_KEY, "quote_date")).filter(
        is_finite("min_price")
    )
    return valid.select(*ITINERARY_KEY, "fare_id", "quote_date", "min_price")


def _change_type(is_new: Column, is_replaced: Column) -> Column:
    return (
        when(is_new, "inserted")
        .when(is_replaced, "updated")
        .otherwise("kept")
        .alias("change")
    )
