"""Declared schemas of the stored tables and of the search response document."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_struct_type(**types: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_TIDY_TYPES = {
    "min_price": DoubleType(),
    "direct": BooleanType(),
    "quote_date": DateType(),
    "outbound_date": DateType(),
    "inbound_date": DateType(),
    "city_name": StringType(),
    "country": StringType(),
    "iata_code": StringType(),
    "carrier_departing": StringType(),
    "carrier_arriving": StringType(),
}

# The ten columns that make up a tidy fare.
TIDY_SCHEMA = build_struct_type(**_TIDY_TYPES)
TIDY_COLUMNS = tuple(_TIDY_TYPES)

_LEG_SCHEMA = build_struct_type(
    CarrierIds=ArrayType(LongType()),
    OriginId=LongType(),
    DestinationId=LongType(),
    DepartureDate=StringType(),
)
QUOTE_SCHEMA = build_struct_type(
    QuoteId=LongType(),
    MinPrice=DoubleType(),
    Direct=BooleanType(),
    QuoteDateTime=StringType(),
    OutboundLeg=_LEG_SCHEMA,
    InboundLeg=_LEG_SCHEMA,
)
PLACE_SCHEMA = build_struct_type(
    PlaceId=LongType(),
    IataCode=StringType(),
    CityName=StringType(),
    CountryName=StringType(),
)
CARRIER_SCHEMA = build_struct_type(CarrierId=LongType(), Name=StringType())

# Schema of a fare search response body.
RESPONSE_SCHEMA = build_struct_type(
    Quotes=ArrayType(QUOTE_SCHEMA),
    Places=ArrayType(PLACE_SCHEMA),
    Carriers=ArrayType(CARRIER_SCHEMA),
)

# Timestamps are UTC and stored as TIMESTAMP_NTZ, so results do not depend on the session time zone.
TABLE_SCHEMAS = {
    "fare_responses": build_struct_type(
        response_id=LongType(),
        fetched_at=TimestampNTZType(),
        url=StringType(),
        http_code=IntegerType(),
        body=StringType(),
    ),
    "raw_quotes": build_struct_type(
        search_id=LongType(),
        quote_id=LongType(),
        min_price=DoubleType(),
        direct=BooleanType(),
        quote_date_time=StringType(),
        outbound_carrier_ids=ArrayType(LongType()),
        outbound_origin_id=LongType(),
        outbound_destination_id=LongType(),
        outbound_departure_date=StringType(),
        inbound_carrier_ids=ArrayType(LongType()),
        inbound_origin_id=LongType(),
        inbound_destination_id=LongType(),
        inbound_departure_date=StringType(),
    ),
    "places": build_struct_type(
        place_id=LongType(),
        iata_code=StringType(),
        city_name=StringType(),
        country_name=StringType(),
    ),
    "carriers": build_struct_type(carrier_id=LongType(), carrier_name=StringType()),
    "fares": build_struct_type(
        fare_id=LongType(), **_TIDY_TYPES, loaded_at=TimestampNTZType()
    ),
    "fare_csv_lines": build_struct_type(
        line_id=LongType(),
        file_name=StringType(),
        line_number=IntegerType(),
        line_text=StringType(),
    ),
    "distance_pages": build_struct_type(
        fetch_id=LongType(),
        fetched_at=TimestampNTZType(),
        url=StringType(),
        http_code=IntegerType(),
        html=StringType(),
    ),
    "airport_distances": build_struct_type(
        iata_code=StringType(), distance_km=DoubleType(), saved_at=TimestampNTZType()
    ),
    "enriched_fares": build_struct_type(
        fare_id=LongType(), **_TIDY_TYPES, distance_km=DoubleType()
    ),
}
