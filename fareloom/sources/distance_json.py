"""Read and write the distance lookup as a JSON object mapping airport code to kilometres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    explode,
    from_json,
    map_from_entries,
    sort_array,
    struct,
    to_json,
)

from fareloom.functions.numbers import finite_or_null
from fareloom.sources.saved import FileFormat, VersionedTable

_JSON_TEXT = FileFormat("text")
_TABLE_NAME = "distance_lookup"


def save_distance_dictionary(distances: DataFrame, base_dir: str) -> None:
    """Save one row per `iata_code` as a single JSON object, with null for unknown distances.

    A single task writes the object, whose size depends on the number of airports, not of fares.
    """
    entries = collect_list(struct("iata_code", finite_or_null("distance_km")))
    json_df = distances.agg(
        to_json(map_from_entries(sort_array(entries))).alias("value")
    )
    VersionedTable(distances.sparkSession, base_dir, _TABLE_NAME, _JSON_TEXT).replace(
        json_df
    )


def load_distance_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the saved lookup as rows of `iata_code` and `distance_km`."""
    json_df = VersionedTable(spark, base_dir, _TABLE_NAME, _JSON_TEXT).read()
    distance_map = from_json("value", "map<string,double>", {"mode": "FAILFAST"})
    return json_df.select(explode(distance_map).alias("iata_code", "distance_km"))
