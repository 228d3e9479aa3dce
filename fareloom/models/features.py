"""Feature engineering and train/test splitting for the fare models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, conv, datediff, lit, md5, substring, when

from fareloom.functions.dates import month_name
from fareloom.functions.numbers import finite_or_null, is_positive, positive_log
from fareloom.operators.columns import all_not_null, require_columns
from fareloom.sources.tables import read_table

SEED = 20202020
TEST_FRACTION = 0.2
FOLDS = 5
SPLITS = ("train", "test")

LABEL = "min_price_log"
NUMERIC_FEATURES = ("distance_km", "direct", "days_spent", "days_quote_dep")
CATEGORIES = ("country", "depcar", "arrcar", "month_leaving", "month_coming_back")

_REQUIRED_FOR_SCORING = ("direct", "quote_date", "outbound_date", "inbound_date")
FEATURE_INPUTS = (
    "fare_id",
    "min_price",
    "distance_km",
    *_REQUIRED_FOR_SCORING,
    "country",
    "carrier_departing",
    "carrier_arriving",
)


def read_enriched_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the enriched fares table used as model input."""
    return read_table(spark, data_dir, "enriched_fares")


def derive_features(fares: DataFrame) -> DataFrame:
    """Return one feature row per enriched fare. Missing or invalid inputs produce nulls."""
    return require_columns(fares, FEATURE_INPUTS).select(
        "fare_id",
        positive_log("min_price").alias(LABEL),
        col("direct").cast("int"),
        "country",
        col("carrier_departing").alias("depcar"),
        col("carrier_arriving").alias("arrcar"),
        finite_or_null("distance_km").alias("distance_km"),
        positive_log("distance_km").alias("distance_km_log"),
        datediff("inbound_date", "outbound_date").alias("days_spent"),
        month_name("outbound_date").alias("month_leaving"),
        month_name("inbound_date").alias("month_coming_back"),
        datediff("outbound_date", "quote_date").alias("days_quote_dep"),
    )


def scorable_features(fares: DataFrame) -> DataFrame:
    """Return features for fares with all numeric inputs present and a positive distance."""
    valid_df = fares.filter(all_not_null(*_REQUIRED_FOR_SCORING)).filter(
        is_positive("distance_km")
    )
    return derive_features(valid_df)


def usable_features(fares: DataFrame) -> DataFrame:
    """Return features for scorable fares that also have a label (a finite, positive price)."""
    return scorable_features(fares.filter(is_positive("min_price")))


def with_split(
    df: DataFrame,
    seed: int = SEED,
    test_fraction: float = TEST_FRACTION,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Add `split` ('train' or 'test') and, for training rows, `fold`.

    Both are derived from a hash of the seed and `fare_id`. Unlike `randomSplit`, the assignment is
    deterministic regardless of row order, partitioning or the other rows in the table.
    """
    digest = md5(concat(lit(f"{seed}:"), col("fare_id").cast("string")))
    is_test = col("_digest") < f"{int(test_fraction * 0xFFFFFFFF):08x}"
    fold = conv(substring("_digest", -8, 8), 16, 10).cast("long") % num_folds
    return (
        df.withColumn("_digest", digest)
        .withColumns(
            {
                "split": when(is_test, "test").otherwise("train"),
                "fold": when(~is_test, fold.cast("int")),
            }
        )
        .drop("_digest")
    )


def training_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == "train")


def held_out_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == "test")
