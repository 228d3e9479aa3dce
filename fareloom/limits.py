"""Size thresholds, set via session config, that affect an operator's plan but never its result."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer session config entry with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables with a measured size up to this limit are broadcast; larger ones use a shuffle join.
BROADCAST_BYTES = Limit("spark.fareloom.broadcastBytes", 64 * 1024 * 1024)

# Maximum number of rows a single task sorts for one ranking, quantile range or join key.
SORT_ROWS = Limit("spark.fareloom.sortRows", 1_000_000)
