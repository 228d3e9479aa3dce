"""Sinks that process all available input, then stop and return the output table.

Offsets and state are checkpointed next to the table. Rerunning a sink with the same directory
resumes from the checkpoint, after a failure or a clean stop, without losing or duplicating rows.
"""

from __future__ import annotations

import posixpath
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fareloom.sources.saved import VersionedTable
from fareloom.sources.workspace import checkpoint

# State grows with the number of keys, so keep it on disk in RocksDB unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the key count for progress metrics costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def append_to_table(
    stream: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the stream's rows to the Parquet table `<output_dir>/<name>`."""
    spark = stream.sparkSession
    path = posixpath.join(output_dir, name)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    _run_until_termination(spark, writer, output_dir, name)
    return spark.read.schema(stream.schema).parquet(path)


def upsert_to_table(
    aggregate: DataFrame, keys: Sequence[str], output_dir: str, name: str
) -> DataFrame:
    """Upsert a streaming aggregate into the versioned table `<output_dir>/<name>`.

    Each micro-batch contains the full new values of its updated keys, so replaying it after a
    failure is idempotent. Key matching is null-safe. A run retains at most two of the versions it
    writes, regardless of the number of micro-batches.
    """
    spark = aggregate.sparkSession
    table = VersionedTable(spark, output_dir, name, schema=aggregate.schema)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if table.exists():
            target_df, batch_df = table.read(), checkpoint(batch_df)
            join_condition = [target_df[key].eqNullSafe(batch_df[key]) for key in keys]
            batch_df = batch_df.unionByName(
                target_df.join(batch_df, join_condition, "left_anti")
            )
        table.replace(batch_df)

    _run_until_termination(
        spark,
        aggregate.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
        name,
    )
    return (
        table.read() if table.exists() else spark.createDataFrame([], aggregate.schema)
    )


def _run_until_termination(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, name: str
) -> None:
    checkpoint_dir = posixpath.join(output_dir, f"{name}_progress")
    query = _start(
        spark,
        writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True),
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with the state store defaults, then unset them; the query keeps its own copy."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_DEFAULTS[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
