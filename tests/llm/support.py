"""Helpers that build small DataFrames for the corpus tests. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from fareloom import limits
from fareloom.operators.columns import literal_table

# Disable broadcast joins to simulate a very large corpus.
NO_BROADCAST_CONF = {
    limits.BROADCAST_BYTES.key: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row size node block component count range position document kept covered draw source_key "
    "digest_high cell parent copy threshold toxic key first a.b"
).split()


def documents(spark, texts):
    """Create a DataFrame from (id, text) pairs, or from plain strings with IDs starting at 0."""
    rows = [
        item if isinstance(item, tuple) else (index, item)
        for index, item in enumerate(texts)
    ]
    return literal_table(spark, rows, "doc_id long, text string")


def create_vectors_df(spark, rows, element_type="double"):
    """Create a DataFrame of vectors from (id, vector) pairs or a NumPy matrix."""
    rows = enumerate(rows.tolist()) if isinstance(rows, np.ndarray) else rows
    return literal_table(spark, rows, f"id long, vector array<{element_type}>")


def with_colliding_columns(df, *extra_columns):
    return df.withColumns(
        {name: lit("extra") for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def preserves_colliding_columns(result):
    return all(
        row[name] == "extra" for row in result.collect() for name in COLLIDING_COLUMNS
    )


def words(count, seed, vocabulary=50_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def run_corpus_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return pa.table(connection.sql(sql))
