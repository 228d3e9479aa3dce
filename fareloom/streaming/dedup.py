"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from fareloom.operators.columns import columns_of_type, map_columns


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, however late it or its duplicates arrive. Nulls compare equal.

    There is no watermark, so the state store retains every key seen. Unlike the batch version,
    streaming `dropDuplicates` shuffles every row to the task that owns its key. Each Arrow batch is
    therefore deduplicated before the shuffle, so that a hot key does not overload that task.
    """
    keys = list(keys)

    # Only the keys are sent to Python. The other columns, which may be large, stay in the JVM.
    @arrow_udf("boolean")
    def is_first_in_batch(*key_arrays: pa.Array) -> pa.Array:
        row_indices = np.arange(len(key_arrays[0]))
        indexed_keys = pa.table([*key_arrays, row_indices], names=[*keys, "_row"])
        first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        return pa.array(np.isin(row_indices, first_rows["_row_min"].to_numpy()))

    # The state store compares keys bitwise; adding zero normalizes -0.0 to 0.0.
    double_keys = columns_of_type(stream.select(*keys), DoubleType)
    stream = map_columns(stream, double_keys, lambda col: col + 0.0)
    return stream.filter(is_first_in_batch.asNondeterministic()(*keys)).dropDuplicates(
        keys
    )
