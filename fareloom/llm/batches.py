"""Helpers for processing a task's Arrow batches in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SLICE_BYTES = 2 * 1024 * 1024
# A batch's last row can overshoot the limit; leave headroom so most batches fit in a single slice.
_BATCH_BYTES = _SLICE_BYTES * 3 // 4


def use_small_batches(spark: SparkSession) -> None:
    """Reduce the size of Arrow batches sent to Python, unless the session already configures it.

    Spark's default is 64 MB, and each task holds several copies of a batch outside the JVM heap.
    Spark reads the setting at execution time, so it is left set on the session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split batches at row boundaries into slices with a few megabytes of `text` each.

    Yields (other columns, texts) pairs. Null text is replaced with an empty string.
    """
    for batch in batches:
        texts = batch["text"].fill_null("")
        end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        slice_starts = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch[start:end].drop_columns("text"), texts[start:end].cast(
                pa.string()
            )
            # Python workers are reused, and Arrow's pool would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
