"""Size-balanced sharding using histogram sort. All row processing runs in the JVM.

Rows are ordered by a sort key and then by a tie-breaker. Each iteration computes the exact byte
count between candidate boundaries across all partitions and adds probes to ranges that are still
too coarse. Rows are shuffled only once, after the ranges are final. The counts also give each
range's offset within its shard, so multiple tasks can number a shard's rows in parallel.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    get,
    lit,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from fareloom.functions import collection_literal
from fareloom.llm.columns import evaluate_once, unpack
from fareloom.sources.workspace import checkpoint

Position = tuple[int, int]

# Number of probes added per iteration to a range that contains a splitter.
_SPLITTER_PROBES = 64
# Approximate minimum number of ranges in the shuffle, to balance the load across tasks.
_MIN_RANGES = 512


def document_size() -> Column:
    """Return the UTF-8 byte length of the text (0 for null), plus one for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def shard_documents(
    documents: DataFrame, num_shards: int, tolerance: float = 0.005
) -> DataFrame:
    """Assign each document a `shard` and `slot`, ordered by a hash of its text.

    Identical texts, including nulls, are colocated unless their group is too large for the
    tolerance. See `histogram_sort`.
    """
    key = xxhash64("text")
    tie_breaker = xxhash64("doc_id")
    return histogram_sort(
        documents, key, tie_breaker, document_size(), num_shards, tolerance
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def histogram_sort(
    df: DataFrame,
    key: Column,
    tie_breaker: Column,
    size: Column,
    num_shards: int,
    tolerance: float = 0.005,
    range_bytes: int = 512 * 1024 * 1024,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive `slot` in (key, tie_breaker) order.

    `key`, `tie_breaker` and `size` are integers. A null key or tie-breaker sorts first, and a null
    size counts as 0. Each boundary is within `tolerance` times the shard size of its ideal offset,
    or as close as possible without splitting a row. Rows with the same key stay in one shard,
    unless their total size exceeds both the largest row and twice that tolerance, or exceeds
    `range_bytes`, which limits how much one task sorts. Rows with the same key and tie-breaker get
    adjacent slots. Small inputs may leave shards empty, and empty input gives empty output.
    Existing `shard` and `slot` columns are overwritten.
    """
    min_long = lit(-(2**63))
    key, tie_breaker = (
        coalesce(col.cast("long"), min_long) for col in (key, tie_breaker)
    )
    position = struct(key.alias("key"), tie_breaker.alias("tie")).alias("position")
    sizes_df = checkpoint(df.select(position, coalesce(size, lit(0)).alias("size")))

    ranges = _histogram(sizes_df, [])
    while probes := _next_probes(ranges, num_shards, tolerance, range_bytes):
        ranges = _histogram(sizes_df, sorted({r.start for r in ranges} | probes))

    range_index = _range_index(position, [r.start for r in ranges[1:]]).alias("range")
    row_offset = row_number().over(Window.partitionBy("range").orderBy("position")) - 1
    assignments = collection_literal(
        _assign_ranges_to_shards(ranges, num_shards),
        "array<struct<shard: int, slot: long>>",
    )
    assignment = assignments[F.col("range")]
    # This does not shuffle. It stops the optimizer from evaluating the assignments for an in-memory
    # table itself, which it would do before the two array literals are constant-folded.
    df = df.coalesce(max(2, sizes_df.rdd.getNumPartitions()))
    packed_df = df.select(struct("*").alias("row"), position, range_index)
    return unpack(packed_df, shard=assignment.shard, slot=assignment.slot + row_offset)


@dataclass(frozen=True)
class _Range:
    """Statistics for the rows between two consecutive boundaries."""

    start: Position
    rows: int
    size: int
    largest_row: int
    least_key: int
    greatest_key: int
    least_tie: int
    greatest_tie: int

    def probes(self, num_parts: int, max_group_size: float) -> set[Position]:
        """Return evenly spaced boundaries within the range, or none if it must not be split."""
        if self.least_key < self.greatest_key:
            return {
                (key, -(2**63))
                for key in _evenly_spaced_points(
                    self.least_key, self.greatest_key, num_parts
                )
            }
        if self.size <= max_group_size:
            return set()
        return {
            (self.least_key, tie)
            for tie in _evenly_spaced_points(
                self.least_tie, self.greatest_tie, num_parts
            )
        }


def _histogram(sizes_df: DataFrame, boundaries: Sequence[Position]) -> list[_Range]:
    """Return the non-empty ranges between the sorted boundaries, in order."""
    min_max_aggs = (
        agg(f"position.{field}") for field in ("key", "tie") for agg in (F.min, F.max)
    )
    grouped = sizes_df.groupBy(
        _range_index(F.col("position"), boundaries).alias("range")
    )
    range_stats = grouped.agg(
        count("*"), F.sum("size"), F.max("size"), *min_max_aggs
    ).collect()
    starts = [(-(2**63), -(2**63)), *boundaries]
    return [_Range(starts[index], *stats) for index, *stats in sorted(range_stats)]


def _next_probes(
    ranges: Sequence[_Range], num_shards: int, tolerance: float, range_bytes: int
) -> set[Position]:
    """Return new boundaries for ranges with an imprecise splitter or too much data for one task."""
    total_size = sum(r.size for r in ranges)
    if not total_size:
        return set()
    max_error = tolerance * total_size / num_shards
    largest_row = max(r.largest_row for r in ranges)
    max_group_size = min(max(2 * max_error, largest_row), range_bytes)
    max_range_size = min(max(total_size / _MIN_RANGES, largest_row), range_bytes)

    probes = set()
    for r in ranges:
        if r.size > max_range_size:
            probes |= r.probes(math.ceil(4 * r.size / max_range_size), max_group_size)
    for range_index, _, error in _locate_splitters(ranges, num_shards):
        if error > max_error:
            probes |= ranges[range_index].probes(_SPLITTER_PROBES, max_group_size)
    return probes


def _locate_splitters(
    ranges: Sequence[_Range], num_shards: int
) -> list[tuple[int, int, float]]:
    """Return (containing range, range with the nearest start, byte error) per ideal boundary."""
    offsets = list(accumulate((r.size for r in ranges), initial=0))
    splitters = []
    for shard in range(1, num_shards if offsets[-1] else 1):
        target = offsets[-1] * shard / num_shards
        range_index = bisect_right(offsets, target) - 1
        error, nearest = min(
            (abs(offsets[i] - target), i) for i in (range_index, range_index + 1)
        )
        splitters.append((range_index, nearest, error))
    return splitters


def _assign_ranges_to_shards(
    ranges: Sequence[_Range], num_shards: int
) -> list[dict[str, int]]:
    """Return the shard and starting slot of each range."""
    shard_starts = [nearest for _, nearest, _ in _locate_splitters(ranges, num_shards)]
    row_counts, assignments = [0] * num_shards, []
    for index, r in enumerate(ranges):
        shard = bisect_right(shard_starts, index)
        assignments.append({"shard": shard, "slot": row_counts[shard]})
        row_counts[shard] += r.rows
    return assignments


def _range_index(position: Column, boundaries: Sequence[Position]) -> Column:
    """Count the sorted boundaries at or below `position` using binary search."""
    entries = [{"key": key, "tie": tie} for key, tie in boundaries]
    lookup = collection_literal(entries, "array<struct<key: long, tie: long>>")
    steps = collection_literal(
        [1 << bit for bit in reversed(range(len(entries).bit_length()))], "array<int>"
    )

    def binary_search(value: Column) -> Column:
        def advance(rank: Column, step: Column) -> Column:
            return when(get(lookup, rank + step - 1) <= value, rank + step).otherwise(
                rank
            )

        return aggregate(steps, lit(0), advance)

    return evaluate_once(position, binary_search)


def _evenly_spaced_points(lower: int, upper: int, num_parts: int) -> set[int]:
    """Return up to `num_parts - 1` evenly spaced integers in the interval (lower, upper]."""
    span = upper - lower
    return (
        {lower + 1 + span * i // num_parts for i in range(1, num_parts)}
        if span
        else set()
    )
