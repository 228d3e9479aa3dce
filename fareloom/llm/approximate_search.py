"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes its most likely buckets in
every table. Contiguous bucket ranges form cells, the shuffle key for both sides; each task reranks
its cell's candidates by exact score. The number of probes is tuned by measuring recall against
brute-force search on a sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fareloom.llm.batches import list_array, lengths_to_offsets
from fareloom.llm.cross_polytope import CrossPolytopeHash
from fareloom.llm.vectors import TopKScores, Vectors, as_matrix, rank_candidates
from fareloom.operators.lookup import measure
from fareloom.sources.workspace import checkpoint

_CANDIDATES = "query_id long, id long, score double"
_TASK_KEYS = ("cell", "query_part", "data_part")
# Maximum average rows per bucket; the hash tables grow with the data to stay within it.
_BUCKET_ROWS = 64
# Number of scores or probes a task processes at a time.
_TILE_SIZE = 250_000
# Matrix products round differently from the final scores, so keep candidates within this tolerance.
_ROUNDING_TOLERANCE = 1e-12


def nearest_neighbours(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    target_recall: float = 0.97,
    tables: int = 8,
    tuning_queries: int = 256,
    task_rows: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate k nearest neighbours of each query.

    The output columns are `query_id`, `rank` (1-based), `id` and `score` (cosine similarity).

    Both inputs need `id` and `vector`; other columns are ignored. A query never matches its own
    id, and ties are broken by lowest id. Rows are excluded if the id is null, or if the vector is
    null, zero or has a null or non-finite component. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded. If either input is empty, so is the result.

    All rows are indexed. The number of probes is tuned to reach `target_recall` on a sample of at
    most `tuning_queries` queries. Queries with fewer than k results are retried with more probes,
    up to the whole table. A task holds at most roughly `task_rows` vectors from each side.
    """
    is_nonzero = exists("vector", lambda x: x != 0)
    queries, data = (Vectors.usable(df.filter(is_nonzero)) for df in (queries, data))
    spark = data.table.sparkSession
    results_df = rank_candidates(spark.createDataFrame([], _CANDIDATES).limit(0), k)
    if not queries.count or not data.count:
        return results_df

    dimensions = max(queries.dimensions, data.dimensions)
    hashing = CrossPolytopeHash.draw(
        dimensions, tables, data.count / _BUCKET_ROWS, seed
    )
    search = _LshSearch(hashing, dimensions, k, task_rows)
    index_df = search.with_buckets(data.contenders(k), 1)
    sample = queries.table.orderBy(xxhash64("id")).limit(tuning_queries).toArrow()
    num_probes = search.probes_for(target_recall, sample, index_df)

    pending_df = queries.table
    while True:
        top_k_df = checkpoint(
            search.nearest(search.with_buckets(pending_df, num_probes), index_df)
        )
        completed_ids_df = top_k_df.filter(col("rank") == k).select("query_id")
        incomplete = measure(pending_df.join(completed_ids_df.toDF("id"), "id", "anti"))
        if not incomplete.row_count or num_probes == hashing.table_buckets:
            return results_df.union(top_k_df)
        results_df = results_df.union(
            top_k_df.join(completed_ids_df, "query_id", "semi")
        )
        pending_df = incomplete.table
        num_probes = min(8 * num_probes, hashing.table_buckets)


@dataclass(frozen=True)
class _LshSearch:
    hashing: CrossPolytopeHash
    dimensions: int
    k: int
    task_rows: int

    @property
    def cell_buckets(self) -> int:
        """Number of buckets per cell, chosen so a typical cell holds half of `task_rows`."""
        return max(
            1, min(self.hashing.table_buckets, self.task_rows // (2 * _BUCKET_ROWS))
        )

    def with_buckets(self, vectors_df: DataFrame, num_probes: int) -> DataFrame:
        """Add a `cells` column with each vector's probed buckets, grouped by cell."""

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches, _TILE_SIZE // num_probes):
                buckets = self.hashing.probes(
                    as_matrix(batch["vector"], self.dimensions), num_probes
                )
                buckets = np.sort(buckets.reshape(len(batch), -1), axis=1)
                is_cell_start = (
                    np.diff(buckets // self.cell_buckets, axis=1, prepend=-1) > 0
                )
                offsets = np.append(np.flatnonzero(is_cell_start), buckets.size)
                cells = list_array(offsets, buckets.ravel())
                yield batch.append_column(
                    "cells", list_array(lengths_to_offsets(is_cell_start.sum(1)), cells)
                )

        schema = f"{vectors_df.schema.toDDL()}, cells array<array<long>>"
        return checkpoint(vectors_df.mapInArrow(assign_buckets, schema))

    def probes_for(
        self, target_recall: float, sample: pa.Table, index_df: DataFrame
    ) -> int:
        """Return the minimum probes per table needed to reach `target_recall` on the sample."""
        ids = sample["id"].to_numpy()
        vectors = as_matrix(sample["vector"], self.dimensions)

        def find_exact_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = TopKScores(ids, self.k)
            unit_queries = _l2_normalize(vectors)
            for batch in _slice_batches(batches, _TILE_SIZE // len(ids)):
                scores = (
                    unit_queries
                    @ _l2_normalize(as_matrix(batch["vector"], self.dimensions)).T
                )
                top_k.offer(np.arange(len(ids)), batch["id"].to_numpy(), scores)
            yield pa.record_batch(top_k.found())

        exact_df = rank_candidates(
            index_df.select("id", "vector").mapInArrow(find_exact_top_k, _CANDIDATES),
            self.k,
        )
        bucketed_df = measure(exact_df).join_to(index_df, ["id"])
        pairs = bucketed_df.select(
            "query_id", flatten("cells").alias("buckets")
        ).collect()
        true_buckets = np.array([pair.buckets for pair in pairs])
        id_to_idx = {query_id: idx for idx, query_id in enumerate(ids)}
        query_idx = [id_to_idx[pair.query_id] for pair in pairs]

        num_probes = 8
        while pairs and num_probes < self.hashing.table_buckets:
            num_probes = min(2 * num_probes, self.hashing.table_buckets)
            probed = self.hashing.probes(vectors, num_probes)
            hits = [
                (probed[i] == buckets[:, None]).any(axis=0)
                for i, buckets in zip(query_idx, true_buckets)
            ]
            cumulative_hits = np.logical_or.accumulate(hits, axis=1).sum(axis=0)
            if cumulative_hits[-1] >= (
                required_hits := math.ceil(target_recall * len(pairs))
            ):
                return int(cumulative_hits.searchsorted(required_hits)) + 1
        return self.hashing.table_buckets

    def nearest(self, queries_df: DataFrame, index_df: DataFrame) -> DataFrame:
        """Rank each query's candidates. Skewed cells are salted across a grid of tasks."""
        cell = expr(f"buckets[0] div {self.cell_buckets}")
        buckets = explode("cells").alias("buckets")
        queries_df = queries_df.select("id", "vector", buckets).withColumn("cell", cell)
        index_df = index_df.select("id", "vector", buckets).withColumn("cell", cell)
        num_parts = ceil(count("*") / self.task_rows).cast("int")
        query_parts_df = queries_df.groupBy("cell").agg(num_parts.alias("query_parts"))
        data_parts_df = index_df.groupBy("cell").agg(num_parts.alias("data_parts"))
        part_counts = measure(query_parts_df.join(data_parts_df, "cell"))

        def salt_and_replicate(df: DataFrame, side: str, other: str) -> DataFrame:
            return part_counts.join_to(df, ["cell"]).select(
                *df.columns,
                pmod(F.hash("id"), f"{side}_parts").alias(f"{side}_part"),
                explode(sequence(lit(0), col(f"{other}_parts") - 1)).alias(
                    f"{other}_part"
                ),
            )

        def rerank(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
            return pa.table(self._rerank(query_table, data_table).found())

        grouped = salt_and_replicate(queries_df, "query", "data").groupBy(*_TASK_KEYS)
        grouped = grouped.cogroup(
            salt_and_replicate(index_df, "data", "query").groupBy(*_TASK_KEYS)
        )
        candidates_df = grouped.applyInArrow(rerank, _CANDIDATES)
        return rank_candidates(candidates_df.repartition("query_id").distinct(), self.k)

    def _rerank(self, query_table: pa.Table, data_table: pa.Table) -> TopKScores:
        top_k = TopKScores(query_table["id"].to_numpy(), self.k)
        ids = data_table["id"].to_numpy()
        queries = as_matrix(query_table["vector"], self.dimensions)
        data = as_matrix(data_table["vector"], self.dimensions)
        unit_queries = _l2_normalize(queries)
        unit_data = _l2_normalize(data)
        query_buckets = _rows_by_bucket(query_table)
        data_buckets = _rows_by_bucket(data_table)
        for bucket in query_buckets.keys() & data_buckets.keys():
            data_idx = data_buckets[bucket]
            batch_size = max(1, _TILE_SIZE // len(data_idx))
            for start in range(0, len(query_buckets[bucket]), batch_size):
                query_idx = query_buckets[bucket][start : start + batch_size]
                scores = unit_queries[query_idx] @ unit_data[data_idx].T
                rows, cols = top_k.shortlist(
                    query_idx, ids[data_idx], scores, _ROUNDING_TOLERANCE
                )
                rows, cols = query_idx[rows], data_idx[cols]
                top_k.add(
                    rows, ids[cols], _cosine_similarities(queries[rows], data[cols])
                )
        return top_k


def _rows_by_bucket(table: pa.Table) -> dict[int, np.ndarray]:
    lists = table["buckets"].combine_chunks()
    buckets = pc.list_flatten(lists).to_numpy()
    row_idx = pc.list_parent_indices(lists).to_numpy()
    order = np.argsort(buckets)
    unique_buckets, starts = np.unique(buckets[order], return_index=True)
    return dict(zip(unique_buckets.tolist(), np.split(row_idx[order], starts[1:])))


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosine similarity row-wise, so a pair gets an identical score in every task."""
    norms = np.sqrt((left * left).sum(axis=1)) * np.sqrt((right * right).sum(axis=1))
    return (left * right).sum(axis=1) / norms


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    step = max(1, max_rows)
    return (
        batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
    )
