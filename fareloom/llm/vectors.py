"""Shared vector search utilities: input validation, matrix conversion and top-k selection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    forall,
    isnotnull,
    row_number,
    size,
)

from fareloom.llm.columns import digest


@dataclass(frozen=True)
class Vectors:
    """An (`id`, `vector`) table with unique ids, plus its row count and maximum vector length."""

    table: DataFrame
    count: int
    dimensions: int

    @classmethod
    def usable(cls, df: DataFrame) -> Vectors:
        """Keep rows with a non-null id and a finite vector, taking the maximum vector per id."""
        is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
        table = df.filter(isnotnull("id") & is_finite).select(
            col("id").cast("long"), "vector"
        )
        summary = table.agg(F.count("*"), count_distinct("id"), F.max(size("vector")))
        row_count, id_count, dimensions = summary.first()
        if row_count > id_count:
            table = table.groupBy("id").agg(F.max("vector").alias("vector"))
        return cls(table, id_count, max(1, dimensions or 0))

    def contenders(self, k: int) -> DataFrame:
        """Return the rows that can appear in a query's top k, with ties broken by smallest id.

        Keeps the first k + 1 duplicates of each vector, as one may be the query itself. Spark
        applies the limit in each task before the shuffle, so a very common vector causes no skew.
        """
        row_num = row_number().over(
            Window.partitionBy(*digest(col("vector"))).orderBy("id")
        )
        return (
            self.table.withColumn("copy", row_num)
            .filter(col("copy") <= k + 1)
            .drop("copy")
        )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int, dtype=np.float64
) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padding shorter vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dimensions), dtype)
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top k scores with a one-based `rank`, breaking ties by smallest id."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked_df = candidates.select("query_id", rank.alias("rank"), "id", "score")
    return ranked_df.filter(col("rank") <= k)


class TopKScores:
    """Tracks the top k scores per query within a task, breaking ties by smallest id."""

    def __init__(self, query_ids: np.ndarray, k: int, dtype=np.float64) -> None:
        self.query_ids, self.k = query_ids, k
        self.scores = np.full((len(query_ids), k), -np.inf, dtype)
        self.ids = np.zeros((len(query_ids), k), np.int64)

    @property
    def kth(self) -> np.ndarray:
        return self.scores[:, -1]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top k from a score matrix with a row per query index and a column per id."""
        rows, columns = self.shortlist(query_indices, ids, scores)
        self.add(query_indices[rows], ids[columns], scores[rows, columns])

    def shortlist(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        tolerance: float = 0.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row and column indices of scores that may be in the top k, within `tolerance`."""
        is_candidate = scores >= self.kth[query_indices, None] - tolerance
        if np.count_nonzero(is_candidate) > 4 * self.k * len(query_indices):
            pivot = -self.k - 1
            is_candidate &= (
                scores >= np.partition(scores, pivot, axis=1)[:, [pivot]] - tolerance
            )
        return np.nonzero(is_candidate)

    def add(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge distinct (query, id) pairs, skipping self-matches and pairs already stored."""
        is_stored = (self.ids[query_indices] == ids[:, None]) & (
            self.scores[query_indices] > -np.inf
        )
        is_new = ~is_stored.any(axis=1) & (self.query_ids[query_indices] != ids)
        updated = np.unique(query_indices[is_new])
        query_indices = np.concatenate([updated.repeat(self.k), query_indices[is_new]])
        ids = np.concatenate([self.ids[updated].ravel(), ids[is_new]])
        scores = np.concatenate([self.scores[updated].ravel(), scores[is_new]])
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            query_indices[order].searchsorted(updated)[:, None] + np.arange(self.k)
        ]
        self.ids[updated], self.scores[updated] = ids[top_k], scores[top_k]

    def found(self) -> dict[str, np.ndarray]:
        """Return all stored pairs as `query_id`, `id` and `score` columns."""
        stored = np.nonzero(self.scores > -np.inf)
        query_ids = self.query_ids[stored[0]]
        return {
            "query_id": query_ids,
            "id": self.ids[stored],
            "score": self.scores[stored],
        }
