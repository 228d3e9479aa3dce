"""Exact top-k inner product search, using cover trees over both the queries and the data.

Both sides are hash-partitioned by id into blocks of bounded size, and each block's tree is built
once and stored as table rows. Each task runs a dual-tree search on one pair of query and data
blocks, and Spark merges each query's top scores across the data blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence
from pyspark.sql.types import IntegralType

from fareloom.llm.cover_tree import CoverTree, DualTreeSearch, build_cover_tree
from fareloom.llm.vectors import TopKScores, Vectors, as_matrix, rank_candidates

_BLOCK_PAIR_KEYS = ("query_block", "data_block")


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int = 32_768
) -> DataFrame:
    """Return the top k inner products per query: `query_id`, 1-based `rank`, `id` and `score`.

    Both inputs require `id` and `vector`; other columns are ignored. A query never matches its own
    id, and ties go to the smaller id. Rows with a null id or vector, or with a null or non-finite
    component, are dropped. Rows are deduplicated by id, keeping the greatest vector.
    Shorter vectors are zero-padded. If either input is empty, the result is empty.

    Integer vectors produce exact long scores, clamped to that type's range; other vectors produce
    doubles. Each task holds about `block_rows` vectors from each side.
    """
    queries, data = Vectors.usable(queries), Vectors.usable(data)
    dimensions = max(queries.dimensions, data.dimensions)
    element_types = (
        side.table.schema["vector"].dataType.elementType for side in (queries, data)
    )
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )

    def search_block_pair(query_nodes: pa.Table, data_nodes: pa.Table) -> pa.Table:
        matches = TopKScores(np.empty(0, np.int64), k).found()
        if len(query_nodes) and len(data_nodes):
            # Doubles represent integers exactly only up to 2 ** 53.
            may_lose_precision = (
                dimensions * _max_abs_value(query_nodes) * _max_abs_value(data_nodes)
                >= 2**53
            )
            dtype = np.longdouble if is_integral and may_lose_precision else np.float64
            trees = (
                _tree_from_nodes(nodes, dimensions, dtype)
                for nodes in (query_nodes, data_nodes)
            )
            matches = DualTreeSearch(*trees, k).run().found()
        if is_integral:
            matches["score"] = (
                matches["score"].clip(-(2**63), 2**63 - 1).astype(np.int64)
            )
        return pa.table(matches)

    num_query_blocks, num_data_blocks = (
        math.ceil(side.count / block_rows) or 1 for side in (queries, data)
    )
    query_nodes = _build_tree_nodes(
        queries.table, "query_block", num_query_blocks, dimensions
    )
    data_nodes = _build_tree_nodes(
        data.contenders(k), "data_block", num_data_blocks, dimensions
    )
    query_groups = query_nodes.withColumn(
        "data_block", _explode_range(num_data_blocks)
    ).groupBy(*_BLOCK_PAIR_KEYS)
    data_groups = data_nodes.withColumn(
        "query_block", _explode_range(num_query_blocks)
    ).groupBy(*_BLOCK_PAIR_KEYS)
    schema = f"query_id long, id long, score {'long' if is_integral else 'double'}"
    return rank_candidates(
        query_groups.cogroup(data_groups).applyInArrow(search_block_pair, schema), k
    )


def _build_tree_nodes(
    vectors: DataFrame, block_column: str, num_blocks: int, dimensions: int
) -> DataFrame:
    """Hash-partition the vectors into blocks and add each vector's cover tree node columns."""

    def build_tree(rows: pa.Table) -> pa.Table:
        order, tree_columns = build_cover_tree(as_matrix(rows["vector"], dimensions))
        return pa.table(
            dict(zip(rows.column_names, rows.take(order).columns)) | tree_columns
        )

    partitioned = vectors.withColumn(block_column, pmod(F.hash("id"), lit(num_blocks)))
    schema = f"{partitioned.schema.toDDL()}, node long, parent long, size long, radius double"
    return partitioned.groupBy(block_column).applyInArrow(build_tree, schema)


def _tree_from_nodes(nodes: pa.Table, dimensions: int, dtype: type) -> CoverTree:
    nodes = nodes.sort_by("node")
    tree_columns = (nodes[name].to_numpy() for name in ("parent", "size", "radius"))
    return CoverTree(
        nodes["id"].to_numpy(),
        as_matrix(nodes["vector"], dimensions, dtype),
        *tree_columns,
    )


def _max_abs_value(nodes: pa.Table) -> float:
    return np.abs(pc.list_flatten(nodes["vector"]).to_numpy().astype(np.float64)).max(
        initial=0
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
