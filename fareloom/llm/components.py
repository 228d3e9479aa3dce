"""Connected components of an edge list, computed in a logarithmic number of iterations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, isnotnull, least, lit

from fareloom.operators.lookup import CheckpointedTable, measure


def connected_components(edges_df: DataFrame) -> CheckpointedTable:
    """Label each `node` with its `component`, the minimum node id it is connected to.

    The minimum node of each component is omitted from the result. `edges_df` has two columns of
    node ids. In each iteration, every node with a smaller neighbour takes its minimum neighbour as
    its parent, and the resulting trees are contracted into their roots.
    """
    edges = _canonical_edges(edges_df)
    labels = edges.part(lit(False), "node", "component")
    while edges.row_count:
        roots = _find_roots(
            edges.table.groupBy("node").agg(F.min("component").alias("component"))
        )
        labels = merge_labels(labels, roots)
        edges = _canonical_edges(
            relabel(relabel(edges.table, "node", roots), "component", roots)
        )
    return labels


def merge_labels(
    labels: CheckpointedTable, updates: CheckpointedTable
) -> CheckpointedTable:
    """Merge two label tables, where `updates` relabels the components assigned in `labels`."""
    if not updates.row_count:
        return labels
    return measure(relabel(labels.table, "component", updates).union(updates.table))


def relabel(df: DataFrame, column: str, labels: CheckpointedTable) -> DataFrame:
    """Replace each node id in `column` with its component id."""
    return (
        _with_label(df, column, labels)
        .withColumn(column, _label_or_node_id(column))
        .select(df.columns)
    )


def _canonical_edges(df: DataFrame) -> CheckpointedTable:
    endpoints = greatest(*df.columns).alias("node"), least(*df.columns).alias(
        "component"
    )
    return measure(df.select(*endpoints).filter("node != component").distinct())


def _find_roots(parents_df: DataFrame) -> CheckpointedTable:
    """Find each node's root by pointer jumping, doubling the distance in each iteration."""
    pointers = measure(parents_df)
    while True:
        ancestors_df = _with_label(pointers.table, "component", pointers)
        if ancestors_df.filter(isnotnull("label")).isEmpty():
            return pointers
        pointers = measure(
            ancestors_df.select(
                "node", _label_or_node_id("component").alias("component")
            )
        )


def _with_label(df: DataFrame, column: str, labels: CheckpointedTable) -> DataFrame:
    return replace(labels, table=labels.table.toDF(column, "label")).join_to(
        df, [column], "left"
    )


def _label_or_node_id(column: str) -> Column:
    return coalesce("label", column)
