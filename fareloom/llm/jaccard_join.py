"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

Matches are found by T-occurrence search (see `divide_skip`) in blocks of bounded size. Spark
ensures that every candidate pair that is not yet connected ends up together in some block:

1. Exact duplicates are collapsed into one node.
2. A prefilter drops a node if too many of its smallest hashes occur in no other node. This reads a
   quarter of the shingles and leaves few nodes whose full sets have to be processed.
3. The remaining nodes sort their shingles by exact frequency. Two nodes can match only if they
   share one of their rarest shingles (prefix filtering), so boilerplate generates no candidates.
4. Each node is searched in the block of its leader, the most representative node with which it
   shares a rare shingle. Oversized groups are split, with the leader replicated to every part.
5. A node that still shares a rare shingle with a larger component is searched in those blocks too.

No step enumerates all pairs within a near-duplicate group, and none drops a possible match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from fareloom.llm.batches import (
    list_array,
    lengths_to_offsets,
    text_slices,
    use_small_batches,
)
from fareloom.llm.columns import DIGEST_COLUMNS, pack_and_join, digest
from fareloom.llm.components import connected_components, merge_labels, relabel
from fareloom.llm.divide_skip import link_similar_sets
from fareloom.llm.shingles import shingle_sets
from fareloom.operators.lookup import CheckpointedTable, join_lookup, measure
from fareloom.sources.workspace import checkpoint

_BLOCK_SHINGLES = 32_000
# The prefilter reads enough hashes to cover one in N of the shared shingles a match requires.
_PREFILTER_OVERLAP = 8
# Each set counts as at least this many shingles, which also bounds the number of sets per block.
_MIN_WEIGHT = 64


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, its component's smallest id.

    Two documents are connected if the Jaccard similarity of their shingle sets (see `shingle_sets`)
    is at least `similarity`, compared in integer arithmetic. A text that is null or has no words
    matches nothing, not even its duplicates. Every row is treated as a document, even with a
    duplicate or null id, but `component_id` is null only if all ids in the group are null. Other
    columns are ignored, and empty input gives an empty result. Each task searches about
    `block_shingles` shingles at a time, and at most twice that.
    """
    members = _members(documents, shingle_words, similarity, block_shingles)
    with_min_id = _join_group_min(members, col("doc_id"), "left")
    component_id = coalesce("least", "doc_id").alias("component_id")
    return with_min_id.select("doc_id", col("size").alias("n_shingles"), component_id)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `near_duplicate_groups`.

    The row with the smallest `doc_id` (nulls last) is kept, with ties broken by a hash of the row's
    values. A row is never dropped just because it shares an id with a dropped row. Texts that are
    null or have no words are always kept.
    """

    def build_document_keys(text_digest: Sequence[Column | str]) -> dict[str, Column]:
        return {
            name: xxhash64("doc_id", part)
            for name, part in zip(DIGEST_COLUMNS, text_digest)
        }

    members = _members(documents, shingle_words, similarity, _BLOCK_SHINGLES)
    sort_key = struct(isnull("doc_id").alias("is_unnamed"), "doc_id", *DIGEST_COLUMNS)
    ranked = _join_group_min(members, sort_key, "inner")
    ranked = ranked.withColumns(
        {"is_first": sort_key == col("least"), **build_document_keys(DIGEST_COLUMNS)}
    )
    key_counts = (
        ranked.groupBy(*DIGEST_COLUMNS, "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    duplicates = measure(key_counts.drop("count"), repeated=count_if("is_first"))

    join_keys = build_document_keys(digest(col("text")))
    deduplicated = pack_and_join(documents, duplicates, "anti", **join_keys).select(
        "row"
    )
    if duplicates.statistics["repeated"]:
        tied_rows = pack_and_join(
            documents,
            duplicates.part(col("is_first"), *DIGEST_COLUMNS),
            "semi",
            **join_keys,
        )
        canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            tied_rows.groupBy(*DIGEST_COLUMNS).agg(canonical_row).select("row")
        )
    return deduplicated.select("row.*")


def _members(
    documents: DataFrame, shingle_words: int, similarity: float, block_shingles: int
) -> DataFrame:
    """Return each row's `doc_id`, text digest, shingle set `size` and component label (`node`)."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {similarity}."
        )
    join = _JaccardJoin(
        shingle_words, Fraction(similarity).limit_denominator(10**6), block_shingles
    )
    sketches = join.sketches(documents)
    sets = join.whole_sets(
        documents, _prefilter_nodes(sketches.filter("node = row_number"))
    )
    labels = join.components(sets)
    return relabel(
        sketches.select("doc_id", *DIGEST_COLUMNS, "size", "node"), "node", labels
    )


def _join_group_min(members: DataFrame, value: Column, how: str) -> DataFrame:
    """Join members to their group's minimum `value` as `least`, for groups with multiple rows."""
    groups = members.groupBy("node").agg(
        F.min(value).alias("least"), F.count("*").alias("rows")
    )
    return join_lookup(members, groups.filter("rows > 1").drop("rows"), ["node"], how)


@dataclass(frozen=True)
class _JaccardJoin:
    shingle_words: int
    similarity: Fraction
    block_shingles: int

    def sketches(self, documents: DataFrame) -> DataFrame:
        """Compute each row's shingle set `size` and its smallest hashes, `least_hashes`.

        `node` identifies the first row with the same text. At most `spare` of the hashes can be
        missing from the sketch of a matching document.
        """

        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, texts in text_slices(batches):
                sets = list(shingle_sets(texts, self.shingle_words))
                sizes = np.array([len(shingles) for shingles in sets])
                # A matching pair's j smallest shared hashes are among each set's smallest
                # size - overlap + j. The smallest possible match sets how many both sketches hold.
                min_overlaps = self._least_overlap(sizes)
                sketch_sizes = (
                    sizes
                    - min_overlaps
                    + _ceil_divide(min_overlaps, _PREFILTER_OVERLAP)
                )
                min_shared = _ceil_divide(
                    self._least_overlap(min_overlaps), _PREFILTER_OVERLAP
                )
                smallest_hashes = np.concatenate(
                    [shingles[:count] for shingles, count in zip(sets, sketch_sizes)]
                )
                new_columns = [
                    sizes,
                    sketch_sizes - min_shared,
                    list_array(lengths_to_offsets(sketch_sizes), smallest_hashes),
                ]
                names = [*rows.column_names, "size", "spare", "least_hashes"]
                yield pa.record_batch(rows.columns + new_columns, names)

        use_small_batches(documents.sparkSession)
        texts = documents.select("doc_id", *digest(col("text")), "text")
        key_schema = texts.drop("text").schema.toDDL()
        rows = texts.mapInArrow(
            compute_sketches,
            f"{key_schema}, size long, spare long, least_hashes array<long>",
        )
        rows = checkpoint(rows.withColumn("row_number", monotonically_increasing_id()))

        texts = rows.filter("size > 0").groupBy(*DIGEST_COLUMNS)
        text_counts = texts.agg(
            F.min("row_number").alias("first"), F.count("*").alias("copies")
        )
        rows = join_lookup(
            rows,
            text_counts.filter("copies > 1").drop("copies"),
            DIGEST_COLUMNS,
            "left",
        )
        return rows.withColumn("node", coalesce("first", "row_number"))

    def whole_sets(self, documents: DataFrame, nodes: DataFrame) -> DataFrame:
        """Compute the full set of `shingles` for each of the given nodes."""

        def compute_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, texts in text_slices(batches):
                sets = list(shingle_sets(texts, self.shingle_words))
                offsets = lengths_to_offsets([len(shingles) for shingles in sets])
                yield rows.append_column(
                    "shingles", list_array(offsets, np.concatenate(sets))
                )

        texts = join_lookup(
            documents.select(*digest(col("text")), "text"), nodes, DIGEST_COLUMNS
        )
        texts = texts.select("node", "text").dropDuplicates(["node"])
        return checkpoint(
            texts.mapInArrow(compute_shingles, "node long, shingles array<long>")
        )

    def components(self, sets: DataFrame) -> CheckpointedTable:
        prefixes = checkpoint(self._rarest_shingles(sets))
        postings = prefixes.withColumn("shingle", explode("shingles")).drop("shingles")
        leader_groups = self._in_parts(_assign_leaders(postings), "leader")
        assignments = checkpoint(
            leader_groups.withColumn("block", xxhash64("leader", "part"))
        )
        initial_members = assignments.select(
            explode(F.array("node", "leader")).alias("node"), "block"
        )
        labels = self._search(
            initial_members.distinct().withColumn("component", col("node")), sets
        )

        candidate_blocks = measure(
            _find_candidate_blocks(postings, assignments, labels)
        )
        if not candidate_blocks.row_count:
            return labels
        probe_nodes = checkpoint(self._in_parts(candidate_blocks.table, "block"))
        parts = probe_nodes.select("block", "part").distinct()
        target_nodes = join_lookup(
            assignments.select("node", "block"), parts, ["block"]
        )
        block = xxhash64("block", "part")
        component = col("node").alias("component")
        members = probe_nodes.unionByName(target_nodes).select(
            "node", block.alias("block"), component
        )
        return merge_labels(
            labels, self._search(relabel(members, "component", labels), sets)
        )

    def _rarest_shingles(self, sets: DataFrame) -> DataFrame:
        """Return each matchable node's prefix of rarest `shingles`; a match's prefix must overlap it.

        `lone` counts the shingles unique to the node, which cap the size of a matching set at
        `largest_partner`. Most shingles at this stage occur in exactly two nodes, so only the
        others are joined back to their nodes.
        """
        postings = sets.select("node", explode("shingles").alias("shingle"))
        counts = checkpoint(_count_shingle_frequencies(postings).filter("uses != 2"))
        frequent = join_lookup(
            postings, counts.filter("uses > 2").drop("node"), ["shingle"]
        )
        node_stats = counts.filter("uses = 1").unionByName(frequent).groupBy("node")
        node_stats = node_stats.agg(
            sort_array(collect_list(struct("uses", "shingle"))).shingle.alias("marked"),
            count_if(col("uses") == 1).alias("lone"),
        )

        size = F.size("shingles").cast("long")
        num_unique = coalesce("lone", lit(0))
        ranked_shingles = coalesce("marked", F.array())
        by_frequency = concat(
            array_except("shingles", ranked_shingles),
            _slice(ranked_shingles, num_unique, size),
        )
        numerator, denominator = self.similarity.as_integer_ratio()
        prefix_length = (
            _floor_divide(size * (denominator - numerator), denominator)
            + 1
            - num_unique
        )
        max_match_size = (
            _floor_divide((size - num_unique) * (numerator + denominator), numerator)
            - size
        )
        return (
            sets.join(node_stats, "node", "left")
            .filter(prefix_length > 0)
            .select(
                "node",
                size.alias("size"),
                num_unique.alias("lone"),
                max_match_size.alias("largest_partner"),
                _slice(by_frequency, lit(0), prefix_length).alias("shingles"),
            )
        )

    def _in_parts(self, nodes: DataFrame, group_column: str) -> DataFrame:
        """Hash-partition each group into block-sized parts; return `node`, its group and `part`."""
        weight = F.sum(greatest("size", lit(_MIN_WEIGHT)))
        part_counts = nodes.groupBy(group_column).agg(
            ceil(weight / self.block_shingles).alias("parts")
        )
        joined = join_lookup(
            nodes, part_counts.filter("parts > 1"), [group_column], "left"
        )
        part = coalesce(pmod(xxhash64("node"), "parts"), lit(0))
        return joined.select("node", group_column, part.alias("part"))

    def _search(self, members: DataFrame, sets: DataFrame) -> CheckpointedTable:
        """Search every block and merge the components that match in any of them."""

        def search_block(block: pa.Table) -> pa.Table:
            sets = [shingles.values.to_numpy() for shingles in block["shingles"]]
            old_labels = block["component"].to_numpy()
            new_labels = link_similar_sets(sets, old_labels, self.similarity)
            return pa.table({"component": old_labels, "joins": new_labels}).filter(
                old_labels != new_labels
            )

        blocks = join_lookup(sets, members, ["node"]).drop("node").groupBy("block")
        return connected_components(
            blocks.applyInArrow(search_block, "component long, joins long")
        )

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return _ceil_divide(
            sizes * self.similarity.numerator, self.similarity.denominator
        )


def _prefilter_nodes(nodes: DataFrame) -> DataFrame:
    """Keep the nodes whose sketch has at most `spare` hashes that occur in no other sketch."""
    postings = nodes.select("node", explode("least_hashes").alias("shingle"))
    unique_counts = (
        _count_shingle_frequencies(postings).filter("uses = 1").groupBy("node").count()
    )
    joined = (
        nodes.filter("size > 0")
        .select("node", "spare", *DIGEST_COLUMNS)
        .join(unique_counts, "node", "left")
    )
    return joined.filter(coalesce("count", lit(0)) <= col("spare")).select(
        "node", *DIGEST_COLUMNS
    )


def _count_shingle_frequencies(postings: DataFrame) -> DataFrame:
    """Return each shingle's frequency (`uses`) and smallest `node`, its only node if unique."""
    return postings.groupBy("shingle").agg(
        F.count("*").alias("uses"), F.min("node").alias("node")
    )


def _assign_leaders(postings: DataFrame) -> DataFrame:
    """Assign nodes that share a rare shingle a `leader`, the one with the fewest unique shingles."""
    posting_lists = postings.groupBy("shingle")
    shingle_leaders = posting_lists.agg(
        F.min(struct("lone", "node")).alias("head"), F.count("*").alias("uses")
    )
    joined = join_lookup(
        postings, shingle_leaders.filter("uses > 1").drop("uses"), ["shingle"]
    )
    return checkpoint(
        joined.groupBy("node", "size").agg(F.min("head").node.alias("leader"))
    )


def _find_candidate_blocks(
    postings: DataFrame, assignments: DataFrame, labels: CheckpointedTable
) -> DataFrame:
    """Return each `node`, its `size` and every other `block` that may hold an undiscovered match.

    The smaller component probes the larger one's blocks, to avoid replicating huge components.
    """
    assignments = relabel(
        assignments.select("node", "block", col("node").alias("group")), "group", labels
    )
    assignments = join_lookup(
        assignments, assignments.groupBy("group").count(), ["group"]
    )
    postings = join_lookup(postings, assignments, ["node"]).withColumn(
        "rank", struct("count", "group")
    )

    bounds = (
        F.max("rank").alias("top"),
        F.min("rank").alias("low"),
        F.min("size").alias("least"),
    )
    block_stats = checkpoint(
        postings.groupBy("shingle", col("block").alias("host")).agg(*bounds)
    )
    shingle_stats = block_stats.groupBy("shingle").agg(
        F.max("top").alias("top"),
        F.min("least").alias("least"),
        ((F.min("low") < F.max("top")) & (F.count("*") > 1)).alias("is_contested"),
    )
    shared_shingles = measure(shingle_stats.filter("is_contested").drop("is_contested"))

    may_match = (col("rank") < col("top")) & (col("least") <= col("largest_partner"))
    probes = (
        shared_shingles.join_to(postings, ["shingle"])
        .filter(may_match)
        .drop("top", "least")
    )
    candidates = join_lookup(
        probes, shared_shingles.join_to(block_stats, ["shingle"], "semi"), ["shingle"]
    )
    candidates = candidates.filter(may_match & (col("host") != col("block")))
    return candidates.select("node", "size", col("host").alias("block")).distinct()


def _slice(array: Column, offset: Column, length: Column) -> Column:
    return F.slice(array, (offset + 1).cast("int"), length.cast("int"))


def _floor_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def _ceil_divide(values: np.ndarray, divisor: int) -> np.ndarray:
    return -(-values // divisor)
