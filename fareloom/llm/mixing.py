"""Mix sources to target weights using hash-threshold sampling. Runs entirely in the JVM.

A source's target consists of a number of full passes plus a remainder. The remainder is sampled
from the documents whose hash is below a threshold. The threshold comes from a histogram of word
counts by hash bucket, refining only the boundary bucket, so the documents are never sorted.
Samples are nested: a larger target includes every document that a smaller one selects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from fareloom.functions import collection_literal
from fareloom.operators.lookup import CheckpointedTable, measure
from fareloom.operators.ranking import number_rows
from fareloom.sources.workspace import checkpoint

_HASH_BITS = 60
# Each round splits the boundary bucket into 2 ** _BITS_PER_ROUND buckets.
_BITS_PER_ROUND = 10
_QUOTA_COLUMNS = ("source_key", "source_size", "target", "passes")


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that sets the number of copies of each document in the planned corpus."""

    sizes: DataFrame
    quotas: CheckpointedTable
    seed: int

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weights: DataFrame,
        budget_ratio: float = 1.0,
        most_passes: float = 1.0,
        seed: int = 0,
    ) -> MixPlan:
        """Allocate `budget_ratio` times the corpus word count across the sources by weight.

        `weights` has `source` and `weight` columns. Null is a valid source, and sources without a
        positive weight are excluded. Each target is capped at `most_passes` times its source's word
        count, and the excess is redistributed among the other sources. A source's sampled word
        count is within half a document of its target. A null text has zero words. Rows that share a
        `doc_id`, including null, all count and are sampled together. Empty input gives an empty mix.
        """
        word_count = regexp_count(coalesce("text", lit("")), lit(r"[^\x20\x09-\x0D]+"))
        size = word_count.cast("long").alias("size")
        sizes = checkpoint(
            documents.select("doc_id", _source_key(), _sampling_hash(seed), size)
        )

        source_weights = weights.groupBy(_source_key()).agg(
            F.max("weight").cast("double").alias("weight")
        )
        sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
        sources = sources.join(source_weights, "source_key", "left")
        sources = sources.withColumn("weight", greatest("weight", lit(0.0)))
        return cls(
            sizes,
            _compute_sampling_thresholds(
                sizes, _allocate_word_budget(sources, budget_ratio, most_passes)
            ),
            seed,
        )

    def decisions(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, its source's `source_size` and `target`, and `copies`."""
        joined = self.quotas.join_to(self.sizes, ["source_key"])
        return joined.select(
            "doc_id", "size", "source_size", "target", _copies().alias("copies")
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the planned number of copies of each document, with its values unchanged."""
        packed = documents.select(
            struct("*").alias("row"), _source_key(), _sampling_hash(self.seed)
        )
        joined = self.quotas.join_to(packed, ["source_key"])
        return joined.select("row", explode(array_repeat(lit(0), _copies()))).select(
            "row.*"
        )


def cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    order = {"place": [asc_nulls_last("source")]}
    numbered = number_rows(documents.select("source").distinct(), order)
    weight = collection_literal(list(weights), "array<double>")[
        (col("place") - 1) % len(weights)
    ]
    return numbered.select("source", weight.alias("weight"))


def _allocate_word_budget(
    sources: DataFrame, budget_ratio: float, most_passes: float
) -> DataFrame:
    """Compute targets by raising the words per unit of weight until no new source hits its cap."""
    measured = measure(sources, words=F.sum("source_size"), weight=F.sum("weight"))
    budget = budget_ratio * (measured.statistics["words"] or 0)
    cap = col("source_size") * float(most_passes)
    weight = col("weight")

    words_per_weight = 0.0
    num_capped = 0
    capped_words = 0.0
    uncapped_weight = measured.statistics["weight"]
    while uncapped_weight:
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        is_capped = cap <= words_per_weight * weight
        previous_num_capped = num_capped
        num_capped, capped_words, uncapped_weight = measured.table.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == previous_num_capped:
            break
    return measured.table.withColumn("target", least(cap, words_per_weight * weight))


def _compute_sampling_thresholds(
    sizes: DataFrame, targets: DataFrame
) -> CheckpointedTable:
    """Compute each source's number of full `passes` and the hash `threshold` for its partial pass.

    While a source is being refined, `threshold` is the start of its boundary bucket and `missing`
    is the number of words still to be sampled from that bucket.
    """
    target_words = "CAST(round(target) AS BIGINT)"
    quotas = targets.selectExpr(
        *_QUOTA_COLUMNS[:-1],
        f"{target_words} div greatest(source_size, 1) AS passes",
        "0L AS threshold",
        f"{target_words} % greatest(source_size, 1) AS missing",
    )
    needs_refinement = col("missing") > 0
    for shift in range(_HASH_BITS - _BITS_PER_ROUND, -1, -_BITS_PER_ROUND):
        measured = measure(quotas, open=count_if(needs_refinement))
        if not measured.statistics["open"]:
            return measured
        candidates = measured.part(needs_refinement, "*").join_to(sizes, ["source_key"])
        boundary_rows = candidates.filter(
            _bucket_start(shift + _BITS_PER_ROUND) == col("threshold")
        )
        quotas = measured.table.filter(~needs_refinement).union(
            _refine_quotas(boundary_rows, shift)
        )
    return measure(quotas)


def _refine_quotas(boundary_rows: DataFrame, shift: int) -> DataFrame:
    """Narrow each quota to a bucket of 2 ** shift hashes; finalize it if that holds one document."""
    histogram = boundary_rows.groupBy(
        *_QUOTA_COLUMNS, "missing", _bucket_start(shift).alias("start")
    ).agg(
        F.sum("size").alias("words"),
        (F.min("draw") == F.max("draw")).alias("is_single"),
    )
    bucket_words = col("words")
    remaining_words = col("missing")
    is_single = col("is_single")
    preceding_words = (
        F.sum(bucket_words).over(Window.partitionBy("source_key").orderBy("start"))
        - bucket_words
    )
    buckets = histogram.withColumn("missing", remaining_words - preceding_words)
    is_sampled = is_single & (2 * remaining_words >= bucket_words)
    return buckets.filter(
        (remaining_words >= 0) & (remaining_words < bucket_words)
    ).select(
        *_QUOTA_COLUMNS,
        (col("start") + when(is_sampled, 1 << shift).otherwise(0)).alias("threshold"),
        when(is_single, 0).otherwise(remaining_words).alias("missing"),
    )


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _HASH_BITS).alias(
        "draw"
    )


def _source_key() -> Column:
    """Encode the source as a non-null join key, so that joins keep rows with a null source."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("source_key")


def _bucket_start(shift: int) -> Column:
    return shiftleft(shiftright("draw", shift), shift)


def _copies() -> Column:
    return (col("passes") + (col("draw") < col("threshold")).cast("int")).cast("int")
