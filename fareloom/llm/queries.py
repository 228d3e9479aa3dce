"""Queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from fareloom.llm.approximate_search import nearest_neighbours
from fareloom.llm.exact_search import top_inner_products
from fareloom.llm.jaccard_join import near_duplicate_groups
from fareloom.llm.line_dedup import remove_repeated_lines
from fareloom.llm.main_text import extract_main_text
from fareloom.llm.mixing import MixPlan, cyclic_weights
from fareloom.llm.packing import tokenize_and_chunk, pack_chunks
from fareloom.llm.personal_data import SpanModel, find_personal_data
from fareloom.llm.personal_spans import RULE_BASED_KINDS
from fareloom.llm.sharding import document_size, shard_documents
from fareloom.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, score_toxicity
from fareloom.operators.parallelism import ensure_min_partitions


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{table_name}.parquet"))


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def production_mix(documents_df: DataFrame) -> MixPlan:
    """Plan a mix with cyclic source weights 5, 2, 1, sampling 150% of words in up to two epochs."""
    return MixPlan.plan(
        documents_df, cyclic_weights(documents_df, (5, 2, 1)), 1.5, most_passes=2
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on all labels except a 25% `held_out` split."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    scored_df = score_toxicity(
        ensure_min_partitions(documents_df),
        ToxicityModel.train(documents_df, labels_df),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by quantized inner product for every 50th embedding."""
    quantized = transform("embedding", lambda x: _finite_floor(256 * x.cast("double")))
    neighbours_df = top_inner_products(
        *_load_queries_and_data(spark, data_dir, quantized), k=5
    )
    return neighbours_df.withColumnRenamed("id", "vec_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a SHA-256 hash of the rule-based spans."""
    documents_df = ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents")
    )
    spans_df = find_personal_data(documents_df, SpanModel.train(documents_df))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(strings, ",")

    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        sha2(serialize_spans(filter_spans(*RULE_BASED_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages_df = extract_main_text(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "pages"))
    )
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 16 shards of roughly equal size in bytes."""
    return shard_documents(read_corpus_table(spark, data_dir, "documents"), 16).select(
        "doc_id",
        document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for every 50th embedding."""
    neighbours_df = nearest_neighbours(
        *_load_queries_and_data(spark, data_dir, col("embedding")), k=5
    )
    return neighbours_df.withColumnRenamed("id", "vec_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across all documents, keeping the first occurrence."""
    deduplicated_df = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select("doc_id", "text", "removed_lines")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each chunk's sequence and offset."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    chunks_df = tokenize_and_chunk(
        ensure_min_partitions(documents_df), tokenizer_path or default_tokenizer_path()
    )
    checksums_df = chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_chunks(checksums_df, documents_df.count())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix samples per document, including repeats."""
    decisions_df = production_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).decisions()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return decisions_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents_df, shingle_words=4, similarity=0.85)


def _load_queries_and_data(
    spark: SparkSession, data_dir: str, vector: Column
) -> tuple[DataFrame, DataFrame]:
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(col("vec_id").alias("id"), vector.alias("vector"))
    return vectors_df.filter(col("id") % 50 == 0), vectors_df


def _finite_floor(value: Column) -> Column:
    return when(F.abs(value) < float("inf"), floor(value))
