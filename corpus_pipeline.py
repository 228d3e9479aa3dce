"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the columns of the
documents table, including extra columns of any name. Texts are never truncated, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fareloom.llm.jaccard_join import drop_near_duplicates
from fareloom.llm.line_dedup import drop_repeated_lines
from fareloom.llm.packing import pack_documents
from fareloom.llm.queries import (
    default_tokenizer_path,
    production_mix,
    read_corpus_table,
)
from fareloom.llm.toxicity import ToxicityModel, drop_toxic
from fareloom.sources.saved import VersionedTable
from fareloom.sources.workspace import resolve_output_dir


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop every document scored as toxic.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null text is
    scored as an empty string.
    """
    return drop_toxic(
        docs, ToxicityModel.train(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows and drop documents that become empty as a result.

    Each window is kept in the document with the lowest `doc_id` (nulls first). Rows whose text was
    already null or empty are kept, and duplicate rows get the same text. `n_chars` is recomputed,
    and is null for null text.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles.

    Each cluster keeps one row, the one with the lowest `doc_id` (nulls last), even if that row is
    duplicated. Texts that are null or contain no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source matches its target weight.

    A null source is treated as its own source, and null text counts as zero words. Within a source,
    rows with the same `doc_id` (including null) are sampled together.
    """
    return production_mix(docs).apply(docs)


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the token ids of each document chunk and its position in a 2048-token sequence.

    Every row is packed, including those with null or duplicate ids; null or empty text becomes a
    single end token. Chunks of equal length are ordered by id, and the two copies of an upsampled
    document go to different sequences. Columns other than `doc_id` and `text` are ignored.
    """
    return pack_documents(docs, default_tokenizer_path(), copies_apart=True)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed_by_source),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks.

    Each stage's output is written to Parquet and read back by the next stage. Rerunning with the
    same `output_dir` skips stages already saved there, so use a new directory for new input.
    """
    resolved_output_dir = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = VersionedTable(spark, resolved_output_dir, name)
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, sf_dir))
        )
    return docs
