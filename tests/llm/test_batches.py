"""Tests for the size of the text batches passed to each task. All texts are synthetic."""

import pytest

from fareloom.llm import packing
from fareloom.llm.batches import BATCH_BYTES_SETTING, text_slices, use_small_batches
from fareloom.llm.queries import default_tokenizer_path


def test_tokenizer_input_batch_size_is_bounded(spark, monkeypatch):
    def text_slices_with_size_check(batches):
        for batch in batches:
            assert batch.nbytes < 3_000_000
            yield from text_slices([batch])

    spark.conf.unset(BATCH_BYTES_SETTING)
    monkeypatch.setattr(packing, "text_slices", text_slices_with_size_check)
    df = spark.range(1000, numPartitions=1).selectExpr(
        "id doc_id", "repeat(' word', 2000) text"
    )
    assert packing.tokenize_and_chunk(df, default_tokenizer_path()).count() == 1000


def test_explicit_session_batch_size_is_not_overridden(spark, configure):
    configure({BATCH_BYTES_SETTING: 50_000_000})
    configured_size = spark.conf.get(BATCH_BYTES_SETTING)
    use_small_batches(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == configured_size
