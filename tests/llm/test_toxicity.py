"""Tests for compression-distance toxicity scoring. All texts and insults are synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from fareloom.llm.queries import read_corpus_table, toxicity_scores
from fareloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    _sample_by_class,
    drop_toxic,
    score_toxicity,
)
from fareloom.operators.columns import literal_table
from tests.llm.support import (
    documents,
    preserves_colliding_columns,
    with_colliding_columns,
    words,
)
from tests.support import to_sorted_tuples

INSULTS = ["blorkhead", "snivelgrub", "mudwit", "gribbler", "dunderclod"]


def text(seed, insult_count=0, length=120):
    rng = random.Random(seed)
    tokens = words(length, seed, vocabulary=800)
    for _ in range(insult_count):
        tokens[rng.randrange(length)] = rng.choice(INSULTS)
    return " ".join(tokens)


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, toxic int")


def scores(spark, model, texts):
    scored_df = score_toxicity(documents(spark, texts), model).orderBy("doc_id")
    return [row.score for row in scored_df.collect()]


@pytest.fixture(scope="module")
def labelled(spark):
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    return documents(
        spark, [text(doc_id, 4 * label) for doc_id, label in label_rows]
    ), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(labelled):
    return ToxicityModel.train(with_colliding_columns(labelled[0]), labelled[1])


def test_classifies_unseen_texts(spark, model):
    assert (
        max(scores(spark, model, [text(seed) for seed in range(1000, 1100)]))
        < TOXICITY_THRESHOLD
    )
    assert (
        min(scores(spark, model, [text(seed, 3) for seed in range(1000, 1100)]))
        >= TOXICITY_THRESHOLD
    )


def test_detects_uppercase_insults_at_end_of_long_text(spark, model):
    long_text = text(1, length=50_000)
    clean_score, toxic_score = scores(
        spark, model, [long_text, f"{long_text} {text(2, 30).upper()}"]
    )
    assert clean_score < TOXICITY_THRESHOLD <= toxic_score


def test_ignores_insults_embedded_in_other_words(spark, model):
    embedded_insults = " ".join(f"un{insult}" for insult in INSULTS)
    assert (
        scores(spark, model, [f"{text(1)} {embedded_insults}"])[0] < TOXICITY_THRESHOLD
    )


def test_scores_null_empty_and_duplicate_rows(spark, model):
    null_score, empty_score, unicode_score = scores(
        spark, model, [None, "", "日本語 🙂\n\x00"]
    )
    assert (
        0 <= null_score == empty_score < TOXICITY_THRESHOLD
        and unicode_score < TOXICITY_THRESHOLD
    )
    assert (
        len(
            set(scores(spark, model, [(doc_id, text(5, 3)) for doc_id in (1, 1, None)]))
        )
        == 1
    )
    assert scores(spark, model, []) == []


def test_preserves_extra_columns(spark, model):
    df = with_colliding_columns(documents(spark, [text(1), text(2, 5)]), "score")
    assert dict(score_toxicity(df, model).dtypes)["score"] == "double"
    filtered_df = drop_toxic(df, model)
    assert to_sorted_tuples(filtered_df.select("doc_id", "score")) == [(0, "extra")]
    assert preserves_colliding_columns(filtered_df)


@pytest.mark.parametrize(
    "given, score",
    [
        ([], 0.0),
        ([(0, 0), (1, None), (9, 1), (None, 1)], 0.0),
        ([(0, 0), (0, 1), (1, 1)], 1.0),
    ],
)
def test_score_falls_back_to_class_prior_when_class_is_missing(spark, given, score):
    model = ToxicityModel.train(documents(spark, ["a", None]), labels(spark, given))
    assert scores(spark, model, ["a", None]) == [score, score]


def test_trains_with_one_example_per_class(spark):
    model = ToxicityModel.train(
        documents(spark, ["mudwit", None]), labels(spark, [(0, 1), (1, 0)])
    )
    assert all(0 <= score <= 1 for score in scores(spark, model, ["mudwit", None]))


def test_training_on_small_sample_is_independent_of_partitioning(labelled):
    documents_df, labels_df = labelled
    baseline_model = ToxicityModel.train(
        documents_df, labels_df, sample_documents=40, sample_bytes=20_000
    )
    repartitioned_model = ToxicityModel.train(
        documents_df.repartition(7), labels_df.repartition(3), 40, 20_000
    )
    assert baseline_model.dictionaries == repartitioned_model.dictionaries
    assert baseline_model.coefficients == pytest.approx(
        repartitioned_model.coefficients
    )


def test_sample_size_is_bounded_with_duplicate_ids(spark):
    documents_df = documents(spark, [(seed % 2, text(seed)) for seed in range(200)])
    assert (
        len(
            _sample_by_class(
                documents_df, labels(spark, [(0, 0), (1, 1)]), 10, 1_000_000
            )
        )
        == 20
    )


def held_out_scores(spark, data_dir):
    labels_df = read_corpus_table(spark, data_dir, "labels")
    return (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )


def test_held_out_auc_is_high_with_dozens_of_toxic_examples(spark, sample_dir):
    scores_by_label = held_out_scores(spark, sample_dir).groupby("toxic")["score"]
    clean_scores, toxic_scores = (
        class_scores.to_numpy() for _, class_scores in scores_by_label
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9


def test_held_out_precision_and_recall_are_high_with_hundreds_of_toxic_examples(
    spark, sample_dir
):
    held_out_pdf = held_out_scores(spark, str(Path(sample_dir).with_name("sf0.1")))
    true_positives = (held_out_pdf["predicted"] & held_out_pdf["toxic"]).sum()
    assert true_positives > 0.9 * max(
        held_out_pdf["predicted"].sum(), held_out_pdf["toxic"].sum()
    )


def test_held_out_labels_do_not_leak_into_scores(spark, labelled, tmp_path):
    documents_df, labels_df = labelled
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.abs(col("toxic") - is_held_out.cast("int"))
    )
    results = []
    for name, df in {"given": labels_df, "flipped": flipped_labels_df}.items():
        documents_df.write.parquet(str(tmp_path / name / "documents.parquet"))
        df.write.parquet(str(tmp_path / name / "labels.parquet"))
        results.append(to_sorted_tuples(toxicity_scores(spark, str(tmp_path / name))))
    assert results[0] == results[1]
