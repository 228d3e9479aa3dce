"""Tests for line deduplication against a pure-Python reference implementation."""

import random

import pytest

from fareloom.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from fareloom.llm.queries import deduplicated_lines
from fareloom.llm.queries_sql import DEDUPLICATED_LINES_SQL
from tests.llm.support import (
    NO_BROADCAST_CONF,
    documents,
    preserves_colliding_columns,
    run_corpus_sql,
    with_colliding_columns,
)
from tests.support import assert_same_rows, to_sorted_tuples


def brute_force_line_dedup(texts, window_lines):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window in zip(
            *(non_blank_indices[shift:] for shift in range(window_lines))
        ):
            content = tuple(lines[i].strip() for i in window)
            if content in seen:
                removed_indices.update(range(window[0], window[-1] + 1))
            seen.add(content)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append((doc_id, deduped_text, len(removed_indices)))
    return results


def test_removes_duplicate_windows_after_first_occurrence(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\nc\nd\ny",
        "a\nb\nx",
        " b\r\n\nc\nd\n",
        "z\nz\nz\nz",
    ]
    assert to_sorted_tuples(remove_repeated_lines(documents(spark, texts))) == [
        (0, "a\nb\nc\nd", 0),
        (1, "x\ny", 4),
        (2, "a\nb\nx", 0),
        (3, "", 4),
        (4, "z", 3),
    ]


@pytest.mark.parametrize(
    "window_lines, settings", [(3, {}), (3, NO_BROADCAST_CONF), (1, {})]
)
def test_matches_brute_force_on_skewed_random_lines(
    spark, configure, window_lines, settings
):
    configure(settings)
    rng = random.Random(1)
    lines = [*"abcdefghé", "", " ", "a\r", "ab"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(30))) for _ in range(150)]
    texts[::3] = [f"{text}\nterms\nof\nuse" for text in texts[::3]]
    result_df = remove_repeated_lines(
        documents(spark, texts).repartition(5), window_lines
    )
    assert sorted(to_sorted_tuples(result_df)) == brute_force_line_dedup(
        texts, window_lines
    )


def test_matches_brute_force_on_long_document(spark):
    texts = ["\n".join(str(i % 60_000) for i in range(100_000))]
    assert to_sorted_tuples(
        remove_repeated_lines(documents(spark, texts))
    ) == brute_force_line_dedup(texts, 3)


def test_handles_edge_case_rows_and_column_collisions(spark):
    text = "a\nb\nc"
    edge_cases = [
        (None, text),
        (None, text),
        (1, text),
        (1, f"{text}\nd"),
        (2, None),
        (3, ""),
    ]
    df = with_colliding_columns(documents(spark, edge_cases), "removed_lines")
    deduped_df = remove_repeated_lines(df)
    filtered_df = drop_repeated_lines(df)
    assert to_sorted_tuples(deduped_df.select("doc_id", "text", "removed_lines")) == [
        *((1, "", 3), (1, "d", 3), (2, None, 0), (3, "", 0)),
        *((None, text, 0), (None, text, 0)),
    ]
    assert to_sorted_tuples(filtered_df.select("doc_id", "text")) == [
        (1, "d"),
        (2, None),
        (3, ""),
        *edge_cases[:2],
    ]
    assert filtered_df.dtypes == df.dtypes and preserves_colliding_columns(deduped_df)
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_corpus_sql(DEDUPLICATED_LINES_SQL, sample_dir)
    assert_same_rows(deduplicated_lines(spark, sample_dir), expected)
