"""Corpus-wide deduplication of repeated line sequences. Runs entirely in the JVM.

Every sliding window of consecutive lines is hashed, and only the hashes are shuffled to find each
window's first occurrence. Lines covered by later occurrences are merged into spans and removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    exists,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fareloom.llm.columns import (
    DIGEST_COLUMNS,
    pack_and_join,
    digest,
    evaluate_once,
    unpack,
)
from fareloom.operators.lookup import join_lookup, measure
from fareloom.sources.workspace import checkpoint

_LINE_WHITESPACE = " \t\v\f\r"


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate line windows from each row's `text` and add a `removed_lines` count.

    Lines are split on line feeds and trimmed for comparison. A window is `window_lines` consecutive
    non-blank lines, plus any blank lines between them. Its first occurrence, ordered by `doc_id`
    (nulls first) and then line number, is kept. All lines of later occurrences are removed, in the
    same document or another. A text with every line removed becomes an empty string.

    Null texts and texts with too few lines are unchanged. Rows with the same `doc_id` and `text`
    count as one document and get the same result. An existing `removed_lines` column is replaced.
    """
    deduplicated = _with_kept_lines(documents, window_lines)
    num_removed = coalesce(
        array_size(_split_lines(col("row.text"))) - array_size("kept"), lit(0)
    )
    return unpack(deduplicated, text=_deduplicated_text(), removed_lines=num_removed)


def drop_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Like `remove_repeated_lines`, but adds no column and drops documents that become blank."""
    deduplicated = _with_kept_lines(documents, window_lines)
    has_text = coalesce(exists("kept", lambda line: _trim_line(line) != ""), lit(True))
    return unpack(deduplicated.filter(has_text), text=_deduplicated_text())


def _deduplicated_text() -> Column:
    return coalesce(array_join("kept", "\n"), "row.text")


def _with_kept_lines(documents: DataFrame, window_lines: int) -> DataFrame:
    """Return each document as a `row` struct with its `kept` lines (null if none are removed)."""
    document_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    window_hashes = inline(_hash_line_windows(col("text"), window_lines))
    windows = documents.select(document_key.alias("document"), "text").select(
        "document", window_hashes
    )
    windows = checkpoint(windows)

    position = struct("document", "first_line")
    frequency = count("*").alias("uses")
    first_occurrences = windows.groupBy(*DIGEST_COLUMNS).agg(
        F.min(position).alias("origin"), frequency
    )
    first_occurrences = first_occurrences.filter(col("uses") > 1).drop("uses")
    duplicates = join_lookup(windows, first_occurrences, DIGEST_COLUMNS).filter(
        position != col("origin")
    )

    spans = sort_array(collect_set(struct("first_line", "last_line"))).alias("covered")
    duplicate_spans = measure(duplicates.groupBy("document").agg(spans))
    kept_lines = when(
        isnotnull("covered"), _uncovered_lines(col("row.text"), col("covered"))
    )
    return pack_and_join(
        documents, duplicate_spans, "left", document=document_key
    ).select("row", kept_lines.alias("kept"))


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return each window's digest and its 0-based `first_line` and `last_line`."""
    numbered_lines = transform(
        _split_lines(text),
        lambda line, i: struct(_trim_line(line).alias("line"), i.alias("number")),
    )

    def hash_windows(lines: Column) -> Column:
        def hash_window(first_line: Column, start: Column) -> Column:
            return struct(
                *digest(
                    concat_ws(
                        "\n", *(lines[start + n].line for n in range(window_lines))
                    )
                ),
                first_line.number.alias("first_line"),
                lines[start + window_lines - 1].number.alias("last_line"),
            )

        num_windows = greatest(array_size(lines) - window_lines + 1, lit(0))
        return transform(F.slice(lines, 1, num_windows), hash_window)

    return evaluate_once(
        F.filter(numbered_lines, lambda entry: entry.line != ""), hash_windows
    )


def _uncovered_lines(text: Column, spans: Column) -> Column:
    """Return the lines outside the sorted spans. Overlapping or adjacent spans leave no gap."""

    def select_gap_lines(lines: Column) -> Column:
        def get_preceding_gap(span_index: Column) -> Column:
            start = coalesce(get(spans, span_index - 1).last_line + 1, lit(0))
            end = coalesce(get(spans, span_index).first_line, array_size(lines))
            return F.filter(sequence(start, greatest(start, end)), lambda i: i < end)

        line_numbers = flatten(
            transform(sequence(lit(0), array_size(spans)), get_preceding_gap)
        )
        return transform(line_numbers, lambda i: lines[i])

    return evaluate_once(_split_lines(text), select_gap_lines)


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_LINE_WHITESPACE))
