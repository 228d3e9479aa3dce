"""Tests for PII detection. All names, numbers and credentials are synthetic."""

import hashlib
import random
import re
import time
from itertools import product

import numpy as np
import pytest

from fareloom.llm.personal_data import (
    SpanModel,
    estimate_reliabilities,
    find_personal_data,
)
from fareloom.llm.personal_spans import RULE_BASED_KINDS, find_rule_based_spans
from fareloom.llm.queries import personal_data_spans, read_corpus_table
from tests.llm.support import (
    documents,
    preserves_colliding_columns,
    with_colliding_columns,
)

PII_EXAMPLES = {
    "Dear Mr. Zorbal Quint, hello": ("name", "Zorbal Quint"),
    "Yesterday Maria Vorlund came by": ("name", "Maria Vorlund"),
    "they live at 12 Larkspur Lane now": ("address", "12 Larkspur Lane"),
    "call (212) 555-0142 today": ("telephone", "(212) 555-0142"),
    "my ssn is 219-09-9999.": ("identifier", "219-09-9999"),
    "born on 1984-03-07 in a storm": ("birthdate", "1984-03-07"),
    "paid with 4000123412341235 twice": ("account", "4000123412341235"),
    "IBAN DE00 1234 5678 9012 3456 78 please": (
        "account",
        "DE00 1234 5678 9012 3456 78",
    ),
    'set token = "0a1b2c3d4e5f6a7b8c9d" there': ("secret", "0a1b2c3d4e5f6a7b8c9d"),
    "password=horsebattery": ("secret", "horsebattery"),
    "write to zq [at] post [dot] org soon": ("mailbox", "zq [at] post [dot] org"),
}
NON_PII_TEXTS = [
    "Licensed under the General Public License, Version 2.0.",
    "The Blue Ridge rose over Martin College on 2020-07-18.",
    "order 1234567890123 and isbn 978-0-306-40615-8 cost 12.50",
    "password=changeme, colour: vermilion, phone 000-000-0000",
]


def reference_regex_spans(text):
    """Return the rule-based spans found by naive reference regexes."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return SpanModel.train(
        documents(spark, [*PII_EXAMPLES, *NON_PII_TEXTS, None, ""] * 3)
    )


def test_rule_based_spans_match_reference_regexes():
    rng = random.Random(1)
    parts = ["1.", "25.", "0256", "00255", "4111", "1111 ", "9", "+1", "-", " ", "("]
    parts += ["a", "@", "@b.c", ".", "é", "٣", "🙂"]
    detected_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        assert find_rule_based_spans(text) == reference_regex_spans(text), text
        detected_kinds |= {span.kind for span in find_rule_based_spans(text)}
    assert detected_kinds == set(RULE_BASED_KINDS)


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    expected = np.array([0.95, 0.8, 0.65, 0.9])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < expected, labels, -labels)
    votes *= rng.random(votes.shape) < 0.7
    estimated = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True), np.full(4, 0.7)
    )
    assert estimated == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("text", PII_EXAMPLES)
def test_classifier_detects_pii_spans(model, text):
    assert [(kind, text[start:end]) for kind, start, end in model.find(text)] == [
        PII_EXAMPLES[text]
    ]


def test_spans_cover_all_digits_of_adjacent_numbers(model):
    numbers = [
        "+1 212 555 0142",
        "4000123412341234",
        "4000 1234 1234 1234",
        "192.0.2.17",
    ]
    for pair in product(numbers, repeat=2):
        text = f"see {' '.join(pair)} there"
        covered = {
            pos for _, start, end in model.find(text) for pos in range(start, end)
        }
        assert {digit.start() for digit in re.finditer("[0-9]", text)} <= covered, text


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_no_false_positives_on_non_pii_text(model, text):
    assert model.find(text) == []


@pytest.mark.parametrize(
    "filler", ["a", "7", "7.", "1 ", "a@", "@a.", "Ab ", "+1", "k=", "x=a1"]
)
def test_long_repetitive_input_is_scanned_in_linear_time(model, filler):
    text = filler * 100_000 + " x zq@post.example"
    start_time = time.process_time()
    assert model.find(text)[-1] == ("email", len(text) - 15, len(text))
    assert time.process_time() - start_time < 20


def test_handles_nulls_duplicates_and_column_collisions(spark, model):
    df = documents(spark, [(1, None), (2, ""), (None, "🙂 a@b.c"), (None, "🙂 a@b.c")])
    result_df = find_personal_data(with_colliding_columns(df, "spans"), model)
    assert sorted(row.spans for row in result_df.collect()) == [
        [],
        [],
        *[[("email", 2, 7)]] * 2,
    ]
    assert preserves_colliding_columns(result_df)


def test_model_trained_on_empty_corpus_finds_only_rule_based_spans(spark):
    model = SpanModel.train(documents(spark, []))
    assert model.find("Dear Maria Vorlund, 10.0.0.1") == [("ip", 20, 28)]
    assert find_personal_data(documents(spark, []), model).isEmpty()


def test_span_counts_and_digests_match_reference_on_sample_data(spark, sample_dir):
    documents_df = read_corpus_table(spark, sample_dir, "documents")
    rows = personal_data_spans(spark, sample_dir).join(documents_df, "doc_id").collect()
    assert len(rows) == documents_df.count()
    for row in rows:
        spans = sorted(reference_regex_spans(row.text), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == [s[0] for s in spans].count(kind)
            for kind in RULE_BASED_KINDS
        )
        assert not row.spans or re.search("[0-9]|AKIA", row.text)
