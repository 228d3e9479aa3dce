"""Finding personal data by weak supervision, without any labelled text.

E-mail and IP addresses, card numbers and international phone numbers are settled by validated
patterns. Looser patterns propose further spans, on which regex, gazetteer and context labelers
vote. Expectation-maximisation over the votes of the whole corpus estimates how reliable each
labeler is, and the resulting soft labels train the classifier that has the last word.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline_outer, xxhash64

from fareloom.llm.logistic import fit_logistic, sigmoid
from fareloom.llm.personal_spans import (
    KINDS,
    LABELERS,
    Candidate,
    Span,
    find_candidates,
    find_rule_based_spans,
)
from fareloom.sources.workspace import checkpoint

# How many votes the reliability expected of a labeler is worth.
_PRIOR_VOTES = 20
# Labelers are taken to be better than chance, which keeps the two classes from trading places.
_RELIABILITY_RANGE = (0.55, 0.99)
# The label of a candidate on which all labelers abstain.
_NO_VOTE_PROBABILITY = 0.05
_MAX_EM_ITERATIONS = 1000

# The classifier has a coefficient per labeler, then hashed ones for shapes and for words.
_SHAPE_SLOTS = 128
_WORD_SLOTS = 384
_PENALTIES = np.repeat([0.01, 0.3, 10.0], [len(LABELERS), _SHAPE_SLOTS, _WORD_SLOTS])

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_FEATURES_TYPE = pa.list_(
    pa.struct({"votes": pa.list_(pa.int32()), "slots": pa.list_(pa.int32())})
)


@dataclass(frozen=True)
class SpanModel:
    """The estimated reliability of each labeler, and the classifier trained on their verdicts."""

    reliabilities: dict[str, float]
    coefficients: np.ndarray

    @classmethod
    def train(cls, documents: DataFrame, sample_spans: int = 20_000) -> SpanModel:
        """Learn from the `text` of all documents; null counts as empty.

        The reliabilities come from the votes on every candidate of the corpus. The classifier is
        fitted on at most `sample_spans` different candidates, and on one bare example of each
        pattern of votes, so that no pattern is missed. A corpus without candidates gives a model
        that finds the certain spans only.
        """

        @arrow_udf("array<struct<votes: array<int>, slots: array<int>>>")
        def evidence(texts: pa.Array) -> pa.Array:
            plain = (text.as_py() or "" for text in texts)
            found = [
                list(map(_evidence, find_candidates(one, find_rule_based_spans(one))))
                for one in plain
            ]
            return pa.array(found, _FEATURES_TYPE)

        # An outer generator keeps Spark from running the search twice, once as a filter.
        spans = documents.select(inline_outer(evidence("text")))
        distinct = checkpoint(spans.groupBy("votes", "slots").count()).dropna()
        patterns = sorted(
            distinct.groupBy("votes").agg(F.sum("count").alias("spans")).collect()
        )
        votes = np.array([one.votes for one in patterns], float).reshape(
            -1, len(LABELERS)
        )
        counts = np.array([one.spans for one in patterns])
        expected = np.array([*LABELERS.values()])
        reliabilities = estimate_reliabilities(votes, counts, expected)
        sample = (
            distinct.orderBy(xxhash64("votes", "slots")).limit(sample_spans).collect()
        )
        examples = [(one.votes, one.slots) for one in sample] + [
            (one, None) for one in votes
        ]
        names = (labeler.__name__ for labeler in LABELERS)
        return cls(
            dict(zip(names, reliabilities.tolist())),
            _fit_classifier(examples, reliabilities),
        )

    def find(self, text: str) -> list[Span]:
        """The certain spans and the accepted candidates, ordered by start and then by kind."""
        certain = find_rule_based_spans(text)
        accepted = [
            one.span for one in find_candidates(text, certain) if self._accepts(one)
        ]
        return sorted(
            certain + accepted, key=lambda span: (span.start, KINDS.index(span.kind))
        )

    def _accepts(self, candidate: Candidate) -> bool:
        votes, slots = _evidence(candidate)
        logit = self.coefficients[: len(votes)] @ votes + self.coefficients[slots].sum()
        return logit > 0 and 1 in votes


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Every row with the `spans` of its whole `text`, which replace any column of that name.

    A span has a `kind`, a `start` and an exclusive `end` in code points. Null and empty texts have
    no spans, and equal texts have equal ones.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([model.find(text.as_py() or "") for text in texts], _SPANS_TYPE)

    return documents.withColumn("spans", spans("text"))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """How often each labeler is right when it votes, from how often each row of votes occurs."""
    reliabilities = expected
    for _ in range(_MAX_EM_ITERATIONS):
        personal = _posteriors(votes, reliabilities)[:, None]
        right = counts @ ((votes > 0) * personal + (votes < 0) * (1 - personal))
        shares = (right + _PRIOR_VOTES * expected) / (
            counts @ abs(votes) + _PRIOR_VOTES
        )
        earlier = reliabilities
        reliabilities = shares.clip(*_RELIABILITY_RANGE)
        if np.allclose(earlier, reliabilities, rtol=0, atol=1e-9):
            break
    return reliabilities


def _posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    voted = sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
    return np.where(votes.any(axis=1), voted, _NO_VOTE_PROBABILITY)


def _fit_classifier(examples: list[tuple], reliabilities: np.ndarray) -> np.ndarray:
    """The classifier for pairs of votes and slots; slots of None make a bare example."""
    if not examples:
        return np.zeros(len(_PENALTIES))
    votes = np.array([votes for votes, _ in examples], float)
    slots = np.array(
        [[*range(len(LABELERS)), *(slots or [0] * 4)] for _, slots in examples]
    )
    values = np.hstack([votes, slots[:, len(LABELERS) :] > 0])
    labels = _posteriors(votes, reliabilities)
    return fit_logistic(slots, values, labels, np.ones(len(examples)), _PENALTIES)


def _evidence(candidate: Candidate) -> tuple[list[int], list[int]]:
    """The votes, and the slots of the shape, the first word and the two neighbouring words."""
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d]+", "a", candidate.value))
    words = (candidate.before[-1:], candidate.words[:1], candidate.after[:1])
    shape_slot = _hash_feature(f"{candidate.span.kind} {shape:.8}", _SHAPE_SLOTS)
    word_slots = [
        _SHAPE_SLOTS + _hash_feature(str(placed), _WORD_SLOTS)
        for placed in enumerate(words)
    ]
    votes = [labeler(candidate) for labeler in LABELERS]
    return votes, [len(LABELERS) + slot for slot in (shape_slot, *word_slots)]


def _hash_feature(feature: str, slots: int) -> int:
    return zlib.crc32(feature.encode()) % slots
