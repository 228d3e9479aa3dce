"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a text
is compressed with both, and the bytes saved by the toxic dictionary are compared with a series of
thresholds. A logistic regression, fitted on texts held out from dictionary training, maps the
number of windows reaching each threshold to a probability.

Most of a toxic text is ordinary language, so dictionaries trained on whole texts differ mostly by
noise. The toxic dictionary is therefore trained on discriminative excerpts of toxic texts, and the
non-toxic one on excerpts of non-toxic texts with the same prefixes. Texts are re-encoded so that a
match must start at a word boundary: an insult inside a harmless word saves no bytes.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from fareloom.functions import collection_literal
from fareloom.llm.batches import use_small_batches
from fareloom.llm.logistic import fit_logistic, sigmoid
from fareloom.sources.workspace import checkpoint

# Texts scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.3

# Minimum length of a dictionary match, in bytes.
_NGRAM_SIZE = 5
# Up to 63 literals are stored without entropy coding, so only matches affect the compressed size.
_WINDOW = 62
_STRIDE = 48
# Always compresses, absorbing the fixed block overhead that would otherwise mask a single match.
_PREFIX = b"\x01" * 32
# Padding, because the last bytes of a block are never searched for matches.
_SUFFIX = b"\x02\x03\x04\x05\x06\x07\x08\x0b"
# Thresholds, in bytes saved, at which windows are counted.
_THRESHOLDS = np.array([1, 2, 3, 4, 6])

# Toxic to non-toxic frequency ratio that an n-gram must exceed to be discriminative.
_DISCRIMINATIVE_RATIO = 12
# Maximum number of distinct words per text that contribute to an n-gram's count.
_MAX_WORDS = 4
# The significance threshold lets at most roughly this many n-grams pass by chance.
_CHANCE_NGRAMS = 50
_FOLDS = 3
_DICTIONARY_BYTES = 32 * 1024

# Lowercase ASCII letters and replace non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 else ord(chr(code).lower() if chr(code).isalnum() else " ")
    for code in range(256)
)
# Each byte's contribution to the running hash of its word, by position within the word.
_WORD_POSITIONS = 32
_HASH_TERMS = np.frombuffer(hashlib.shake_128().digest(_WORD_POSITIONS * 256), np.uint8)


@dataclass(frozen=True)
class Dictionaries:
    toxic: bytes
    ordinary: bytes

    def savings(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Yield non-toxic minus toxic compressed size per window, for each normalized text."""
        toxic = _build_compressor(self.toxic).compress
        nontoxic = _build_compressor(self.ordinary).compress
        for text in texts:
            starts, padded = range(0, len(text), _STRIDE), text + _SUFFIX
            windows = (_PREFIX + padded[start : start + _WINDOW] for start in starts)
            yield np.array(
                [len(nontoxic(window)) - len(toxic(window)) for window in windows]
            )

    def features(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return an intercept and log window counts (total, per threshold) per normalized text."""
        counts = [
            [len(bytes_saved), *(bytes_saved[:, None] >= _THRESHOLDS).sum(axis=0)]
            for bytes_saved in self.savings(texts)
        ]
        log_counts = np.log1p(np.reshape(counts, (-1, len(_THRESHOLDS) + 1)))
        return np.column_stack([np.ones(len(log_counts)), log_counts])


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and their calibration, or only `toxic_share` if a class had no examples."""

    toxic_share: float
    dictionaries: Dictionaries | None = None
    coefficients: np.ndarray | None = None

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_documents: int = 2000,
        sample_bytes: int = 5_000_000,
    ) -> ToxicityModel:
        """Train on the documents whose `toxic` value in `labels` is 0 or 1.

        Samples at most `sample_documents` whole texts and `sample_bytes` bytes per class, using a
        hash of `doc_id`. Null labels and labels with no matching document are ignored, conflicting
        labels resolve to toxic, and texts are deduplicated. If a class has no examples, the model
        always predicts the fraction of toxic labels, or 0 if there are no labels.
        """
        valid_df = labels.select("doc_id", col("toxic").cast("int")).filter(
            "toxic IN (0, 1)"
        )
        valid_df = valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        valid_df = valid_df.join(
            documents.select("doc_id").distinct(), "doc_id", "semi"
        )
        toxic_share = valid_df.agg(avg("toxic")).first()[0] or 0.0
        examples = _sample_by_class(documents, valid_df, sample_documents, sample_bytes)
        if len({ex.is_toxic for ex in examples}) < 2:
            return cls(toxic_share)
        return cls(
            toxic_share,
            _train_dictionaries(examples),
            _calibrate(examples, toxic_share),
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, using all windows. Null counts as empty."""
        if self.dictionaries is None:
            return lit(self.toxic_share)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            features = self.dictionaries.features(
                _normalize_and_hash(t.as_py()) for t in texts
            )
            return pa.array(sigmoid((features * self.coefficients).sum(axis=1)))

        return toxicity(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` column, overwriting any existing column of that name.

    Null and empty texts get the score of a text with no matches. Identical texts get equal scores.
    """
    use_small_batches(documents.sparkSession)
    return documents.withColumn("score", model.score(col("text")))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below `threshold`, with their columns unchanged."""
    use_small_batches(documents.sparkSession)
    return documents.filter(model.score(col("text")) < threshold)


@dataclass(frozen=True)
class _Example:
    text: bytes
    is_toxic: bool
    grams: np.ndarray


def _sample_by_class(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> list[_Example]:
    """Return a size-limited sample of each class, with toxic examples first."""

    def limit_per_class(df: DataFrame, sort_key: Column) -> DataFrame:
        classes = (df.filter(col("toxic") == label) for label in (1, 0))
        toxic, nontoxic = (
            class_df.orderBy(sort_key).limit(max_documents) for class_df in classes
        )
        return toxic.union(nontoxic)

    text = coalesce("text", lit(""))
    sample_df = documents.select("doc_id", text.alias("text"))
    sample_df = sample_df.join(
        broadcast(limit_per_class(labels, xxhash64("doc_id"))), "doc_id"
    )
    sample_df = sample_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    sample_df = checkpoint(sample_df.withColumn("key", xxhash64(text)))
    # Any number of texts may share a sampled id, so apply the limit to the texts too.
    sizes_df = limit_per_class(
        sample_df.select("key", "toxic", octet_length(text)), col("key")
    )

    # Skip texts that exceed the byte budget, so that one very large text cannot displace the rest.
    remaining_bytes, keys = [max_bytes, max_bytes], []
    for key, label, size in sorted(sizes_df.collect()):
        if size <= min(remaining_bytes[label], max_bytes // 10):
            remaining_bytes[label] -= size
            keys.append(key)
    selected_df = sample_df.filter(
        array_contains(collection_literal(keys, "array<long>"), col("key"))
    )
    rows = sorted(selected_df.collect(), key=lambda row: (-row.toxic, row.key))
    return _build_deduplicated_examples((row.text, row.toxic == 1) for row in rows)


def _build_deduplicated_examples(
    labelled_texts: Iterable[tuple[str, bool]],
) -> list[_Example]:
    """Normalize texts and drop near-duplicates, whose rare words would appear discriminative."""
    by_sketch = {}
    for text, is_toxic in labelled_texts:
        normalized = _normalize_and_hash(text)
        words = normalized.split()
        shingles = (b" ".join(words[i : i + 8]) for i in range(max(1, len(words) - 7)))
        sketch = is_toxic, min(map(zlib.crc32, shingles))
        ngrams, counts = np.unique(
            _encode_ngrams(b" " + b" ".join(set(words))), return_counts=True
        )
        by_sketch[sketch] = _Example(
            normalized, is_toxic, ngrams.repeat(counts.clip(max=_MAX_WORDS))
        )
    return list(by_sketch.values())


def _calibrate(examples: Sequence[_Example], toxic_share: float) -> np.ndarray:
    """Fit logistic regression coefficients on out-of-fold `Dictionaries.features`."""
    features, labels = [], []
    for fold in range(_FOLDS):
        train_examples = [
            ex for index, ex in enumerate(examples) if index % _FOLDS != fold
        ]
        held_out = examples[fold::_FOLDS]
        features.append(
            _train_dictionaries(train_examples).features(ex.text for ex in held_out)
        )
        labels += [ex.is_toxic for ex in held_out]
    values = np.concatenate(features)
    targets = np.array(labels, float)
    # Reweight the classes, since their proportions in the sample differ from the corpus.
    sample_share = targets.mean()
    weights = np.where(
        targets, toxic_share / sample_share, (1 - toxic_share) / (1 - sample_share)
    )
    feature_indices = np.broadcast_to(np.arange(values.shape[1]), values.shape)
    penalties = np.array([1e-3] + [1.0] * (values.shape[1] - 1))
    return fit_logistic(feature_indices, values, targets, weights, penalties)


def _train_dictionaries(examples: Sequence[_Example]) -> Dictionaries:
    toxic = _count_excerpts(
        [ex for ex in examples if ex.is_toxic], _find_discriminative_ngrams(examples)
    )
    toxic_ngrams = np.setdiff1d(_encode_ngrams(b"".join(toxic)), np.zeros(1, np.uint64))
    nontoxic = _count_excerpts([ex for ex in examples if not ex.is_toxic], toxic_ngrams)
    nontoxic_only = Counter(
        {excerpt: n for excerpt, n in nontoxic.items() if excerpt not in toxic}
    )
    return Dictionaries(_train_dictionary(toxic), _train_dictionary(nontoxic_only))


def _find_discriminative_ngrams(examples: Sequence[_Example]) -> np.ndarray:
    """Return the sorted n-grams that are significantly overrepresented in toxic texts."""
    toxic = [ex.grams for ex in examples if ex.is_toxic]
    nontoxic = [ex.grams for ex in examples if not ex.is_toxic]
    if not toxic or not nontoxic:
        return np.empty(0, np.uint64)
    toxic = np.concatenate(toxic)
    nontoxic = np.sort(np.concatenate(nontoxic))
    ngrams, n_toxic = np.unique(toxic, return_counts=True)
    n_nontoxic = nontoxic.searchsorted(ngrams, "right") - nontoxic.searchsorted(ngrams)
    expected = len(toxic) / (len(toxic) + len(nontoxic))
    observed = n_toxic / (n_toxic + n_nontoxic)
    log_likelihood_ratio = n_toxic * np.log(observed / expected)
    log_likelihood_ratio += n_nontoxic * np.log(
        np.maximum(1 - observed, 1e-12) / (1 - expected)
    )
    is_overrepresented = n_toxic * len(
        nontoxic
    ) > _DISCRIMINATIVE_RATIO * n_nontoxic * len(toxic)
    is_significant = log_likelihood_ratio > np.log(
        max(len(ngrams) / _CHANCE_NGRAMS, 10)
    )
    return ngrams[is_overrepresented & is_significant & (ngrams > 0)]


def _count_excerpts(examples: Sequence[_Example], ngrams: np.ndarray) -> Counter[bytes]:
    """Count the spans covered by `ngrams`, extended to the word start and newline-terminated."""
    counts = Counter()
    for text in (ex.text for ex in examples if _isin_sorted(ex.grams, ngrams).any()):
        for match in re.finditer(
            b"\x01+", _isin_sorted(_encode_ngrams(text), ngrams).tobytes()
        ):
            space_pos = text.rfind(
                b" ", max(0, match.start() - _WORD_POSITIONS), match.start() + 1
            )
            start = space_pos if space_pos >= 0 else match.start()
            counts[text[start : match.end() + _NGRAM_SIZE - 1] + b"\n"] += 1
    return counts


def _train_dictionary(excerpts: Counter[bytes]) -> bytes:
    samples = [excerpt for excerpt, _ in excerpts.most_common()]
    try:
        trained = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=2048, d=6, split_point=1
        )
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using them as a raw dictionary.
        return b"".join(samples)[:_DICTIONARY_BYTES]
    return trained.as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor from raw dictionary content; entropy tables would bias window sizes."""
    content = zstandard.ZstdCompressionDict(
        dictionary + bytes(16), zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_NGRAM_SIZE,
        window_log=17,
        hash_log=16,
        chain_log=15,
        search_log=5,
    )
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


def _normalize_and_hash(text: str | None) -> bytes:
    """Lowercase the text and replace each byte of a word with a hash of the prefix ending there.

    The hash resets at each three-byte character, since scripts that use them may have no spaces.
    """
    codes = np.frombuffer(
        f" {text or ''} ".encode().translate(_NORMALIZATION_TABLE), np.uint8
    )
    is_space = codes == ord(" ")
    pos = np.arange(len(codes), dtype=np.int32)
    starts = np.maximum.accumulate(pos * (is_space | (codes >= 0xE0)))
    sums = _HASH_TERMS.take((pos - starts) % _WORD_POSITIONS * 256 + codes).cumsum(
        dtype=np.uint8
    )
    return np.where(is_space, codes, (sums - sums.take(starts)) | 0x80).tobytes()


def _encode_ngrams(text: bytes) -> np.ndarray:
    """Encode the n-gram at each byte offset as an integer, or 0 if it spans multiple words."""
    codes = np.frombuffer(text + b" " * _NGRAM_SIZE, np.uint8).astype(np.uint64)
    columns = [codes[offset : offset + len(text)] for offset in range(_NGRAM_SIZE)]
    ngrams = sum(
        column << np.uint64(8 * offset) for offset, column in enumerate(columns)
    )
    return ngrams * np.all([column != ord(" ") for column in columns[1:-1]], axis=0)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if len(sorted_values) == 0:
        return np.zeros(len(values), bool)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values
