"""Word shingling: represent each text as a set of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fareloom.llm.batches import lengths_to_offsets

# Odd hash multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.StringArray, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's shingles of `shingle_size` words.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words
    produces a single shingle containing all of them; a text with no words produces none.
    """
    hashes, offsets = _word_hashes(texts)
    # Zero-pad each text so that shingles never cross into the next and short texts fill a shingle.
    padded = np.insert(hashes, offsets[1:].repeat(shingle_size), 0)
    shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        shingles += padded[shift : shift + len(shingles)]
        shingles *= _MULTIPLIER
        shingles ^= shingles >> np.uint64(32)

    for text_index, (text_start, text_end) in enumerate(pairwise(offsets.tolist())):
        start = text_start + text_index * shingle_size
        num_words = text_end - text_start
        num_shingles = max(num_words - shingle_size + 1, min(num_words, 1))
        ordered = np.sort(shingles[start : start + num_shingles].view(np.int64))
        is_duplicate = ordered[1:] == ordered[:-1]
        yield (
            np.delete(ordered, np.flatnonzero(is_duplicate))
            if is_duplicate.any()
            else ordered
        )


def _word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets that delimit each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    dict_encoded = tokens.flatten().dictionary_encode()
    vocabulary = dict_encoded.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return hashes[dict_encoded.indices.to_numpy()[is_word]], offsets
