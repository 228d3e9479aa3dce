"""Batch tokenization using a `tokenizers` JSON file."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fareloom.llm.batches import list_array, lengths_to_offsets

# Bytes of distinct words cached per task. Lookups need several times as much memory.
_CACHE_BYTES = 2 * 1024 * 1024
_WORDS_PER_CALL = 256


class TextEncoder:
    """Encodes like `Tokenizer.encode(text, add_special_tokens=False)`, never truncating or padding.

    A byte-level tokenizer never merges whitespace with the preceding word. Its input is therefore
    split at those points and each distinct word is tokenized once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = _is_wordwise(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.empty(0, np.int64)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        if not self._is_wordwise:
            encoded = [self._ids(text.as_py()) for text in texts]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        while self._words.nbytes > _CACHE_BYTES:
            self._forget_rare_words()
        words, text_offsets = _split_into_words(texts)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(self._words[num_cached:])]
        )
        word_counts = np.bincount(
            dict_encoded.indices[num_cached:], minlength=len(self._words)
        )
        word_counts[:num_cached] += self._uses
        self._uses = word_counts
        ids = self._word_ids.take(dict_encoded.indices[num_cached:])
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Tokenize words, batching those that cannot merge with an adjacent word."""
        encoded_batches = [np.empty(0, np.uint32)]
        batch = []
        for word in words.to_pylist():
            can_batch = batch and word[0] in " \n" and not batch[-1][-1].isspace()
            if not can_batch or len(batch) == _WORDS_PER_CALL:
                encoded_batches.append(self._ids("".join(batch)))
                batch = []
            batch.append(word)
        ids = np.concatenate([*encoded_batches, self._ids("".join(batch))])
        word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return list_array(
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(word_starts), ids
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _forget_rare_words(self) -> None:
        """Halve each cached word's usage count and evict words whose count reaches zero."""
        retained = self._uses > 1
        self._words, self._word_ids = self._words.filter(
            retained
        ), self._word_ids.filter(retained)
        self._uses = self._uses[retained] // 2


def _is_wordwise(config: dict) -> bool:
    """Check for a plain byte-level tokenizer, in which each token character represents one byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            all("!" <= character <= "~" for character in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _split_into_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split before each space or newline that ends a word; return words and per-text offsets."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    text_starts = offsets - offsets[0]

    is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), True)
    is_boundary[1:] &= data > ord(" ")
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2 or three starting with E1-E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[text_starts] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return words, bounds.searchsorted(text_starts)
