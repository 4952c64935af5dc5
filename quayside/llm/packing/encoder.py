"""Encode batches of text as token ids using a `tokenizers` definition file."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quayside.llm.common.arrays import lengths_to_offsets, slices_by_size, ranges
from quayside.llm.common.batches import to_binary_column, flatten_binary_column

# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_SPLIT_CHARS = " \n.,"
_MAX_CACHE_BYTES = 8 << 20
_ENCODE_BATCH_BYTES = 1 << 12


class Encoder:
    """Batch encoder that produces the same ids as the wrapped tokenizer, without adding special tokens.

    Byte-level BPE tokenizers never merge across word boundaries, so their input is split into words and each
    distinct word is encoded once and cached. All other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            rows = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.array(
                [token for row in rows for token in row], np.uint32
            ), lengths_to_offsets([len(row) for row in rows])
        data, offsets = flatten_binary_column(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = to_binary_column(data, boundaries).dictionary_encode()
        cache_idx = self._entries(words.dictionary)[words.indices.to_numpy()]
        starts = self._offsets[cache_idx]
        lengths = self._offsets[cache_idx + 1] - starts
        return (
            self._ids[ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def _forget(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.binary()),
            np.empty(0, np.uint32),
            np.zeros(1, np.int64),
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        positions = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_idx = np.full(len(words) + 1, -1)
        cache_idx[positions] = np.arange(len(positions))
        missing = np.flatnonzero(cache_idx[:-1] < 0)
        cache_idx[missing] = len(self._words) + np.arange(len(missing))

        new_words = words.take(missing)
        byte_lengths = pc.binary_length(new_words).to_numpy()
        word_strings = new_words.cast(pa.string()).to_pylist()
        word_batches = (
            word_strings[batch_slice]
            for batch_slice in slices_by_size(byte_lengths, _ENCODE_BATCH_BYTES)
        )
        encode = self._tokenizer.encode_batch_fast
        id_batches = [
            np.array(encode([batch], True, add_special_tokens=False)[0].ids, np.uint32)
            for batch in word_batches
        ]
        ids = np.concatenate([self._ids[:0], *id_batches])
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), np.cumsum(byte_lengths)
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        return cache_idx[:-1]


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(map(_is_never_split, definition.get("added_tokens", [])))
    )


def _is_never_split(token: dict) -> bool:
    needs_context = any(token.get(name) for name in ("single_word", "lstrip", "rstrip"))
    return (
        token["content"].isascii()
        and not set(token["content"]) & set(_SPLIT_CHARS)
        and not needs_context
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, spaces or newlines after non-whitespace, and `.` or `,` after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_bytes, current_bytes = data[:-1], data[1:]
    after_word = prev_bytes > 0x20
    non_ascii_idx = 1 + np.flatnonzero(prev_bytes[1:] >= 0x80)
    after_word[non_ascii_idx] = ~np.isin(
        prev_bytes[non_ascii_idx - 1], _UNICODE_SPACE_BYTES
    )
    after_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    is_space, is_newline, is_period, is_comma = (
        current_bytes == byte for byte in _SPLIT_CHARS.encode()
    )
    is_boundary[1:-1] = (is_space | is_newline) & after_word | (
        is_period | is_comma
    ) & after_letter
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
