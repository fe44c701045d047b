"""Encode texts as token IDs using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from jobloom.llm.arrays import (
    lengths_to_offsets,
    dictionary_encode_words,
    pack_binary_array,
    unpack_binary_array,
)

_PROBE_TEXT = "  Two words,\tand  MORE!!\r\nof them.\v\fÉté?') 42 \n"
# Latin letters followed by optional trailing punctuation.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$"
_LOWERCASE_WORD = "^[a-zß-öø-ÿ]+$"
# Tokenizer pipeline steps that neither modify nor split a lowercase word.
_NOOP_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
_WORD_END = "</w>"
_WORDS_PER_CALL = 128
_WORD_CACHE_SIZE = 600_000


class TextEncoder:
    """Encodes texts as token IDs without adding special tokens.

    If the tokenizer is uncased and handles each word and its trailing punctuation independently,
    each distinct word is tokenized once and cached, which gives the same IDs many times faster.
    Otherwise, whole texts are tokenized.
    """

    def __init__(self, definition: str, dtype: type):
        self._dtype = dtype
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        parts = " ".join(
            _normalize_words(pa.array(_PROBE_TEXT.split())).to_pylist()
        ).split()
        self._by_word = [
            token for part in parts for token in self._ids(part)
        ] == self._ids(_PROBE_TEXT)
        if self._by_word:
            self._direct, self._closing = _build_fast_path_tokenizer(self._tokenizer)
            # Words never contain a newline, so a newline token can delimit each word's IDs.
            self._tokenizer.add_special_tokens(["\n"])
            self._known_words = pa.array([], pa.string())
            self._known_ids = self._encoded(self._known_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of one or more texts and the offsets of each text."""
        if not self._by_word:
            ids_per_text = [
                np.array(self._ids(text.as_py()), self._dtype) for text in texts
            ]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        words, *text_to_words = dictionary_encode_words(texts)
        parts, *word_to_parts = dictionary_encode_words(_normalize_words(words))
        ids = _concat_packed_lists(
            _concat_packed_lists(self._remembered(parts), *word_to_parts),
            *text_to_words,
        )
        return unpack_binary_array(ids, self._dtype)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _remembered(self, words: pa.Array) -> pa.Array:
        # Look up the cache in `words`, not the reverse, so the hash table holds only the smaller side.
        word_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        words = words.take(cache_misses)
        ids = pa.concat_arrays([self._known_ids, self._encoded(words)])
        if len(self._known_words) < _WORD_CACHE_SIZE:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encoded(self, words: pa.Array) -> pa.Array:
        if self._direct is None:
            return self._encoded_as_lines(words)
        is_lowercase = pc.match_substring_regex(words, _LOWERCASE_WORD).to_numpy(
            zero_copy_only=False
        )
        ids = _encode_words(self._direct, words.filter(is_lowercase), " ")
        offsets = np.flatnonzero(np.append(True, self._closing[ids]))
        fast_path_ids = pack_binary_array(ids.astype(self._dtype), offsets)
        id_lists = pa.concat_arrays(
            [self._encoded_as_lines(words.filter(~is_lowercase)), fast_path_ids]
        )
        return id_lists.take(
            np.argsort(np.argsort(is_lowercase, kind="stable"), kind="stable")
        )

    def _encoded_as_lines(self, words: pa.Array) -> pa.Array:
        ids = _encode_words(self._tokenizer, words, "\n")
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        lengths = np.diff(ends, prepend=-1) - 1
        return pack_binary_array(
            np.delete(ids, ends).astype(self._dtype), lengths_to_offsets(lengths)
        )


def _encode_words(tokenizer: Tokenizer, words: pa.Array, delimiter: str) -> np.ndarray:
    chunks = [np.zeros(0, np.uint32)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        text = delimiter.join(
            words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False)
        )
        (encoded,) = tokenizer.encode_batch_fast(
            [text + delimiter], add_special_tokens=False
        )
        chunks.append(np.array(encoded.ids, np.uint32))
    return np.concatenate(chunks)


def _build_fast_path_tokenizer(
    tokenizer: Tokenizer,
) -> tuple[Tokenizer, np.ndarray] | tuple[None, None]:
    """Build a faster, equivalent tokenizer for lowercase words and a mask of end-of-word IDs.

    Returns (None, None) unless the model is byte-level, uses an end-of-word suffix, and all other
    pipeline steps are known to be no-ops for lowercase words.
    """
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    steps = [*_steps(tokenizer.normalizer), *_steps(tokenizer.pre_tokenizer)]
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        steps[-1:] != _steps(byte_level)
        or any(step not in _NOOP_NORMALIZERS for step in steps[:-1])
        or getattr(model, "end_of_word_suffix", None) != _WORD_END
        or model.continuing_subword_prefix
        or any(byte + _WORD_END not in vocabulary for byte in byte_level.alphabet())
        or any(
            token.normalized or re.fullmatch(_LOWERCASE_WORD, token.content)
            for token in added_tokens
        )
    ):
        return None, None
    fast_tokenizer = Tokenizer(model)
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    fast_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), byte_level]
    )
    is_word_end[
        [
            token_id
            for token, token_id in vocabulary.items()
            if token.endswith(_WORD_END)
        ]
    ] = True
    return fast_tokenizer, is_word_end


def _steps(stage: object) -> list[dict]:
    """Return the step definitions of a normalizer or pre-tokenizer."""
    if stage is None:
        return []
    definition = json.loads(stage.__getstate__())
    return (
        definition.get("normalizers") or definition.get("pretokenizers") or [definition]
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z and split off trailing punctuation in plain words; leave others unchanged."""
    normalized = pc.replace_substring_regex(
        pc.ascii_lower(words), "[[:punct:]]+$", r" \0"
    )
    return pc.if_else(pc.match_substring_regex(words, _PLAIN_WORD), normalized, words)


def _concat_packed_lists(
    lists: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the packed lists selected by each group of indices."""
    values, list_offsets = unpack_binary_array(lists.take(indices))
    return pack_binary_array(values, list_offsets[offsets])


def narrowest_id_type(definition: str, *extra_ids: int) -> type:
    """Return the smallest unsigned dtype that fits all of a tokenizer's IDs and `extra_ids`."""
    max_id = max(*Tokenizer.from_str(definition).get_vocab().values(), *extra_ids)
    return np.uint16 if max_id < 1 << 16 else np.uint32
