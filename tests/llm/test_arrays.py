"""Tests for the NumPy text helpers, using Python string operations as the reference."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.llm.arrays import (
    WordSpans,
    segment_unique,
    dictionary_encode_words,
    slice_texts,
)

TEXTS_STRATEGY = st.lists(st.text("aaaab é\x00\n\v\xa0🚀", max_size=60), max_size=8)
hypothesis_settings = settings(database=None, deadline=None, derandomize=True)


@hypothesis_settings
@given(TEXTS_STRATEGY)
def test_dictionary_encoding_splits_on_ascii_whitespace(texts):
    vocabulary, indices, offsets = dictionary_encode_words(
        pa.array(["cut off", *texts])[1:]
    )
    actual = [
        vocabulary.take(indices[start:end]).to_pylist()
        for start, end in pairwise(offsets)
    ]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


@hypothesis_settings
@given(TEXTS_STRATEGY)
def test_hash_counts_match_word_counts(texts):
    spans = WordSpans(pa.array(texts, pa.string()))
    _, counts, offsets = segment_unique(spans.hashes(), spans.bounds)
    assert [sorted(counts[start:end]) for start, end in pairwise(offsets)] == [
        sorted(Counter(text.encode().split()).values()) for text in texts
    ]


def test_long_word_hash_depends_on_every_position():
    texts = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(np.unique(WordSpans(pa.array(texts)).hashes())) == 100


@hypothesis_settings
@given(TEXTS_STRATEGY, st.integers(1, 500))
def test_slice_texts_preserves_all_rows_in_order(texts, size):
    chunks = [
        chunk.to_pylist() for chunk in slice_texts(pa.array(texts, pa.string()), size)
    ]
    assert sum(chunks, []) == texts and all(chunks)
