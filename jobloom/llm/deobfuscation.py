"""Restore text obfuscated by leetspeak, inserted separators and repeated characters.

Uses a noisy channel model: each observed character can be kept, replaced by a letter or deleted,
each at a cost. These candidates form a lattice, and the Viterbi algorithm finds the lowest-cost
path under the channel model and a character 4-gram model of the corpus. All paths converge after
three consecutive unambiguous characters, so the segments between such points are decoded
independently in one vectorized pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from jobloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    slice_texts,
    unpack_binary_array,
)
from jobloom.llm.corpus import text_or_empty

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
SEPARATOR_CHARS = " .-_*"
# The soft hyphen and zero-width characters.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060"

# Channel model costs. All costs in this module are in hundredths of a nat.
_SUBSTITUTION, _SIGN_INSIDE_WORD = 200, 500
_DOUBLED_LETTER, _STRETCHED_LETTER = 700, 30
_BROKEN_WORD = 700
_SPELT_OUT = 30
_FURTHER_SPACER = 1
_INFINITE_COST = np.iinfo(np.int16).max

# Model alphabet: 0 for a word boundary, 1-26 for a-z, and five buckets for all other letters.
_SYMBOLS, _CONTEXTS = 32, 32**3
# Longer segments are decoded in chunks of this length, each using the observed text as its context.
_MAX_SEGMENT_LENGTH = 256
_DROPPED_CODE_POINT = np.uint32(0x110000)


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each code point's class (symbol plus flags) and substitution letters.

    The last entry is the fallback for all higher code points.
    """
    char_classes = np.zeros(0x3100, np.uint8)
    substitutions = np.zeros((0x3100, 2), np.uint8)
    for code in range(len(char_classes)):
        if chr(code).isalpha():
            char_classes[code] = code & 31 if code < 128 else 27 + code % 5
    for flag, characters in (
        (32, LOOKALIKES),
        (64, SEPARATOR_CHARS),
        (128, INVISIBLE_CHARS),
    ):
        char_classes[[ord(character) for character in characters]] |= flag
    for lookalike, letters in LOOKALIKES.items():
        substitutions[ord(lookalike), : len(letters)] = list(letters.encode())
    return char_classes, substitutions


_KINDS, _READINGS = _build_character_tables()


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on the `text` of all rows and return its cost table."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CONTEXTS * _SYMBOLS, np.int64)
        for batch in slice_batches(batches):
            np.add.at(counts, encode_character_ngrams(batch["text"]), 1)
        observed = np.flatnonzero(counts)
        yield pa.record_batch({"gram": observed, "count": counts[observed]})

    ngram_counts = documents.select(_valid_text()).mapInArrow(
        count_ngrams, "gram long, count long"
    )
    ngram_counts = (
        ngram_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    return character_costs(
        ngram_counts["gram"].to_numpy(), ngram_counts["count"].to_numpy()
    )


def deobfuscate_text_column(documents: DataFrame, costs: np.ndarray) -> Column:
    """Return the `text` column lowercased and deobfuscated. Nulls become empty strings."""
    broadcast_costs = documents.sparkSession.sparkContext.broadcast(costs)

    def deobfuscate_batch(texts):
        return pa.concat_arrays(
            [
                deobfuscate_texts(chunk, broadcast_costs.value)
                for chunk in slice_texts(texts)
            ]
        )

    return arrow_udf(deobfuscate_batch, "string")(_valid_text())


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def encode_character_ngrams(texts: pa.Array) -> np.ndarray:
    """Encode each character and its preceding context as a single integer n-gram ID."""
    symbols = (_KINDS.take(_to_code_points(texts)[0], mode="clip") & 31).astype(
        np.int32
    )
    return (
        _encode_context(symbols[:-3], symbols[1:-2], symbols[2:-1]) * _SYMBOLS
        + symbols[3:]
    )


def character_costs(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to costs using interpolated smoothing (Witten and Bell, 1991)."""
    count_table = np.bincount(ngrams, counts, _CONTEXTS * _SYMBOLS)
    count_table[0] = 0
    probs = np.full((1, _SYMBOLS), 1 / _SYMBOLS)
    for order in range(4):
        order_counts = count_table.reshape(-1, _SYMBOLS**order, _SYMBOLS).sum(axis=0)
        num_types = np.count_nonzero(order_counts, axis=1, keepdims=True) + 1
        lower_order_probs = np.tile(probs, (len(order_counts) // len(probs), 1))
        probs = (order_counts + num_types * lower_order_probs) / (
            order_counts.sum(axis=1, keepdims=True) + num_types
        )
    costs = np.round(-100 * np.log(probs.ravel())).astype(np.int16)
    # A run of word boundary characters costs the same as a single one.
    costs[0] = 0
    return costs


def deobfuscate_texts(texts: pa.Array, costs: np.ndarray) -> pa.Array:
    """Return the most likely original of each text, lowercased."""
    code_points, offsets = _to_code_points(texts)
    char_classes = _KINDS.take(code_points, mode="clip")
    # Drop invisible characters and cap letter runs at three; no real word has either pattern.
    is_repeat = (code_points == np.roll(code_points, 1)) & (char_classes & 31 > 0)
    drop_mask = (char_classes >= 128) | (
        is_repeat & np.roll(is_repeat, 1) & np.roll(is_repeat, 2)
    )
    if drop_mask.any():
        char_classes = char_classes[~drop_mask]
        code_points, offsets = _drop_code_points(code_points, offsets, drop_mask)
    decoded = _viterbi(
        code_points,
        char_classes & 31,
        *_build_lattice(code_points, char_classes),
        costs,
    )
    code_points, offsets = _drop_code_points(
        decoded, offsets, decoded == _DROPPED_CODE_POINT
    )
    joined = code_points.tobytes().decode("utf-32-le")
    return pa.array(
        [joined[start : end - 3] for start, end in pairwise(offsets)], pa.string()
    )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points, with three newlines around each text, and per-text offsets."""
    lowered = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), "", "\n\n\n"
    )
    joined = "\n\n\n" + unpack_binary_array(lowered)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(pc.utf8_length(lowered).to_numpy()) + 3


def _drop_code_points(
    code_points: np.ndarray, offsets: np.ndarray, drop_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    return code_points[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def _encode_context(
    prev3: np.ndarray, prev2: np.ndarray, prev1: np.ndarray
) -> np.ndarray:
    """Encode the previous three symbols as one integer, ignoring any outside the current word."""
    return ((prev3 * _SYMBOLS + prev2) * (prev2 > 0) * _SYMBOLS + prev1) * (prev1 > 0)


def _build_lattice(
    code_points: np.ndarray, char_classes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the ambiguous positions, with the outputs and channel costs of four candidates each.

    The candidates are: keep the character, substitute either of two letters, or delete it.
    """
    is_letter = char_classes & 31 > 0
    is_lookalike = char_classes & 32 > 0
    is_separator = char_classes & 64 > 0
    is_word_char = is_letter | is_lookalike
    is_repeat = is_word_char & (code_points == np.roll(code_points, 1))
    is_isolated = (
        is_word_char
        & ~np.roll(is_word_char, 1)
        & ~np.roll(is_word_char & (code_points != ord("!")), -1)
    )
    # Classify separators by run, where each run is the half-open range [start, end).
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_separator, prepend=False)).reshape(-1, 2).T
    )
    is_char_gap = is_isolated[run_starts - 1] & is_isolated[run_ends]
    has_next_gap = (
        is_char_gap
        & np.roll(is_char_gap, -1)
        & (np.roll(run_starts, -1) == run_ends + 1)
    )
    is_spelled_out, is_word_break = np.zeros((2, len(code_points)), bool)
    is_spelled_out[is_separator] = np.repeat(
        has_next_gap | np.roll(has_next_gap, 1), run_ends - run_starts
    )
    is_word_break[is_separator] = np.repeat(
        is_letter[run_starts - 1] & is_letter[run_ends], run_ends - run_starts
    )
    positions = np.flatnonzero(
        is_lookalike | is_repeat | is_spelled_out | is_word_break
    )

    # Only decode words that contain a real letter; numbers and punctuation runs stay unchanged.
    letter_positions = np.flatnonzero(is_letter)
    word_ends = np.flatnonzero(~(is_word_char | is_spelled_out | is_word_break))
    letter_positions = np.concatenate([[0], letter_positions, [len(code_points)]])
    next_letter = np.searchsorted(letter_positions, positions)
    next_end = np.searchsorted(word_ends, positions)
    letter_follows = letter_positions[next_letter] < word_ends[next_end]
    in_word = letter_follows | (
        letter_positions[next_letter - 1] > word_ends[next_end - 1]
    )
    positions = positions[in_word]
    letter_follows = letter_follows[in_word]

    substitutions = _READINGS.take(code_points[positions], axis=0, mode="clip")
    is_elongated = is_repeat[positions] & (
        is_repeat[positions - 1] | is_repeat[positions + 1]
    )
    is_extra_separator = is_separator[positions] & is_separator[positions - 1]
    deletion_costs = np.select(
        [
            is_extra_separator,
            is_spelled_out[positions],
            is_word_break[positions],
            is_elongated,
            is_repeat[positions],
        ],
        [_FURTHER_SPACER, _SPELT_OUT, _BROKEN_WORD, _STRETCHED_LETTER, _DOUBLED_LETTER],
        _INFINITE_COST,
    )
    outputs = np.column_stack(
        [
            code_points[positions],
            substitutions,
            np.full(len(positions), _DROPPED_CODE_POINT),
        ]
    )
    channel_costs = np.column_stack(
        [
            _SIGN_INSIDE_WORD * (is_lookalike[positions] & letter_follows),
            np.where(substitutions > 0, _SUBSTITUTION, _INFINITE_COST),
            deletion_costs,
        ]
    )
    return positions, outputs, channel_costs


def _viterbi(
    code_points: np.ndarray,
    symbols: np.ndarray,
    ambiguous_positions: np.ndarray,
    outputs: np.ndarray,
    channel_costs: np.ndarray,
    ngram_costs: np.ndarray,
) -> np.ndarray:
    """Return the output code point at each position along the lowest-cost path."""
    decoded = code_points.copy()
    if not len(ambiguous_positions):
        return decoded
    is_segment_start = np.diff(ambiguous_positions, prepend=-4) > 3
    starts = ambiguous_positions[is_segment_start]
    ends = ambiguous_positions[np.append(is_segment_start[1:], True)] + 4
    chunk_counts = -(-(ends - starts) // _MAX_SEGMENT_LENGTH)
    pos = np.repeat(starts, chunk_counts) + _MAX_SEGMENT_LENGTH * concat_ranges(
        0, chunk_counts
    )
    is_chunk_end = np.zeros(len(code_points), bool)
    is_chunk_end[
        np.minimum(pos + _MAX_SEGMENT_LENGTH, np.repeat(ends, chunk_counts)) - 1
    ] = True

    # Append a default lattice row shared by all unambiguous positions.
    lattice_rows = np.full(len(code_points), len(ambiguous_positions), np.int32)
    lattice_rows[ambiguous_positions] = np.arange(len(ambiguous_positions))
    outputs = np.vstack([outputs, np.zeros(4, np.uint32)])
    channel_costs = np.vstack(
        [channel_costs, [0, _INFINITE_COST, _INFINITE_COST, _INFINITE_COST]]
    )
    is_allowed = channel_costs < _INFINITE_COST

    # A state is a (position, context) pair; keep only the lowest-cost path into each state.
    context = _encode_context(
        *(symbols[pos - lag].astype(np.int64) for lag in (3, 2, 1))
    )
    path_cost = np.zeros(len(pos), np.int64)
    active = np.arange(len(pos))
    trellis = []
    while len(pos):
        state, candidate = np.divmod(
            np.flatnonzero(is_allowed.take(lattice_rows[pos], axis=0)), 4
        )
        pos, context = pos[state], context[state]
        arc = lattice_rows[pos] * 4 + candidate
        output = np.where(candidate == 0, code_points[pos], outputs.take(arc))
        symbol = _KINDS.take(output, mode="clip") & 31
        ngram = context * _SYMBOLS + symbol
        emits = candidate < 3
        path_cost = (
            path_cost[state] + channel_costs.take(arc) + ngram_costs[ngram] * emits
        )
        context = (
            np.where(emits, ngram % _CONTEXTS * (symbol > 0), context)
            * ~is_chunk_end[pos]
        )
        order = np.argsort((pos * _CONTEXTS + context) << 21 | path_cost, kind="stable")
        best = order[np.diff((pos * _CONTEXTS + context)[order], prepend=-1) > 0]
        trellis.append((pos[best], output[best], active[state[best]]))
        active = np.flatnonzero(~is_chunk_end[pos[best]])
        pos, context, path_cost = (
            pos[best[active]] + 1,
            context[best[active]],
            path_cost[best[active]],
        )

    path_states = np.zeros(0, np.int64)
    for pos, output, backpointers in reversed(trellis):
        path_states = np.concatenate([path_states, np.flatnonzero(is_chunk_end[pos])])
        decoded[pos[path_states]] = output[path_states]
        path_states = backpointers[path_states]
    return decoded
