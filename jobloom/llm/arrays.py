"""NumPy views over Arrow text batches that avoid creating a Python object per word.

Ragged arrays are stored as flat `values` plus `offsets`, where segment i is
`values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed at a time: small enough for the working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sum(
    values: np.ndarray, offsets: np.ndarray, dtype=np.float64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def segment_unique(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each segment's sorted distinct values, their counts, and the new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list column."""
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(
        pc.list_value_length(column).to_numpy()
    )


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack segments into a binary column, which Spark transfers without per-element overhead."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def unpack_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column that contains no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly at row boundaries into slices of up to about `target_bytes` of `column`."""
    for batch in batches:
        if batch.num_rows:
            # Add a fixed per-row overhead, since even short rows need their own arrays.
            offsets = lengths_to_offsets(
                pc.binary_length(batch[column]).to_numpy() + 64
            )
            split_points = np.linspace(
                0, offsets[-1], -(-offsets[-1] // target_bytes) + 1
            )
            for start, end in pairwise(
                np.unique(np.searchsorted(offsets, split_points))
            ):
                yield batch.slice(start, end - start)


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Apply `slice_batches` to a single text column."""
    return (
        batch["text"]
        for batch in slice_batches([pa.record_batch({"text": texts})], target_bytes)
    )


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all of each `data[start:end]`, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64)
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_indices] - 1) // 8
    positions = np.repeat(starts[long_indices], tail_chunk_counts) + 8 * concat_ranges(
        1, tail_chunk_counts
    )
    tail_hashes = hash_chunks(
        positions, np.repeat(ends[long_indices], tail_chunk_counts) - positions
    )
    hashes[long_indices] += segment_sum(
        tail_hashes, lengths_to_offsets(tail_chunk_counts), np.uint64
    )
    return hashes


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive ASCII character range."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return ~(between(data, "\t", "\r") | (data == ord(" ")))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or digits, or part of a non-ASCII character."""
    return (
        between(data | np.uint8(32), "a", "z") | between(data, "0", "9") | (data >= 128)
    )


class WordSpans:
    """Byte spans of the words in a text column: maximal runs of bytes that satisfy `is_word_byte`.

    Word i is `data[starts[i]:ends[i]]`. `bounds` holds the per-text offsets into the words, and
    `byte_bounds` the per-text offsets into `data`, where a newline is appended to each text.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_blank,
    ):
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        terminated = pc.binary_join_element_wise(texts, empty, newline)
        self.data, self.byte_bounds = unpack_binary_array(terminated)
        self._edges = np.flatnonzero(np.diff(is_word_byte(self.data), prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string column."""
        if not len(self.starts):
            return pa.array([], pa.large_string())
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(self._edges) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary index of each occurrence, and per-text offsets.

    This lets expensive operations run once per distinct word instead of once per occurrence.
    """
    strings, counts = [], [np.zeros(0, np.int64)]
    for words in map(WordSpans, slice_texts(texts)):
        strings.append(words.strings().cast(pa.string()))
        counts.append(np.diff(words.bounds))
    encoded = (
        pa.chunked_array(strings, pa.string()).dictionary_encode().combine_chunks()
    )
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(np.concatenate(counts)),
    )
