"""Exact substring deduplication using a distributed merge sort of suffixes.

The suffix array is sparse but misses no repeats. Each window of the minimum repeat length has an
anchor (a minimizer): the position where the hash of the next few bytes is smallest. Equal windows
therefore have their anchors at equal offsets. Only suffixes that start at anchors are sorted, each
with the text segment its windows cover. Tasks build sorted, front-coded runs and shuffle them to
buckets. A loser tree merges each bucket's runs, and the longest common prefixes (LCPs) it reports
are extended to the left to give the repeats. Hashes are only used to select and partition suffixes;
matches are always compared byte for byte.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from jobloom.llm.arrays import (
    hash_ranges,
    mix64,
    concat_ranges,
    slice_batches,
    unpack_binary_array,
)
from jobloom.llm.corpus import (
    MAX_BROADCAST_ROWS,
    sample_documents,
    select_document_texts,
)
from jobloom.llm.suffix_runs import (
    RunCodec,
    Suffix,
    common_prefix,
    merge_runs,
    train_compression_dictionary,
)
from jobloom.session import shuffle_partitions
from jobloom.sources.scratch import materialize

_PIECE_BYTES = 1 << 17
_ANCHOR_SAMPLE_INTERVAL = 64
# Number and size of the text samples used to train the compression dictionary for runs.
_DICTIONARY_SAMPLES, _SAMPLE_BYTES = 8192, 400
_SPAN_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]
)
_RUNS_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("run", pa.binary()), ("spans", pa.list_(_SPAN_TYPE))]
)

Span = tuple[int, int, int]


@dataclass(frozen=True)
class RepeatSettings:
    """Repeat detection settings. Only `length` affects the result; the rest tune partitioning.

    Attributes:
        length: minimum repeat length in bytes.
        run_suffixes: number of suffixes a task sorts at once and a bucket receives on average, at
            about 1 KB of memory each. Increase it with the corpus size to avoid short runs.
        crowd: skew threshold. An anchor that occurs more often would overload its bucket, so its
            windows are partitioned and sorted individually.
    """

    length: int = 200
    run_suffixes: int = 80_000
    crowd: int = 8192


def remove_repeats(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return each document's `n_bytes`, sorted repeated `spans` and remaining bytes (`kept`).

    Spans are the byte ranges from `find_repeated_spans`, so they may split a multi-byte character.
    Null, empty and short texts have no spans. See `corpus` for other edge cases.
    """
    texts = select_document_texts(documents)
    spans = find_repeated_spans(texts, settings).groupBy("doc_id")
    spans = spans.agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    texts_with_spans = texts.join(
        materialize(spans, "repeats"), "doc_id", "left"
    ).select(
        "doc_id", col("text").cast("binary"), coalesce("spans", array()).alias("spans")
    )
    n_bytes = F.length("text").cast("long")

    def slice_text(start: Column, end: Column) -> Column:
        return substring("text", start + 1, end - start).cast("string")

    gaps = zip_with(
        array_prepend("spans.end", 0), array_append("spans.start", n_bytes), slice_text
    )
    deduplicated_text = array_join(gaps, "").cast("binary")
    return texts_with_spans.select(
        "doc_id", n_bytes.alias("n_bytes"), "spans", deduplicated_text.alias("kept")
    )


def find_repeated_spans(
    texts: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return the maximal ranges (`doc_id`, `start`, `end`) of repeated UTF-8 bytes.

    `texts` is the output of `select_document_texts`. A byte is repeated if it lies in a substring
    of `length` bytes that also occurs at any other position, including in the same document.
    """
    length = settings.length
    if length < 1:
        raise ValueError("repeats are at least one byte long")
    pieces = _split_into_overlapping_pieces(texts, length)
    anchor_counts = pieces.mapInArrow(
        partial(_sample_anchors, length=length), "anchor long"
    )
    anchor_counts = anchor_counts.groupBy("anchor").agg(
        (count("*") * _ANCHOR_SAMPLE_INTERVAL).alias("count")
    )
    anchor_counts = materialize(anchor_counts, "anchors")
    estimated_suffixes = anchor_counts.agg(F.sum("count")).first()[0] or 0
    hot_anchors = anchor_counts.filter(col("count") > settings.crowd).orderBy(
        desc("count"), "anchor"
    )
    hot_anchors = (
        hot_anchors.limit(MAX_BROADCAST_ROWS)
        .toArrow()["anchor"]
        .to_numpy()
        .view(np.uint64)
    )

    buckets = max(
        estimated_suffixes // settings.run_suffixes,
        shuffle_partitions(texts.sparkSession),
    )
    sc = texts.sparkSession.sparkContext
    hot_anchors = sc.broadcast(hot_anchors)
    dictionary = sc.broadcast(_build_compression_dictionary(pieces))
    build_runs = partial(
        _build_sorted_runs,
        settings=settings,
        buckets=buckets,
        crowded=hot_anchors,
        dictionary=dictionary,
    )
    span_schema = "doc_id long, start long, end long"
    # A run's spans and suffixes depend on input order, so sort to keep task retries deterministic.
    pieces = pieces.sortWithinPartitions("doc_id", "offset")
    runs = pieces.mapInArrow(
        build_runs, f"bucket int, run binary, spans array<struct<{span_schema}>>"
    )
    runs_by_bucket = runs.repartitionById(buckets, "bucket").groupBy("bucket")
    spans = runs_by_bucket.applyInArrow(
        lambda bucket: _find_spans_in_runs(bucket, length, dictionary), span_schema
    )

    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "opens", when(coalesce(prev_max_end, lit(-1)) < col("start"), 1)
    )
    span_groups = spans.withColumn("span", count("opens").over(doc_window)).groupBy(
        "doc_id", "span"
    )
    return span_groups.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).drop("span")


def _split_into_overlapping_pieces(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into bounded pieces that overlap so that each window lies in exactly one."""
    texts = texts.select("doc_id", col("text").cast("binary")).filter(
        F.length("text") >= length
    )
    offsets = sequence(lit(0), F.length("text") - length, lit(_PIECE_BYTES))

    def extract_piece(offset: Column) -> Column:
        text = substring("text", offset + 1, _PIECE_BYTES + length - 1)
        return struct(offset.alias("offset"), text.alias("text"))

    return texts.select("doc_id", inline(transform(offsets, extract_piece)))


def _build_compression_dictionary(pieces: DataFrame) -> bytes:
    samples = pieces.select("doc_id", substring("text", 1, _SAMPLE_BYTES).alias("text"))
    samples = sample_documents(samples, _DICTIONARY_SAMPLES).toArrow()
    return train_compression_dictionary(samples["text"].unique().to_pylist())


def _anchor_bytes(length: int) -> int:
    """Return the bytes hashed per anchor: a power of two, at most a quarter of a window, or 1."""
    return 1 << max(length.bit_length() - 3, 0)


def _find_anchor_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return start, anchor, end and anchor hash for each segment of windows sharing an anchor."""
    anchor_width = _anchor_bytes(length)
    hashes = data.astype(np.uint32)
    step = 1
    while step < anchor_width:
        hashes = (
            hashes[:-step] * np.uint32(pow(0x9E3779B1, step, 1 << 32)) + hashes[step:]
        )
        step *= 2
    hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)

    # Pack the position into the low 32 bits so a window's minimum key is its leftmost minimum hash.
    min_keys = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    num_candidates = length - anchor_width + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    minimizers = min_keys.astype(np.int32)
    minimizers[
        concat_ranges(offsets[1:-1] - length + 1, np.full(len(offsets) - 2, length - 1))
    ] = -1

    boundaries = np.concatenate(
        [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [len(minimizers)]]
    )
    is_valid = minimizers[boundaries[:-1]] >= 0
    starts = boundaries[:-1][is_valid]
    ends = boundaries[1:][is_valid] + length - 1
    anchors = minimizers[starts].astype(np.int64)
    return starts, anchors, ends, hash_ranges(data, anchors, anchors + anchor_width)


def _places(
    batch: pa.RecordBatch, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Map byte indices in a batch of pieces to document IDs and positions in those documents."""
    piece_idx = np.searchsorted(offsets, indices, "right") - 1
    return (
        batch["doc_id"].to_numpy()[piece_idx],
        batch["offset"].to_numpy()[piece_idx] + indices - offsets[piece_idx],
    )


def _sample_anchors(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _PIECE_BYTES):
        data, offsets = unpack_binary_array(batch["text"])
        starts, _, _, hashes = _find_anchor_segments(data, offsets, length)
        doc_ids, positions = _places(batch, offsets, starts)
        sample_keys = mix64(
            mix64(doc_ids.view(np.uint64)) + positions.view(np.uint64) + hashes
        )
        yield pa.record_batch(
            {
                "anchor": hashes[sample_keys % _ANCHOR_SAMPLE_INTERVAL == 0].view(
                    np.int64
                )
            }
        )


class _SegmentBuffer:
    """Buffers the distinct segments a task has seen since its last flush.

    A duplicate segment is a repeat in its entirety, so its spans are recorded locally. Only the
    first occurrence is sorted and shuffled, to be matched against segments from other runs.
    """

    def __init__(self) -> None:
        self.firsts: dict[bytes, tuple[int | None, int, int, int]] = {}
        self.spans: set[Span] = set()

    def add(
        self, segment: bytes, bucket: int | None, anchor: int, doc_id: int, start: int
    ) -> bool:
        """Add a segment and return whether it is new. Segments with no bucket are not shuffled."""
        entry = (bucket, anchor, doc_id, start)
        first = self.firsts.setdefault(segment, entry)
        if first is not entry:
            self.spans.add((doc_id, start, start + len(segment)))
            self.spans.add((first[2], first[3], first[3] + len(segment)))
        return first is entry

    def flush(self, codec: RunCodec) -> pa.RecordBatch:
        """Drain into one sorted run per bucket, spreading local spans evenly across the runs."""
        suffixes_by_bucket = defaultdict(list)
        while self.firsts:
            segment, (bucket, anchor, doc_id, start) = self.firsts.popitem()
            if bucket is not None:
                suffixes_by_bucket[bucket].append(
                    (segment[anchor:], segment[:anchor], doc_id, start + anchor)
                )
        spans, self.spans = _merge_spans(self.spans), set()
        runs = [
            codec.encode(sorted(suffixes)) for suffixes in suffixes_by_bucket.values()
        ]
        spans_per_run = [spans[i :: len(runs)] for i in range(len(runs))]
        return pa.record_batch(
            [list(suffixes_by_bucket), runs, spans_per_run], schema=_RUNS_SCHEMA
        )


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch],
    settings: RepeatSettings,
    buckets: int,
    crowded: Broadcast,
    dictionary: Broadcast,
) -> Iterator[pa.RecordBatch]:
    length = settings.length
    buffer = _SegmentBuffer()
    codec = RunCodec(dictionary.value)
    for batch in slice_batches(batches, _PIECE_BYTES):
        data, offsets = unpack_binary_array(batch["text"])
        starts, anchors, ends, hashes = _find_anchor_segments(data, offsets, length)
        bucket_ids = np.where(
            np.isin(hashes, crowded.value), -1, (hashes % buckets).astype(np.int64)
        )
        columns = (
            starts,
            anchors - starts,
            ends,
            bucket_ids,
            *_places(batch, offsets, starts),
        )
        content = data.tobytes()
        for start, anchor, end, bucket_id, doc_id, position in zip(
            *(column.tolist() for column in columns)
        ):
            segment = content[start:end]
            if bucket_id >= 0:
                buffer.add(segment, bucket_id, anchor, doc_id, position)
            elif len(segment) == length or buffer.add(
                segment, None, anchor, doc_id, position
            ):
                for offset in range(len(segment) - length + 1):
                    window = segment[offset : offset + length]
                    buffer.add(
                        window, crc32(window) % buckets, 0, doc_id, position + offset
                    )
            if max(len(buffer.firsts), len(buffer.spans)) >= settings.run_suffixes:
                yield buffer.flush(codec)
    yield buffer.flush(codec)


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans and merge those that overlap or are adjacent."""
    merged: list[Span] = []
    for doc_id, start, end in sorted(spans):
        if not merged or merged[-1][0] != doc_id or merged[-1][2] < start:
            merged.append((doc_id, start, end))
        elif merged[-1][2] < end:
            merged[-1] = (doc_id, merged[-1][1], end)
    return merged


def _find_spans_in_runs(runs: pa.Table, length: int, dictionary: Broadcast) -> pa.Table:
    codec = RunCodec(dictionary.value)
    merged = merge_runs([codec.decode(run.as_py()) for run in runs["run"]])
    anchor_width = _anchor_bytes(length)
    spans = []
    anchor_group = []
    for entry in chain(merged, [(0, None)]):
        if entry[0] < anchor_width:
            if len(anchor_group) > 1:
                spans += _find_suffix_repeats(anchor_group, length)
            anchor_group = []
        anchor_group.append(entry)
    map_side_spans = runs["spans"].combine_chunks().flatten()
    reduce_side_spans = pa.array(_merge_spans(spans), _SPAN_TYPE)
    return pa.Table.from_struct_array(
        pa.concat_arrays([map_side_spans.cast(_SPAN_TYPE), reduce_side_spans])
    )


def _find_suffix_repeats(
    suffixes: list[tuple[int, Suffix]], length: int
) -> Iterator[Span]:
    """Yield the repeated spans among sorted suffixes without comparing all pairs.

    Adjacent groups are merged in descending LCP order, and each group stays sorted by the reversed
    text preceding its suffixes. A suffix's longest match to the left is with a neighbour in that
    order, so only entries that become neighbours need to be compared.
    """
    stack: list[tuple[int, list]] = []
    for lcp, suffix in chain(suffixes, [(0, None)]):
        while len(stack) > 1 and stack[-1][0] >= lcp:
            (right_len, last_group), (outer_lcp, prev_group) = stack.pop(), stack.pop()
            smaller, larger = sorted((last_group, prev_group), key=len)
            for entry in smaller:
                insert_idx = bisect(larger, entry)
                for neighbour in larger[max(insert_idx - 1, 0) : insert_idx + 1]:
                    left_len = common_prefix(entry[0], neighbour[0])
                    if left_len + right_len >= length:
                        for _, doc_id, position in (entry, neighbour):
                            yield doc_id, position - left_len, position + right_len
                larger.insert(insert_idx, entry)
            stack.append((outer_lcp, larger))
        if suffix:
            stack.append((lcp, [(suffix[1][::-1], *suffix[2:])]))
