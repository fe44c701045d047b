"""Pack related documents into training sequences using BM25 retrieval.

Each seed document queries the corpus-wide BM25 index with all of its terms. Its unused neighbours
fill the context window in score order. The neighbour that overflows the window is split, and its
remainder seeds a later window unless another seed consumes it first.

Seeds are searched in blocks and then processed sequentially. A seed whose hits were consumed by
earlier seeds is retried in the next block, so each pick is the best among all unused documents.
Search cost is O(windows * documents), and the driver holds a few numbers per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from jobloom.llm.arrays import (
    WordSpans,
    alphanumeric,
    lengths_to_offsets,
    segment_unique,
    offsets_to_segment_ids,
    pack_binary_array,
    concat_ranges,
    slice_batches,
    unpack_binary_array,
)
from jobloom.llm.corpus import broadcast_if_small, select_document_texts
from jobloom.llm.retrieval import (
    best_neighbours,
    filter_eligible_entries,
    quantize_weights,
)
from jobloom.llm.tokens import TextEncoder, narrowest_id_type
from jobloom.sources.scratch import materialize, release

# Bytes of text tokenised per batch. Larger batches contain more repeated words.
_BLOCK_BYTES = 4 << 20
# Stop adding seeds to a block once its documents reach this many tokens.
_SEED_TOKENS = 1 << 23
_PIECES_PER_WRITE = 1 << 17
# Sentinel term ids, used to aggregate the document and word totals along with the term counts.
_DOCUMENTS, _WORDS = -1, -2
_PLAN_SCHEMA = "doc_id long, start long, length long, sequence_id long, offset long, relevance double"


@dataclass(frozen=True)
class PackingSettings:
    """Sequence and index settings, plus the standard BM25 parameters `k1` and `b`.

    Attributes:
        window: number of tokens in a full sequence.
        end_id: end-of-document token id.
        block_seeds, block_hits: maximum seeds per index scan, and the hit budget they share.
            When seeds compete for neighbours, blocks shrink and each seed gets more hits.
        shard_documents, shard_bytes: size of the index shard that a task searches at a time.
    """

    window: int = 2048
    end_id: int = 1
    block_seeds: int = 4096
    block_hits: int = 1 << 19
    shard_documents: int = 4096
    shard_bytes: int = 8 << 20
    k1: float = 1.2
    b: float = 0.75


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Return one row per document piece, with its source range, target position and token `ids`.

    The columns are `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset`, the
    `relevance` to the sequence's seed, and `ids` as little-endian 32-bit integers. Every token is
    in exactly one piece, and all sequences except the last are full. Null or empty text yields
    only the end token, and ties go to the smaller `doc_id`. See `corpus` for other edge cases.
    The tokenizer file only needs to be readable on the driver.
    """
    spark = documents.sparkSession
    texts = select_document_texts(documents).withColumn("text", make_valid_utf8("text"))
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = narrowest_id_type(tokenizer_json, settings.end_id)
    tokenizer = spark.sparkContext.broadcast({"definition": tokenizer_json})
    chunks = texts.mapInArrow(
        partial(
            _tokenize_and_split, tokenizer=tokenizer, id_type=id_type, settings=settings
        ),
        "doc_id long, first long, doc_tokens long, ids binary",
    )
    index = _build_bm25_index(texts, settings)
    chunks = materialize(chunks, "token-ids")
    tokenizer.destroy()
    doc_sizes = (
        chunks.where("first = 0")
        .select("doc_id", "doc_tokens")
        .toArrow()
        .sort_by("doc_id")
    )
    pieces = _plan_pieces(
        index,
        doc_sizes["doc_id"].to_numpy(),
        doc_sizes["doc_tokens"].to_numpy(),
        settings,
    )
    plans = [spark.createDataFrame([], _PLAN_SCHEMA).limit(0)]
    while piece_batch := list(islice(pieces, _PIECES_PER_WRITE)):
        table = pa.table(
            [np.array(column) for column in zip(*piece_batch)], plans[0].columns
        )
        plans.append(materialize(spark.createDataFrame(table), "pieces"))

    def cast_to_uint32(packed_ids):
        values, offsets = unpack_binary_array(packed_ids, id_type)
        return pack_binary_array(values.astype("<u4"), offsets)

    chunk_offset = col("start") % settings.window
    id_bytes = np.dtype(id_type).itemsize
    plan = reduce(DataFrame.union, plans).withColumn(
        "first", col("start") - chunk_offset
    )
    ids = substring("ids", chunk_offset * id_bytes + 1, col("length") * id_bytes)
    return chunks.join(broadcast_if_small(plan), ["doc_id", "first"]).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        when(col("offset") > 0, col("relevance")).alias("relevance"),
        arrow_udf(cast_to_uint32, "binary")(ids).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, window: int, padding_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with ordered `doc_ids` and `lengths`, and padded `ids`."""
    piece = struct("offset", "doc_id", "length", col("ids").cast("string").alias("ids"))
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("all")
    )
    ids = array_join("all.ids", "").cast("binary")
    return sequences.select(
        "sequence_id",
        col("all.doc_id").alias("doc_ids"),
        col("all.length").alias("lengths"),
        rpad(ids, 4 * window, lit(padding_id.to_bytes(4, "little"))).alias("ids"),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each document's word count, distinct 32-bit term hashes and term frequencies."""
    for batch in slice_batches(batches):
        words = WordSpans(pc.ascii_lower(batch["text"]), alphanumeric)
        terms, counts, offsets = segment_unique(
            words.hashes().astype(np.uint32), words.bounds
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "words": np.diff(words.bounds),
                "terms": pack_binary_array(terms, offsets),
                "counts": pack_binary_array(counts.astype(np.uint32), offsets),
            }
        )


def _compute_corpus_statistics(
    term_counts: DataFrame,
) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Return the sorted vocabulary, its document frequencies, and the document and word totals.

    Terms that occur in only one document are excluded from the vocabulary.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 4 * _BLOCK_BYTES, "terms"):
            terms, counts = np.unique(
                unpack_binary_array(batch["terms"], np.uint32)[0], return_counts=True
            )
            num_words = batch["words"].to_numpy().sum()
            yield pa.record_batch({"term": terms.astype(np.int64), "count": counts})
            yield pa.record_batch(
                {"term": [_DOCUMENTS, _WORDS], "count": [batch.num_rows, num_words]}
            )

    stats = term_counts.select("words", "terms").mapInArrow(
        count_partition, "term long, count long"
    )
    stats = stats.groupBy("term").agg(F.sum("count").alias("count"))
    stats = stats.where("count > 1 OR term < 0").toArrow().sort_by("term")
    terms, counts = (column.to_numpy() for column in stats.columns)
    is_term = terms >= 0
    totals = dict(zip(terms[~is_term].tolist(), counts[~is_term].tolist()))
    return (
        terms[is_term].astype(np.uint32),
        counts[is_term],
        totals.get(_DOCUMENTS, 0),
        totals.get(_WORDS, 0),
    )


def _build_bm25_index(texts: DataFrame, settings: PackingSettings) -> DataFrame:
    """Build a scratch table of BM25 `weights` per `doc_id`, for `terms` in multiple documents."""
    term_counts = texts.mapInArrow(
        _count_terms, "doc_id long, words long, terms binary, counts binary"
    )
    term_counts = materialize(term_counts, "term-counts")
    vocabulary, doc_freqs, num_docs, num_words = _compute_corpus_statistics(term_counts)
    # Assign the lowest ids to frequent terms for better locality in term-indexed lookups.
    term_ids = np.empty(len(vocabulary), np.uint32)
    term_ids[np.argsort(-doc_freqs, kind="stable")] = np.arange(len(vocabulary))
    vocab_broadcast = texts.sparkSession.sparkContext.broadcast(
        (vocabulary, doc_freqs, term_ids)
    )
    k1 = settings.k1
    b = settings.b
    avg_doc_length = max(num_words, 1) / max(num_docs, 1)

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, doc_freqs, term_ids = vocab_broadcast.value
        vocab_index = pd.Index(vocabulary)
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        for batch in slice_batches(batches, column="terms"):
            terms, offsets = unpack_binary_array(batch["terms"], np.uint32)
            positions = vocab_index.get_indexer(terms)
            in_vocab = np.flatnonzero(positions >= 0)
            positions = positions[in_vocab]
            tf = unpack_binary_array(batch["counts"], np.uint32)[0][in_vocab]
            offsets = np.searchsorted(in_vocab, offsets)
            doc_lengths = batch["words"].to_numpy()
            length_norm = np.repeat(
                k1 * (1 - b + b * doc_lengths / avg_doc_length), np.diff(offsets)
            )
            weights = idf[positions] * tf * (k1 + 1) / (tf + length_norm)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "terms": pack_binary_array(term_ids[positions], offsets),
                    "weights": pack_binary_array(
                        quantize_weights(weights, offsets), offsets
                    ),
                }
            )

    index = _materialize_index(
        term_counts.mapInArrow(
            compute_weights, "doc_id long, terms binary, weights binary"
        )
    )
    release(term_counts)
    vocab_broadcast.destroy()
    return index


def _materialize_index(entries: DataFrame) -> DataFrame:
    """Write the index to a scratch table, uncompressed because each seed block scans all of it."""
    return materialize(entries, "index", compression="uncompressed")


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    id_type: type,
    settings: PackingSettings,
) -> Iterator[pa.RecordBatch]:
    """Tokenise each document and split its ids into full windows plus a remainder."""
    # Workers reuse broadcast values across tasks, so an encoder stored there keeps its word cache.
    cache = tokenizer.value
    encoder = cache["encoder"] = cache.get("encoder") or TextEncoder(
        cache["definition"], id_type
    )
    for batch in slice_batches(batches, _BLOCK_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], settings.end_id)
        offsets = offsets + np.arange(len(offsets))
        doc_sizes = np.diff(offsets)
        num_chunks = -(-doc_sizes // settings.window)
        doc_idx = offsets_to_segment_ids(lengths_to_offsets(num_chunks))
        starts = concat_ranges(0, num_chunks) * settings.window
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].to_numpy()[doc_idx],
                "first": starts,
                "doc_tokens": doc_sizes[doc_idx],
                "ids": pack_binary_array(
                    ids, np.append(offsets[doc_idx] + starts, len(ids))
                ),
            }
        )
        pa.default_memory_pool().release_unused()


def _plan_pieces(
    index: DataFrame,
    doc_ids: np.ndarray,
    doc_sizes: np.ndarray,
    settings: PackingSettings,
) -> Iterator[tuple[int, int, int, int, int, float]]:
    """Yield (doc_id, start, length, sequence_id, offset, relevance) per piece, in sequence order.

    `index` must be a scratch table. This generator takes ownership of it and releases it.
    """
    window, sequence_id = settings.window, 0
    remaining = ((doc_sizes - 1) % window + 1).astype(np.int32)
    for row in np.flatnonzero(doc_sizes > window):
        for start in range(0, doc_sizes[row] - remaining[row], window):
            yield doc_ids[row], start, window, sequence_id, 0, np.nan
            sequence_id += 1

    doc_ids_broadcast = index.sparkSession.sparkContext.broadcast(doc_ids)
    started = np.zeros(len(remaining), bool)
    total_remaining = int(remaining.sum())
    block_size = settings.block_seeds
    indexed = remaining > 0
    while total_remaining:
        unused = remaining > 0
        # Every block scans the index, so compact it whenever half of it has been consumed.
        if (
            indexed.sum() > settings.shard_documents
            and doc_sizes[indexed].sum() > 2 * doc_sizes[unused].sum()
        ):
            compacted = _materialize_index(
                filter_eligible_entries(index, doc_ids_broadcast, unused)
            )
            release(index)
            index, indexed = compacted, unused
        seeds = np.append(
            np.flatnonzero(unused & started), np.flatnonzero(~started)[:block_size]
        )[:block_size]
        seeds = seeds[lengths_to_offsets(doc_sizes[seeds])[:-1] < _SEED_TOKENS]
        # A single-seed block gets enough hits to fill a window even if each has only one token.
        top_k = min(
            max(settings.block_hits, window, block_size) // len(seeds),
            int(unused.sum()),
        )
        hits, scores = best_neighbours(
            index,
            doc_ids_broadcast,
            seeds,
            unused,
            top_k,
            settings.shard_documents,
            settings.shard_bytes,
        )
        seed_to_query = {
            seed: query_idx for query_idx, seed in enumerate(seeds.tolist())
        }
        first_sequence_id = sequence_id
        for seed in seed_to_query:
            while seed in seed_to_query and remaining[seed]:
                query_idx, offset = seed_to_query[seed], 0
                available = (remaining[hits[query_idx]] > 0) & (hits[query_idx] != seed)
                rows = np.append(seed, hits[query_idx, available])
                if remaining[rows].sum() < min(window, total_remaining):
                    break
                for row, score in zip(
                    rows, np.append(np.nan, scores[query_idx, available])
                ):
                    length = min(int(remaining[row]), window - offset)
                    yield doc_ids[row], doc_sizes[row] - remaining[
                        row
                    ], length, sequence_id, offset, score
                    remaining[row] -= length
                    started[row], offset = True, offset + length
                    if offset == window:
                        break
                seed, sequence_id, total_remaining = (
                    int(row),
                    sequence_id + 1,
                    total_remaining - offset,
                )
        num_packed = sequence_id - first_sequence_id
        num_pending = np.count_nonzero(remaining[seeds])
        if num_pending > 2 * num_packed:
            block_size = max(len(seeds) // 2, 1)
        elif 4 * num_pending < num_packed:
            block_size = min(2 * block_size, settings.block_seeds)
    release(index)
    doc_ids_broadcast.destroy()
