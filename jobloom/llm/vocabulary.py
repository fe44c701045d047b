"""Compute exact word counts for a corpus and encode its documents for a small neural network.

The most frequent words get dedicated symbols (token IDs); all others are hashed by suffix into
shared symbols. Tokens are never shuffled as individual rows: documents are batched into blocks, and
only each block's distinct words are counted and looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    pmod,
    posexplode,
    right,
    xxhash64,
)

from jobloom.llm.arrays import (
    lengths_to_offsets,
    dictionary_encode_words,
    to_list_array,
    pack_binary_array,
    slice_batches,
    segment_sum,
)
from jobloom.operators.rows import skew_join
from jobloom.sources.scratch import materialize

# End-of-document token, encoded as symbol 0. It cannot collide with a word, as words are never empty.
END_TOKEN = ""
_BLOCK_BYTES = 16 << 20


def build_word_blocks(texts: DataFrame) -> DataFrame:
    """Tokenize rows of `doc_id`, `text` and `held_out` into a materialized table of blocks."""
    blocks = texts.mapInArrow(
        _tokenize_blocks,
        "block long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, "
        "slots binary, words array<string>, counts array<int>",
    )
    return materialize(blocks, "word-blocks", compression="zstd")


class Vocabulary:
    """The vocabulary of the training documents (those not held out) in the given blocks.

    Attributes:
        counts: a DataFrame of each `word` and its `count`.
        tokens, words: the total and distinct token counts.
        masses: per symbol, the sum of its words' add-one smoothed counts. Each suffix bucket gets
            one extra count for out-of-vocabulary words.
    """

    def __init__(self, blocks: DataFrame, symbols: int):
        block_counts = blocks.select(inline(arrays_zip("words", "counts"))).toDF(
            "word", "count"
        )
        counts = (
            block_counts.filter("count > 0")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        self.counts = materialize(counts, "vocabulary", compression="zstd")

        num_dedicated = symbols // 2
        by_frequency = self.counts.filter(col("word") != END_TOKEN).orderBy(
            desc("count"), "word"
        )
        top_words = [
            END_TOKEN,
            *(row.word for row in by_frequency.take(num_dedicated - 1)),
        ]
        top_words = pa.table({"word": top_words, "own": range(len(top_words))})
        self._own = broadcast(blocks.sparkSession.createDataFrame(top_words))
        self._ending = num_dedicated + pmod(
            xxhash64(right("word", lit(2))), lit(symbols - num_dedicated)
        )

        totals = np.zeros((symbols, 2), np.int64)
        per_symbol = self._with_symbol(self.counts).groupBy("symbol")
        for symbol, *symbol_totals in per_symbol.agg(
            F.sum("count"), count("*")
        ).collect():
            totals[symbol] = symbol_totals
        self.tokens, self.words = totals.sum(axis=0).tolist()
        self.masses = totals.sum(axis=1) + (np.arange(symbols) >= num_dedicated)
        self.masses[0] = max(self.masses[0], 1)

    def encode(self, blocks: DataFrame) -> DataFrame:
        """Return a materialized table of each document's `symbols` and sum of log10(count + 1)."""
        block_words = blocks.select("block", posexplode("words").alias("slot", "word"))
        entries = self._with_symbol(
            skew_join(block_words, self.counts, "word", "left")
        ).select("block", "slot", "symbol", coalesce("count", lit(0)).alias("count"))
        # Rename the key to avoid an ambiguous column: both sides of the cogroup derive from `blocks`.
        block_data = blocks.withColumnRenamed("block", "key").drop("words", "counts")
        encoded = block_data.groupBy("key").cogroup(entries.groupBy("block"))
        encoded = encoded.applyInArrow(
            _encode_block_symbols,
            "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, "
            "symbols binary",
        )
        return materialize(encoded, "symbols", compression="zstd")

    def _with_symbol(self, words: DataFrame) -> DataFrame:
        symbol = coalesce("own", self._ending).cast("int")
        return words.join(self._own, "word", "left").withColumn("symbol", symbol)


def _tokenize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct words, their training counts and its dictionary-encoded tokens."""
    for batch in slice_batches(batches, _BLOCK_BYTES):
        words, indices, offsets = dictionary_encode_words(pc.ascii_lower(batch["text"]))
        indices = np.insert(indices, offsets[1:], len(words))
        lengths = np.diff(offsets) + 1
        words = pa.concat_arrays([words, pa.array([END_TOKEN])])
        train_mask = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), lengths
        )
        counts = np.bincount(indices[train_mask], minlength=len(words)).astype(np.int32)

        def to_single_row(values):
            return to_list_array(values, np.array([0, len(values)]))

        yield pa.record_batch(
            {
                "block": batch["doc_id"].slice(0, 1),
                "doc_ids": to_single_row(batch["doc_id"]),
                "held_out": to_single_row(batch["held_out"]),
                "lengths": to_single_row(lengths),
                "slots": [
                    zstandard.compress(
                        indices.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
                    )
                ],
                "words": to_single_row(words),
                "counts": to_single_row(counts),
            }
        )


def _encode_block_symbols(block: pa.Table, entries: pa.Table) -> pa.Table:
    byte_planes = np.frombuffer(
        zstandard.decompress(block["slots"][0].as_py()), np.uint8
    )
    indices = byte_planes.reshape(4, -1).T.copy().view(np.int32).ravel()
    lengths = block["lengths"][0].values.to_numpy()
    offsets = lengths_to_offsets(lengths)
    counts = np.zeros(len(entries), np.int64)
    symbols = np.zeros(len(entries), np.uint16)
    counts[entries["slot"].to_numpy()] = entries["count"].to_numpy()
    symbols[entries["slot"].to_numpy()] = entries["symbol"].to_numpy()
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "held_out": block["held_out"][0].values,
            "n_tokens": lengths,
            "n_known": segment_sum((counts > 0)[indices], offsets, np.int64),
            "log_counts": segment_sum(np.log10(counts + 1)[indices], offsets),
            "symbols": pack_binary_array(symbols[indices], offsets),
        }
    )
