"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

The fingerprint of a byte string s is the sum of s[i] * BASE**i modulo a prime. Concatenation obeys
H(xy) = H(x) + BASE**len(x) * H(y), so the chunks of a large document can be hashed in separate
tasks, scaled by BASE**offset, and combined with a sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    inline,
    length,
    lit,
    min_by,
    octet_length,
    replace,
    sequence,
    struct,
    substring,
    transform,
)

from jobloom.llm.arrays import unpack_binary_array
from jobloom.llm.corpus import broadcast_if_small, select_document_texts
from jobloom.operators.rows import with_columns_no_pushdown, skew_join
from jobloom.sources.scratch import materialize

BASE = 1_000_003
# The two largest primes below 2**31, so that per-chunk sums fit in 64 bits.
MODULI = (2_147_483_647, 2_147_483_629)
CHUNK_BYTES = 1 << 16
MAX_CHUNK_BYTES = 1 << 24


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), " \t\n\v\f\r", text)


def find_exact_duplicates(
    documents: DataFrame,
    normalize: Callable[[Column], Column] = without_whitespace,
    chunk_bytes: int = CHUNK_BYTES,
    moduli: Sequence[int] = MODULI,
) -> DataFrame:
    """Group exact duplicates and return `doc_id`, `keep_id`, `group_size` and `kept` per document.

    Documents are duplicates if their texts are identical after `normalize`. Each group's canonical
    document (`keep_id`) is the one with the most characters before normalization, with ties broken
    by smallest id. Null, empty and blank texts form one group; see `corpus` for other edge cases.
    Fingerprints can collide, so each candidate is compared with its canonical document, and any
    mismatches are regrouped among themselves.
    """
    texts = select_document_texts(documents)
    pending = materialize(
        compute_fingerprints(texts, normalize, chunk_bytes, moduli), "fingerprints"
    )
    canonical_id = min_by("doc_id", struct(-col("n_chars"), "doc_id")).alias("keep_id")
    verified = []
    while True:
        candidates = skew_join(
            pending, pending.groupBy("fingerprint").agg(canonical_id), "fingerprint"
        )
        candidates = materialize(candidates, "claims")
        collisions = materialize(
            _find_hash_collisions(candidates, texts, normalize, chunk_bytes), "refuted"
        )
        if collisions.isEmpty():
            break
        verified.append(candidates.join(collisions, "doc_id", "left_anti"))
        pending = candidates.join(collisions, "doc_id", "left_semi").drop("keep_id")

    members = reduce(DataFrame.unionByName, verified, candidates).select(
        "doc_id", "keep_id"
    )
    group_sizes = members.groupBy("keep_id").agg(count("*").alias("group_size"))
    return skew_join(members, group_sizes, "keep_id").selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def compute_fingerprints(
    texts: DataFrame,
    normalize: Callable[[Column], Column] = without_whitespace,
    chunk_bytes: int = CHUNK_BYTES,
    moduli: Sequence[int] = MODULI,
) -> DataFrame:
    """Compute `n_chars` and `fingerprint` for each row of `select_document_texts`.

    The fingerprint is independent of the chunk size.
    """
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES or max(moduli) >= 1 << 31:
        raise ValueError("chunks hold 1 to 2**24 bytes, and moduli lie below 2**31")
    # Hash single-chunk texts without a shuffle; repartition only the chunks of longer texts.
    is_long = octet_length("text") > chunk_bytes
    local_chunks = _split_into_chunks(texts.filter(~is_long), normalize, chunk_bytes)
    shuffled_chunks = _split_into_chunks(
        texts.filter(is_long), normalize, chunk_bytes
    ).repartition("doc_id", "offset")
    chunk_hashes = local_chunks.union(shuffled_chunks).mapInArrow(
        partial(_hash_chunks, chunk_bytes=chunk_bytes, moduli=moduli),
        "doc_id long, n_chars int, n_bytes long, terms array<long>",
    )
    hash_sums = (
        F.sum(col("terms")[index]) % modulus for index, modulus in enumerate(moduli)
    )
    fingerprint = concat_ws(":", F.sum("n_bytes"), *hash_sums)
    return chunk_hashes.groupBy("doc_id", "n_chars").agg(
        fingerprint.alias("fingerprint")
    )


def _split_into_chunks(
    texts: DataFrame, normalize: Callable[[Column], Column], chunk_bytes: int
) -> DataFrame:
    """Split each normalized text into (`offset`, `chunk`) rows; an empty text yields one row."""
    normalized = with_columns_no_pushdown(
        texts, content=normalize(col("text")).cast("binary")
    )
    offsets = sequence(
        lit(0), greatest(length("content") - 1, lit(0)), lit(chunk_bytes)
    )

    def extract_chunk(offset: Column) -> Column:
        content = substring("content", offset + 1, chunk_bytes)
        return struct(offset.alias("offset"), content.alias("chunk"))

    normalized = normalized.select("doc_id", length("text").alias("n_chars"), "content")
    return normalized.select(
        "doc_id", "n_chars", inline(transform(offsets, extract_chunk))
    )


def _hash_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, moduli: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    primes = np.array(moduli, np.int64)

    def pow_base(exponent: int) -> np.ndarray:
        return np.array([pow(BASE, exponent, modulus) for modulus in moduli], np.int64)

    powers = np.ones((len(moduli), 1), np.int64)
    while powers.shape[1] < chunk_bytes:
        powers = np.hstack(
            [powers, powers * pow_base(powers.shape[1])[:, None] % primes[:, None]]
        )

    for batch in batches:
        data, bounds = unpack_binary_array(batch["chunk"])
        terms = [
            powers[:, : end - start]
            @ data[start:end]
            % primes
            * pow_base(offset)
            % primes
            for start, end, offset in zip(
                bounds, bounds[1:], batch["offset"].to_pylist()
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_chars": batch["n_chars"],
                "n_bytes": np.diff(bounds),
                "terms": pa.array(terms, pa.list_(pa.int64())),
            }
        )


def _find_hash_collisions(
    candidates: DataFrame,
    texts: DataFrame,
    normalize: Callable[[Column], Column],
    chunk_bytes: int,
) -> DataFrame:
    """Return the `doc_id`s whose text differs in any chunk from that of their `keep_id`.

    Assumes the two normalized texts have the same length.
    """
    duplicates = candidates.filter("doc_id != keep_id").select("doc_id", "keep_id")
    duplicate_count = duplicates.count()

    def get_chunks(ids: DataFrame) -> DataFrame:
        selected_texts = texts.join(
            broadcast_if_small(ids.toDF("doc_id"), duplicate_count),
            "doc_id",
            "left_semi",
        )
        return _split_into_chunks(selected_texts, normalize, chunk_bytes).drop(
            "n_chars"
        )

    duplicate_chunks = get_chunks(duplicates.select("doc_id")).join(
        broadcast_if_small(duplicates, duplicate_count), "doc_id"
    )
    canonical_chunks = get_chunks(duplicates.select("keep_id").distinct()).toDF(
        "keep_id", "offset", "kept_chunk"
    )
    chunk_pairs = skew_join(duplicate_chunks, canonical_chunks, ["keep_id", "offset"])
    return chunk_pairs.filter("chunk != kept_chunk").select("doc_id").distinct()
