"""Tests for sequence packing, using exact token id round trips and a reference BM25 scorer."""

import math
import os
import random
from collections import Counter
from itertools import product
from unittest.mock import Mock
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import udf
from tokenizers import AddedToken, Tokenizer, normalizers

from jobloom.llm import queries
from jobloom.llm.packing import PackingSettings, assemble_sequences, pack_documents
from jobloom.llm.retrieval import best_neighbours
from jobloom.llm.tokens import TextEncoder
from tests.llm.samples import EDGE_CASE_TEXTS, prose
from tests.samples import collect_sorted_rows


def assert_round_trip(pieces, texts, window):
    """Assert that pieces cover documents and sequences without gaps or overlaps; return sequence lengths."""
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    packed_counts = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= window
    return list(sequence_lengths.values())


def pack_with_checksums(documents, **settings):
    pieces = pack_documents(
        documents, queries.get_tokenizer_path(), PackingSettings(**settings)
    )
    return pieces.selectExpr("*", "crc32(ids) AS ids_crc32")


def build_reference_bm25(texts):
    term_counts = [Counter(text.lower().replace(".", "").split()) for text in texts]
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    avg_doc_length = np.mean([counts.total() for counts in term_counts])

    def bm25(seed, candidate):
        length_norm = 1.2 * (
            0.25 + 0.75 * term_counts[candidate].total() / avg_doc_length
        )
        return sum(
            math.log((len(texts) + 1) / (doc_freqs[term] + 0.5))
            * count
            * 2.2
            / (count + length_norm)
            for term, count in term_counts[candidate].items()
            if term in term_counts[seed]
        )

    return bm25


def test_query_packs_every_token_once_with_little_padding(spark, data_dir):
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    lengths = assert_round_trip(
        queries.packed_pieces(spark, data_dir).collect(), texts, 2048
    )
    assert sum(lengths) > 0.995 * 2048 * len(lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_on_random_text(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    fragments = [*" \t\n\v\x1c\x85\xa0\x00'sSÉΣİ9.$🚀\N{COMBINING ACUTE ACCENT}", "Ab"]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=size % 30)) for size in range(2000)]
    encoder = TextEncoder(tokenizer.to_str(), np.uint16)
    for batch in ([""], texts[:1000], texts[500:]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


def assert_same_token_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_lowercase_words_use_fast_path():
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    encoder = TextEncoder(tokenizer.to_str(), np.uint16)
    encoder._tokenizer = full_tokenizer_spy = Mock(wraps=encoder._tokenizer)
    assert_same_token_ids(
        encoder, tokenizer, ["Some unheardofwords", "größe señor", "ÿz" * 500]
    )
    full_tokenizer_spy.encode_batch_fast.assert_not_called()
    latin1_chars = [chr(code) for code in range(33, 256)]
    assert_same_token_ids(
        encoder,
        tokenizer,
        [f"{a}{b} x{a}{b}" for a, b in product(latin1_chars, "aßéÿ'7")],
    )


@pytest.mark.parametrize(
    "change", ["normalizer", "added token", "normalized added token"]
)
def test_uses_full_pipeline_when_tokenizer_alters_lowercase_words(change):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    if change == "normalizer":
        steps = [normalizers.Lowercase(), normalizers.Replace("olou", "olo")]
        tokenizer.normalizer = normalizers.Sequence(steps)
    elif change == "added token":
        tokenizer.add_tokens([AddedToken("olou", normalized=False)])
    else:
        tokenizer.add_tokens([AddedToken("OLOU", normalized=True)])
    assert_same_token_ids(
        TextEncoder(tokenizer.to_str(), np.uint32), tokenizer, ["a colour", "", "so"]
    )


def test_reads_texts_once_for_token_ids_and_once_for_terms(spark, corpus):
    documents = corpus("a b", "b c", "c a")
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(text):
        read_count.add(1)
        return text

    assert (
        len(
            collect_sorted_rows(
                pack_with_checksums(
                    documents.withColumn("text", udf(count_reads)("text"))
                )
            )
        )
        == 3
    )
    assert read_count.value == 2 * 3


def test_packs_each_seed_with_top_unused_bm25_neighbours(corpus):
    texts = [prose(seed, 10 + seed % 20) for seed in range(200)]
    bm25 = build_reference_bm25(texts)
    unused_ids = set(range(200))
    for piece in (
        pack_with_checksums(corpus(*texts), window=256)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        if piece.offset == 0:
            seed = piece.doc_id
        else:
            best_score = pytest.approx(
                max(bm25(seed, candidate) for candidate in unused_ids), rel=2e-3
            )
            assert (
                piece.relevance == best_score and bm25(seed, piece.doc_id) == best_score
            )
        unused_ids.discard(piece.doc_id)


def test_sharding_keeps_topics_together_and_splits_large_duplicate_groups(corpus):
    topic_texts = [f"topic{n % 40} " * 3 + "the of and" for n in range(400)]
    texts = dict(enumerate([*topic_texts, *["one hot text"] * 400]))
    pieces = pack_with_checksums(
        corpus(*texts.values()), window=40, shard_documents=200
    ).collect()
    assert sum(length < 40 for length in assert_round_trip(pieces, texts, 40)) <= 1
    remaining = Counter(texts.values())
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        text = texts[piece.doc_id]
        if piece.offset == 0:
            topic = text
        assert text == topic or not remaining[topic]
        remaining[text] -= piece.start + piece.length == piece.doc_tokens


@pytest.mark.parametrize("blocks", [{}, {"block_seeds": 64, "block_hits": 1024}])
def test_full_document_seeds_find_top_neighbours_across_shards(corpus, blocks):
    texts = [prose(seed, 60 + seed % 30) for seed in range(200)]
    bm25 = build_reference_bm25(texts)
    unused_ids = set(range(200))
    pieces = pack_with_checksums(
        corpus(*texts).repartition(4), window=1024, shard_documents=16, **blocks
    )
    pieces = pieces.orderBy("sequence_id", "offset").collect()
    for piece in pieces:
        if piece.offset == 0:
            seed = piece.doc_id
        else:
            best_score = pytest.approx(
                max(bm25(seed, candidate) for candidate in unused_ids), rel=2e-3
            )
            assert (
                piece.relevance == best_score and bm25(seed, piece.doc_id) == best_score
            )
        if piece.start + piece.length == piece.doc_tokens:
            unused_ids.remove(piece.doc_id)
    assert sorted(assert_round_trip(pieces, dict(enumerate(texts)), 1024))[1] == 1024


def test_pruning_used_documents_from_index_does_not_change_output(corpus, monkeypatch):
    documents = corpus(*(prose(seed, 40) for seed in range(96))).coalesce(2)
    calls = []
    full_index_rows = collect_sorted_rows(
        pack_with_checksums(documents, window=512, block_seeds=6)
    )

    def spy_best_neighbours(index, doc_ids, seeds, eligible, *args):
        calls.append((index.count(), eligible.sum()))
        return best_neighbours(index, doc_ids, seeds, eligible, *args)

    monkeypatch.setattr("jobloom.llm.packing.best_neighbours", spy_best_neighbours)
    pieces = pack_with_checksums(
        documents, window=512, block_seeds=6, shard_documents=8
    )
    assert collect_sorted_rows(pieces) == full_index_rows
    assert len(calls) > 2 and all(
        index_size <= max(2.5 * unused_count, 8) for index_size, unused_count in calls
    )


def test_sequences_contain_ordered_pieces_followed_by_padding(corpus):
    (sequence,) = assemble_sequences(
        pack_with_checksums(corpus("a", None), window=5), 5, padding_id=9
    ).collect()
    (token_id,) = Tokenizer.from_file(queries.get_tokenizer_path()).encode("a").ids
    assert (sequence.doc_ids, sequence.lengths) == ([0, 1], [2, 1])
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [token_id, 1, 1, 9, 9]


def test_packing_edge_case_rows_is_independent_of_partitioning(odd_documents):
    pieces = pack_with_checksums(odd_documents, shard_documents=3)
    assert_round_trip(pieces.collect(), EDGE_CASE_TEXTS, 2048)
    assert collect_sorted_rows(pieces) == collect_sorted_rows(
        pack_with_checksums(odd_documents.repartition(3), shard_documents=3)
    )


def test_handles_empty_input(corpus):
    assert collect_sorted_rows(pack_with_checksums(corpus())) == []
