"""Tests for repeated-substring removal (checked against brute force) and suffix sort components."""

import os.path
import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest

from jobloom.llm import queries, suffix_runs
from jobloom.llm.repeats import RepeatSettings, remove_repeats
from jobloom.llm.suffix_runs import RunCodec, train_compression_dictionary
from tests.llm.samples import EDGE_CASE_TEXTS, prose
from tests.samples import collect_sorted_rows


def brute_force_remove_repeats(texts, length=200):
    contents = {doc_id: text.encode() for doc_id, text in sorted(texts.items())}

    def hash_windows(content):
        return [hash(content[n : n + length]) for n in range(len(content) - length + 1)]

    counts = Counter(
        window_hash
        for content in contents.values()
        for window_hash in hash_windows(content)
    )
    for doc_id, content in contents.items():
        removed_mask = np.zeros(len(content), bool)
        for start, window_hash in enumerate(hash_windows(content)):
            if counts[window_hash] > 1:
                removed_mask[start : start + length] = True
        span_bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(content, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(content), list(
            zip(span_bounds[0::2], span_bounds[1::2])
        ), retained_bytes


def random_sorted_runs(num_runs):
    rng = random.Random(num_runs)

    def random_suffix():
        text = bytes(rng.choices(b"\x00ab", k=rng.randint(0, 9)))
        return b"x" * 50 + text, rng.randbytes(2), rng.randint(-(1 << 63), 0), 1 << 40

    return [
        sorted(random_suffix() for _ in range(rng.randint(0, 60)))
        for _ in range(num_runs)
    ]


def round_trip_run(run):
    return RunCodec().decode(RunCodec().encode(run))


@pytest.mark.parametrize("count", [0, 1, 2, 7, 16])
def test_merges_front_coded_runs_in_order_with_common_prefix_lengths(count):
    runs = random_sorted_runs(count)
    merged = list(suffix_runs.merge_runs([round_trip_run(run) for run in runs]))
    texts = [suffix[0] for _, suffix in merged]
    assert sorted(suffix for _, suffix in merged) == sorted(sum(runs, []))
    assert texts == sorted(texts)
    assert [prefix_len for prefix_len, _ in merged] == [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *texts])
    ]


def test_compression_dictionary_shrinks_short_runs_losslessly():
    codec = RunCodec(
        train_compression_dictionary([prose(seed).encode() for seed in range(10, 2000)])
    )
    run = sorted((prose(seed, 30).encode(), b"before", seed, 6) for seed in range(3))
    assert len(codec.encode(run)) < 0.9 * len(RunCodec().encode(run))
    for suffixes in (run, *random_sorted_runs(3)):
        assert [
            suffix for _, suffix in codec.decode(codec.encode(suffixes))
        ] == suffixes
    assert (
        train_compression_dictionary([])
        == train_compression_dictionary([b"too little"])
        == b""
    )


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    runs = [list(round_trip_run(run)) for run in random_sorted_runs(16)]
    original_common_prefix = suffix_runs.common_prefix
    matched_lengths = []

    def common_prefix_spy(left, right, known):
        matched_lengths.append(original_common_prefix(left, right, known) - known)
        return known + matched_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    merged_prefix_total = sum(
        prefix_len
        for prefix_len, _ in suffix_runs.merge_runs([iter(run) for run in runs])
    )
    assert sum(matched_lengths) == merged_prefix_total - sum(
        prefix_len for run in runs for prefix_len, _ in run
    )


@pytest.mark.parametrize(
    ("length", "crowd"), [(1, 9999), (14, 9999), (17, 0), (20, 300), (40, 300)]
)
def test_matches_brute_force_on_two_letter_alphabet(corpus, length, crowd):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", [3, 1], k=size)) for size in range(0, 300, 3)]
    result_df = remove_repeats(
        corpus(*texts).repartition(5), RepeatSettings(length, 300, crowd)
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_remove_repeats(dict(enumerate(texts)), length)
    )


@pytest.mark.parametrize("crowd", [0, 9999])
def test_removes_shared_passages_only_at_or_above_min_repeat_length(corpus, crowd):
    passage = prose(1, 60)
    texts = [
        f"{prose(n, 9)}{passage[n % 50 : 198 + n % 53]}{prose(-n, 9)}"
        for n in range(2, 300)
    ]
    texts += [
        f"é{prose(7)[:199]}",
        f"©{prose(7)[:199]}",
        f"x{prose(8)[:199]}",
        prose(8)[:199],
    ]
    result_df = remove_repeats(corpus(*texts), RepeatSettings(crowd=crowd))
    assert collect_sorted_rows(result_df) == list(
        brute_force_remove_repeats(dict(enumerate(texts)))
    )


def test_query_matches_brute_force(spark, data_dir):
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted_rows(queries.repeats_removed(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_remove_repeats(texts)
    ]


def test_handles_edge_case_rows(odd_documents):
    assert collect_sorted_rows(remove_repeats(odd_documents)) == list(
        brute_force_remove_repeats(EDGE_CASE_TEXTS)
    )


def test_handles_empty_input(corpus):
    assert collect_sorted_rows(remove_repeats(corpus())) == []
