"""Tests for exact duplicate detection, using a brute-force grouping by text as the reference."""

import pytest

from jobloom.llm import queries, queries_sql
from jobloom.llm.exact_duplicates import (
    BASE,
    MODULI,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, prose
from tests.samples import collect_sorted_rows


def brute_force_exact_duplicates(texts):
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(b"".join(text.encode().split()), []).append(
            (-len(text), doc_id)
        )
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    )


def test_query_matches_reference_sql(spark, data_dir, expected):
    groups = queries.exact_duplicate_groups(spark, data_dir).toArrow()
    assert_same_rows(groups, expected(queries_sql.EXACT_DUPLICATE_GROUPS))


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 16])
def test_combined_chunk_hashes_match_full_text_hash(corpus, chunk_bytes):
    text = "Größe 🚀 " + prose(1)
    content = text.replace(" ", "").encode()
    full_hash = sum(byte * BASE**position for position, byte in enumerate(content))
    expected_fingerprint = ":".join(
        map(str, [len(content), *(full_hash % modulus for modulus in MODULI)])
    )
    assert collect_sorted_rows(
        compute_fingerprints(corpus(text), chunk_bytes=chunk_bytes), "fingerprint"
    ) == [expected_fingerprint]


def test_distinguishes_texts_with_colliding_fingerprints(corpus):
    texts = [
        "abcdefg1",
        "abcdefg3",
        "abc defg3",
        "cbcdefg1",
        "abcdefg1",
        "a\nbcdefg3",
        "abcdefg2",
    ]
    actual = find_exact_duplicates(corpus(*texts), chunk_bytes=3, moduli=[2])
    assert collect_sorted_rows(actual) == brute_force_exact_duplicates(
        dict(enumerate(texts))
    )


def test_handles_edge_case_rows(odd_documents):
    assert collect_sorted_rows(
        find_exact_duplicates(odd_documents)
    ) == brute_force_exact_duplicates(EDGE_CASE_TEXTS)


def test_handles_empty_input(corpus):
    assert collect_sorted_rows(find_exact_duplicates(corpus())) == []
