"""Tests for near-duplicate detection, using all-pairs shingle set comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from jobloom.llm import queries, queries_sql
from jobloom.llm.near_duplicates import (
    find_near_duplicates,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, prose
from tests.samples import collect_sorted_rows


def brute_force_near_duplicates(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                key: low if component == high else component
                for key, component in components.items()
            }
    return sorted(
        (key, len(shingles[key]), component, key == component)
        for key, component in components.items()
    )


def test_query_matches_reference_sql(spark, data_dir, expected):
    components = queries.near_duplicate_components(spark, data_dir).toArrow()
    assert_same_rows(components, expected(queries_sql.NEAR_DUPLICATE_COMPONENTS))


@pytest.mark.parametrize("size", [6, 60, 600])
def test_densified_signatures_estimate_jaccard_similarity(size):
    def make_text(pair_id, start):
        return " ".join(f"w{pair_id}-{n}" for n in range(start, start + size))

    texts = pa.array(
        [
            make_text(pair_id, start)
            for pair_id in range(300)
            for start in (0, size // 3)
        ]
    )
    signatures = compute_minhash_signatures(
        *compute_shingle_sets(texts, width=1), bins=128
    )
    assert np.mean(signatures[0::2] == signatures[1::2]) == pytest.approx(
        0.5, abs=0.015
    )


def test_matches_brute_force_on_edited_copies_and_shared_passages(corpus):
    rng = random.Random(5)
    variants = [prose(2, 120).split()]
    for _ in range(200):
        words = list(rng.choice(variants[:20]))
        for _ in range(rng.randint(1, 5)):
            del words[rng.randrange(len(words))]
        variants.append(words)
    shared_passage_texts = [
        f"{prose(3, 60)} {prose(100 + n, 5 + n)}" for n in range(60)
    ]
    texts = [*map(" ".join, variants[1:]), *shared_passage_texts]
    assert collect_sorted_rows(
        find_near_duplicates(corpus(*texts))
    ) == brute_force_near_duplicates(dict(enumerate(texts)))


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(corpus):
    texts = [
        "a b c d e f g",
        "A b c d e f\ng h",
        "a b c d e f",
        "x y",
        "X  Y",
        "y x",
        "É",
        "é",
    ]
    actual = collect_sorted_rows(find_near_duplicates(corpus(*texts)))
    assert [component for _, _, component, _ in actual] == [0, 0, 2, 3, 3, 5, 6, 7]


def test_handles_edge_case_rows(odd_documents):
    assert collect_sorted_rows(
        find_near_duplicates(odd_documents)
    ) == brute_force_near_duplicates(EDGE_CASE_TEXTS)


def test_handles_empty_input(corpus):
    assert collect_sorted_rows(find_near_duplicates(corpus())) == []
