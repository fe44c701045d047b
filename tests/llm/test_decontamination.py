"""Tests for benchmark contamination detection with a positional index. All items are synthetic."""

import pytest

from jobloom.llm import queries, queries_sql
from jobloom.llm.decontamination import build_index, detect_contamination, find_phrases
from tests.comparing import assert_same_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_TEXTS
from tests.samples import collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_query_matches_reference_sql(spark, data_dir, expected):
    report = queries.benchmark_contamination(spark, data_dir).toArrow()
    assert any(report["contaminated"].to_pylist())
    assert_same_rows(report, expected(queries_sql.BENCHMARK_CONTAMINATION))


def test_handles_short_duplicate_and_null_id_items(corpus, frame):
    items = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "C, d!"),
        (3, "x x x"),
        (None, "solo"),
        (4, "?"),
    ]
    documents = corpus(
        "A_b-c d", "b c e c d", "x x x x y x x", "Solo", "a c b", "É never seen"
    )
    benchmark = frame(BENCHMARK_SCHEMA, *items, (5, None), (6, "é never seen"))
    assert collect_sorted_rows(detect_contamination(documents, benchmark, width=3)) == [
        (0, 4, 4, [1, 2], True),
        (1, 5, 2, [2], True),
        (2, 7, 4, [3], True),
        (3, 1, 1, [], True),
        (4, 3, 0, [], False),
        (5, 3, 0, [], False),
    ]


@pytest.mark.parametrize(("slop", "found"), [(0, 1), (1, 3), (2, 4)])
def test_proximity_matches_allow_inserted_and_swapped_words(corpus, frame, slop, found):
    texts = ["rare b c", "rare x b c", "rare c b", "rare b x x c", "rare b", "b c c"]
    index = build_index(corpus(*texts))
    phrases = frame("phrase int, terms array<string>", (7, ["rare", "b", "c"]))
    matches = [(0, [0, 1, 2]), (1, [0, 2, 3]), (2, [0, 1, 2]), (3, [0, 1, 4])]
    assert (
        collect_sorted_rows(find_phrases(index, phrases, slop), "doc_id", "positions")
        == matches[:found]
    )


def test_handles_edge_case_rows_and_match_at_end_of_long_text(odd_documents, frame):
    benchmark = frame(
        f"{BENCHMARK_SCHEMA}, words int", (9, " ".join(LONG_TEXT.split()[-12:]), 0)
    )
    report = detect_contamination(odd_documents, benchmark)
    assert collect_sorted_rows(report, "doc_id") == sorted(EDGE_CASE_TEXTS)
    assert collect_sorted_rows(report.filter("contaminated")) == [
        (6, 120_000, 12, [9], True)
    ]
    assert collect_sorted_rows(report.filter("n_words = 0"), "doc_id") == [1, 2, 3]


def test_handles_empty_inputs(corpus, frame):
    assert (
        collect_sorted_rows(
            detect_contamination(corpus(), frame(BENCHMARK_SCHEMA, (1, "a")))
        )
        == []
    )
    assert collect_sorted_rows(
        detect_contamination(corpus("a"), frame(BENCHMARK_SCHEMA))
    ) == [(0, 1, 0, [], False)]
