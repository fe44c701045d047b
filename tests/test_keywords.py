"""Tests for keyword extraction on synthetic documents."""

import math
import random

import duckdb
import pytest

from jobloom.operators import keywords
from jobloom.operators.keywords import KeywordSettings
from jobloom.queries.keywords_sql import keyword_lists_sql
from tests.comparing import assert_same_rows
from tests.samples import collect_sorted_rows

TEXT = "<p>Spark runs SQL. We tune Spark and spark SQL!</p> --- ? Go."


@pytest.fixture
def documents(frame):
    return lambda *texts: frame("doc bigint, html string", *enumerate(texts))


def test_sentences_without_tokens_keep_their_index(documents):
    sentences = keywords.tokenize_sentences(documents(TEXT, "", None), "doc", "html")
    assert collect_sorted_rows(sentences, "sentence_no", "tokens", "terms") == [
        (0, ["Spark", "runs", "SQL"], ["spark", "runs", "sql"]),
        (
            1,
            ["We", "tune", "Spark", "and", "spark", "SQL"],
            ["tune", "spark", "spark", "sql"],
        ),
        (2, [], []),
        (3, ["Go"], []),
    ]


def test_term_statistics_and_weight_match_hand_computed_values(documents):
    statistics = keywords.compute_term_statistics(documents(TEXT), "doc", "html")
    assert collect_sorted_rows(
        statistics.filter("term IN ('spark', 'sql')").drop("doc")
    ) == [
        ("spark", 3, 1, 0, 2, 0.5, 1.0, 1.0),
        ("sql", 2, 2, 2, 2, 0.5, 1.0, 0.0),
    ]
    term_counts = [3, 2, 1, 1]
    frequency = 2 / (
        7 / 4 + math.sqrt(sum((count - 7 / 4) ** 2 for count in term_counts) / 4)
    )
    relatedness = 1 + 1.0 * 2 / 3
    denominator = 2 / (1 + math.log(2)) + (frequency + 2 / 4) / relatedness
    weights = dict(
        collect_sorted_rows(
            keywords.compute_term_weights(documents(TEXT), "doc", "html"),
            "term",
            "weight",
        )
    )
    assert weights["sql"] == pytest.approx(
        relatedness * math.log(math.log(3.5)) / denominator
    )


def test_phrases_split_at_sentence_boundaries_and_stop_words_but_not_commas(documents):
    settings = KeywordSettings(min_terms=2, threshold=math.inf)
    text = "echo, echo echo and alpha. beta"
    candidates = keywords.extract_keyword_candidates(
        documents(text), "doc", "html", settings
    )
    assert collect_sorted_rows(candidates, "keyword", "occurrences") == [
        ("echo echo", 2),
        ("echo echo echo", 1),
    ]


def test_stop_words_are_configurable(documents):
    settings = KeywordSettings(max_terms=1, threshold=math.inf, stop_words=("und",))
    candidates = keywords.extract_keyword_candidates(
        documents("the und 2025"), "doc", "html", settings
    )
    assert collect_sorted_rows(candidates, "keyword") == ["the"]


@pytest.mark.parametrize("limits", [(3, 0.6, 20), (1, 0.3, 5), (4, 2.0, 50)])
def test_keywords_match_reference_sql_on_random_texts(documents, limits):
    rng = random.Random(3)
    words = "Data data DATA pipeline Größe ÉQUIPE 検索検索 the and 42 3D4 x C++ <br> . ! , 🚀".split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(150)]
    input_df = documents(None, *texts)
    extracted = keywords.extract_keywords(
        input_df, "doc", "html", KeywordSettings(1, *limits)
    )
    connection = duckdb.connect().register("given", input_df.toArrow())
    expected_table = connection.sql(
        keyword_lists_sql("FROM given", *limits)
    ).to_arrow_table()
    assert_same_rows(extracted.toArrow(), expected_table)


def test_very_long_sentence_is_not_truncated(documents):
    text = " ".join(f"word{i}" for i in range(100_000)) + " KAFKA" * 50
    extracted = keywords.extract_keywords(documents(text), "doc", "html")
    assert extracted.first().keywords[:2] == [
        ("kafka kafka", 0, 0),
        ("kafka kafka kafka", 0, 0),
    ]


def test_term_statistics_scale_linearly_for_a_term_in_many_sentences(documents):
    text = " ".join(f"Uses Kafka tool{i}." for i in range(100_000))
    kafka_statistics = keywords.compute_term_statistics(
        documents(text), "doc", "html"
    ).filter("term = 'kafka'")
    assert collect_sorted_rows(kafka_statistics) == [
        (0, "kafka", 100_000, 100_000, 0, 100_000, 49_999.5, 1e-5, 1.0)
    ]


def test_extraction_accepts_any_column_names_and_returns_every_document(frame):
    input_df = frame(
        "term string, score string", ("a", TEXT), ("b", "the"), ("c", None)
    )
    extracted = keywords.extract_keywords(
        input_df, "term", "score", KeywordSettings(limit=2)
    )
    flattened = keywords.flatten_keywords(extracted, "term")
    assert collect_sorted_rows(flattened, "term", "keyword_rank") == [
        ("a", 1),
        ("a", 2),
        ("b", 0),
        ("c", 0),
    ]


def test_settings_reject_min_terms_above_max_terms():
    with pytest.raises(ValueError):
        KeywordSettings(min_terms=3, max_terms=2)


def test_partition_count_scales_with_input_size(spark):
    def get_num_partitions(row_count):
        texts = spark.range(row_count).selectExpr("id", "string(id) AS text")
        plan = (
            keywords.extract_keywords(texts, "id", "text")
            ._jdf.queryExecution()
            .analyzed()
        )
        while plan.nodeName() != "RepartitionByExpression":
            plan = plan.children().head()
        return plan.numPartitions()

    # Spark estimates the size of a range at eight bytes per row.
    for row_count in (10**8, 10**9):
        assert get_num_partitions(row_count) == 8 * row_count // (2 << 20)
