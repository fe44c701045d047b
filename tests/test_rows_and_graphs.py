"""Tests for the skew-resistant row, graph and firm operators against reference results."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, lead, shiftright

from jobloom.operators import firms, graphs
from jobloom.operators.rows import (
    with_sequence_windows,
    lookup_list_items,
    with_row_number_by_id,
    skew_join,
    with_new_ids,
)
from jobloom.schemas import COMPANIES, DESCRIPTIONS, JOBS
from tests.samples import make_company, make_description, make_job, collect_sorted_rows


def test_sequence_windows_match_native_window_functions(frame):
    rng = random.Random(5)
    steps = rng.sample(range(2000), 300)
    input_df = frame(
        "key string, step int, value bigint",
        *((rng.choice("aaab"), step, rng.randrange(9)) for step in steps),
    )
    value = col("value")
    actual_df = with_sequence_windows(
        input_df,
        ["key"],
        ["step"],
        [shiftright("step", 8), shiftright("step", 4)],
        sum_before={"total": value},
        previous={"before": value},
        following={"after": value},
    )
    window = Window.partitionBy("key").orderBy("step")
    expected_df = input_df.select(
        "key",
        "step",
        (F.sum(value).over(window) - value).alias("total"),
        lag(value).over(window).alias("before"),
        lead(value).over(window).alias("after"),
    )
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_row_number_by_id_handles_full_bigint_range(frame):
    ids = [-(2**63), -70_000, -1, 0, 1, 65_535, 65_536, 2**32, 2**48 + 1, 2**63 - 1]
    numbered_df = with_row_number_by_id(
        frame("id bigint", *((n,) for n in reversed(ids))), [], "id", "place"
    )
    assert collect_sorted_rows(numbered_df, "place", "id") == list(enumerate(ids))


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(100_000).selectExpr("string(id) AS name")
    first_df, second_df = (
        with_new_ids(keys_df.repartition(n), ["name"], above=500) for n in (1, 7)
    )
    distinct_count, min_id = first_df.agg(count_distinct("id"), F.min("id")).first()
    assert distinct_count == 100_000 and min_id > 500
    assert first_df.exceptAll(second_df).isEmpty()


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    events_df = session.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, id, -1) AS key"
    )
    joined_df = skew_join(events_df, events_df.groupBy("key").count(), "key")
    totals_df = joined_df.groupBy("key").agg(F.max(col("id") + col("count")))
    assert dict(totals_df.collect())[-1] == 59_999 + 40_000
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_exploded_lists_are_not_broadcast_even_when_lookup_table_is_larger(
    spark, frame
):
    lists_df = frame("owner int, items array<bigint>", (1, [7, -1, 3]), (2, [-1]))
    lookup_df = spark.range(2_000_000)
    result_df = lookup_list_items(
        lists_df, ["owner"], "items", lookup_df, col("id") * 10
    )
    assert "Broadcast" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(result_df) == [(1, [30, 70]), (2, [])]


def test_connected_components_handles_long_chain_star_and_disjoint_pairs(frame):
    rng = random.Random(9)
    nodes = rng.sample(range(10_000), 500)
    chain = nodes[:300]
    star = nodes[300:480]
    pairs = nodes[480:]
    components = [chain, star, *(pairs[start : start + 2] for start in range(0, 20, 2))]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *map(tuple, components[2:]),
    ]
    actual_df = graphs.connected_components(
        frame("a bigint, b bigint", *edges, *edges[:50])
    )
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_page_rank_matches_numpy_power_iteration(frame):
    edges = [(0, 1, 5), (1, 2, 1), (2, 0, 2), (2, 3, 7), (4, 5, 1)]
    weights = np.zeros((6, 6))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    ranks = np.full(6, 1 / 6)
    for _ in range(7):
        ranks = 0.15 / 6 + 0.85 * weights @ (ranks / weights.sum(axis=0))
    actual = collect_sorted_rows(
        graphs.page_rank(frame("a int, b int, weight bigint", *edges), iterations=7)
    )
    assert [degree for _, degree, _ in actual] == [2, 2, 3, 1, 1, 1]
    assert [rank for *_, rank in actual] == pytest.approx(ranks)


def test_graph_operators_return_no_rows_without_edges(frame):
    empty_df = frame("a bigint, b bigint, weight bigint")
    assert graphs.connected_components(empty_df).isEmpty()
    assert graphs.page_rank(empty_df, iterations=2).isEmpty()


def test_companies_are_grouped_by_name_or_identical_job_with_long_description(frame):
    names = {
        1: "Acme",
        2: "acme",
        3: "renamed",
        4: "short text",
        5: "other title",
        6: "via unknown",
    }
    companies_df = frame(
        COMPANIES, *(make_company(n, name, f"P{n % 2}") for n, name in names.items())
    )
    texts = {
        "long": "x" * 200,
        "copy": "x" * 200,
        "short": "x" * 199,
        "else": "y" * 200,
    }
    descriptions_df = frame(
        DESCRIPTIONS, *(make_description(*pair) for pair in texts.items())
    )
    postings = [
        (2, "long"),
        (3, "copy"),
        (3, "short"),
        (4, "short"),
        (9, "long"),
        (9, "else"),
        (6, "else"),
    ]
    jobs_df = frame(
        JOBS,
        *(
            make_job(n, company_id=company_id, description_path=path)
            for n, (company_id, path) in enumerate(postings)
        ),
        make_job(99, company_id=5, description_path="long", title="Designer"),
    )
    assert collect_sorted_rows(
        firms.group_companies_into_firms(companies_df, jobs_df, descriptions_df)
    ) == [
        *((member_id, 1, 3, 2) for member_id in (1, 2, 3)),
        *((singleton_id, singleton_id, 1, 1) for singleton_id in (4, 5, 6)),
    ]
